"""A landed table that a stream appends to and that can be compacted while it runs.

Every batch of the stream leaves a folder of small files, split by poll day.
Compaction merges the files of each day that new batches touched into one (more
for very large days) in a new folder, and then switches readers over by adding
one manifest file. It says which folder holds each merged day, and up to which
batch. Nothing that a reader may be using is changed or deleted, and a
compaction that stops half-way leaves only a folder that no manifest names.

    part=batch-000000000007/run_date=2025-01-01/...   what batch 7 brought
    part=merged-<id>/run_date=2025-01-01/...          merged files
    _compactions/000003.json                          the third compaction
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyledger.schemas import FLIGHT_STATUS, STATUS_COLUMNS
from skyledger.session import folder_names
from skyledger.sources.status_json import flatten_pages, unusable_pages, with_parsed_body
from skyledger.streaming.sinks import write_batch
from skyledger.streaming.state import start_batches

FILE_BYTES = 1 << 30
_BATCH = "part=batch-"


@dataclass(frozen=True)
class Compaction:
    """What the manifest of one compaction says; the first state has merged nothing."""

    version: int = 0
    through: int = -1  # greatest merged batch
    days: dict[str, str] = field(default_factory=dict)  # poll day -> folder of its merged files


class LandedTable:
    """A Parquet table at ``path``, partitioned by ``run_date``, that grows by batches.

    One stream adds batches and one process at a time compacts; any number read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = FLIGHT_STATUS):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._files = self._at("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop.Path(f"{self.path}/{name}")

    def _names(self, folder: str) -> list[str]:
        return folder_names(self.spark, f"{self.path}/{folder}")

    def _current(self) -> Compaction:
        done = [n for n in self._names("_compactions") if n.endswith(".json")]
        if not done:
            return Compaction()
        text = self.spark.read.text(f"{self.path}/_compactions/{done[-1]}", wholetext=True).first()[0]
        return Compaction(**json.loads(text))

    def _switch(self, to: Compaction) -> None:
        """Make ``to`` the current state by giving a finished file its final name."""
        final, draft = self._at(f"_compactions/{to.version:06d}.json"), self._at(f"_compactions/{uuid.uuid4().hex}.draft")
        out = self._files.create(draft, False)
        out.write(json.dumps(vars(to)).encode())
        out.close()
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"another compaction of {self.path} finished first")

    def _finished(self, number: int) -> bool:
        return self._files.exists(self._at(f"{_BATCH}{number:012d}/_SUCCESS"))

    def _batches(self, after: int) -> list[int]:
        """Finished batches after batch ``after``."""
        numbers = [int(n.removeprefix(_BATCH)) for n in self._names("") if n.startswith(_BATCH)]
        return [n for n in numbers if n > after and self._finished(n)]

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{f}" for f in folders])

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Land ``rows`` as batch ``batch_id``; a batch that was landed before is left as it is."""
        if batch_id > self._current().through and not self._finished(batch_id):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("run_date").parquet(
                f"{self.path}/{_BATCH}{batch_id:012d}"
            )

    def read(self) -> DataFrame:
        """All rows of the batches finished by now, each once."""
        now = self._current()
        merged = [f"part={folder}/run_date={day}" for day, folder in now.days.items()]
        return self._read([f"{_BATCH}{n:012d}" for n in self._batches(now.through)] + merged)

    def compact(self) -> int:
        """Merge what has been landed since the last compaction; returns the number of poll days merged.

        Only days that new batches touched are written again.
        """
        now = self._current()
        batches = self._batches(now.through)
        if not batches:
            return 0
        new = [f"{_BATCH}{n:012d}" for n in batches]
        days = [r.run_date.isoformat() for r in self._read(new).select("run_date").distinct().collect()]
        folder = f"merged-{uuid.uuid4().hex}"
        if days:
            rows = self._read(new + [f"part={now.days[d]}/run_date={d}" for d in days if d in now.days])
            files = rows.select("run_date", "_metadata.file_path", "_metadata.file_size").distinct()
            sizes = files.groupBy("run_date").agg(F.ceil(F.sum("file_size") / FILE_BYTES).alias("_pieces"))
            # One row for each merged day: a list of days, whatever the number of records.
            pieces = self.spark.createDataFrame(sizes.collect(), "run_date date, _pieces long")
            place = F.pmod(F.xxhash64("page_id", "pos"), F.col("_pieces"))
            dealt = rows.select(*self.schema.names).join(F.broadcast(pieces), "run_date").withColumn("_piece", place)
            ordered = dealt.repartition("run_date", "_piece").sortWithinPartitions("run_date", "page_id", "pos")
            ordered.select(*self.schema.names).write.partitionBy("run_date").parquet(f"{self.path}/part={folder}")
        self._switch(Compaction(now.version + 1, batches[-1], now.days | dict.fromkeys(days, folder)))
        return len(days)

    def superseded(self) -> list[str]:
        """Folders whose rows all are in merged files by now; delete them once no reader started before the last compaction."""
        now = self._current()
        used = set(now.days.values())
        batches = [n for n in self._names("") if n.startswith(_BATCH) and int(n.removeprefix(_BATCH)) <= now.through]
        merged = [n for n in self._names("") if n.startswith("part=merged-") and n.removeprefix("part=") not in used]
        return [f"{self.path}/{n}" for n in batches + merged]


def run_page_landing(
    pages: DataFrame, out: str, compact_every: int | None = 10, available_now: bool = True
) -> StreamingQuery:
    """Start the query that lands the records of arriving pages in the table ``out/landed``.

    After every ``compact_every`` batches the table is compacted (None: never, so
    that another process can do it). Pages without records go to ``out/quarantine``.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = LandedTable(spark, f"{out}/landed")
        parsed = with_parsed_body(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = flatten_pages(parsed, spark.conf.get("spark.sql.session.timeZone"), parsed=True)
            table.add(rows.select(*STATUS_COLUMNS), batch_id)
            write_batch(unusable_pages(parsed, parsed=True), f"{out}/quarantine", batch_id)
        finally:
            parsed.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact()

    return start_batches(pages, out, land, available_now)


def files_by_day(table: LandedTable) -> DataFrame:
    """Per poll day of a landed table: its records, its pages and the files that a reader opens."""
    return table.read().groupBy("run_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("page_id").alias("pages"),
        F.count_distinct("_metadata.file_path").alias("files"),
    )
