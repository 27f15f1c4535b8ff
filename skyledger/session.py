"""Session settings and the shared folders a job writes to.

Jobs never choose a machine-local folder on their own. Output goes under the
folder named by ``spark.skyledger.outputDir`` when it is set, else under the
session's warehouse folder; lineage is cut in the folder the cluster names in
``spark.checkpoint.dir``. Only when no checkpoint folder is configured (a local
run or a test) does :func:`ensure_checkpoint_dir` set one under the output
folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.skyledger.outputDir"
DATABASE_CONF = "spark.skyledger.database"
DEFAULT_DATABASE = "aviation"


def build_session(
    master: str | None = None,
    app_name: str = "skyledger",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution on and the UI off, in UTC."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables a job writes."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/skyledger"


def database(spark: SparkSession) -> str:
    """Catalog database that the star schemas are published in."""
    return spark.conf.get(DATABASE_CONF, None) or DEFAULT_DATABASE


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set under the output root only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def source_folder(spark: SparkSession, source: str, name: str) -> str:
    """Output folder of job ``name`` over ``source``: one per source, so that runs
    over different inputs never continue each other."""
    return f"{output_root(spark)}/{name}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, in order; none if there is no such folder."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(at)) if files.exists(at) else []


_scratch: set[str] = set()
_named_in_block: ContextVar[list[str] | None] = ContextVar("named_in_block", default=None)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one run's intermediate data."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{base}/{purpose}-{uuid.uuid4().hex}"
    _scratch.add(path)
    within = _named_in_block.get()
    if within is not None:
        within.append(path)
    return path


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`scratch_path` named in this process; refuse any other."""
    if path not in _scratch:
        raise ValueError(f"not a scratch folder of this run: {path}")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    _scratch.discard(path)


@contextmanager
def scratch_ends_here(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders named in the block when it ends.

    For a step whose result is written elsewhere before the block ends. Folders
    of other threads stay.
    """
    outer = _named_in_block.set([])
    try:
        yield
    finally:
        named = _named_in_block.get()
        _named_in_block.reset(outer)
        for path in named or []:
            if path in _scratch:
                drop_scratch(spark, path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a scratch folder and read back: computed once, and safe from lost executors."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
