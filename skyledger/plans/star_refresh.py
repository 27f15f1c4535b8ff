"""Refreshing the delay star with new downloads while every key keeps its meaning."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.cleaning import clean_delay_causes
from skyledger.operators.star import extend_dimension
from skyledger.plans.delay_history import HISTORY_TABLE, merge_months, write_history
from skyledger.plans.delay_star import (
    DELAY_DIMENSIONS,
    DELAY_FACT_TABLE,
    StarOutput,
    delay_dimensions,
    delay_fact,
    write_delay_star,
)
from skyledger.schemas import DELAY_STATS
from skyledger.session import database, folder_names, source_folder
from skyledger.sources.catalog import last_run, publish_tables, run_folder, write_tables
from skyledger.sources.delay_csv import parse_delay_csv_lines
from skyledger.sources.tables import read_table


def refresh_delay_star(spark: SparkSession, stored: Mapping[str, str], history: DataFrame, out: str) -> StarOutput:
    """Write the star of ``history`` under ``out``, extending the dimensions stored at ``stored``.

    Members keep the keys they have, also when no row holds them any more; new
    ones are numbered on from each dimension's greatest key.
    """
    clean = clean_delay_causes(history).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        paths: dict[str, str] = {}
        for dim in DELAY_DIMENSIONS:
            members = spark.read.parquet(stored[dim.name])
            paths |= write_tables({dim.name: members.unionByName(extend_dimension(members, clean, dim))}, out)
        dims = {name: spark.read.parquet(path) for name, path in paths.items()}
        paths |= write_tables({DELAY_FACT_TABLE: delay_fact(clean, dims)}, out)
    finally:
        clean.unpersist()
    return StarOutput(paths=paths, fact_name=DELAY_FACT_TABLE)


def _paths(star: str) -> dict[str, str]:
    return {name: f"{star}/{name}" for name in (*(dim.name for dim in DELAY_DIMENSIONS), DELAY_FACT_TABLE)}


def refresh_from_downloads(spark: SparkSession, landed: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Merge the download ``lines`` into the ``landed`` history and publish its star; returns the fact.

    The star continues the last one that a run left under ``out``, so all keys
    ever given keep their meaning; the first run starts from the dimensions of
    the landed history. Rejected lines go to a quarantine table of the run.
    """
    last, run = last_run(spark, out, f"star/{DELAY_FACT_TABLE}"), run_folder(out)
    if last:
        stored = _paths(f"{last}/star")
    else:
        stored = write_tables(delay_dimensions(clean_delay_causes(landed)), f"{run}/before")
    downloads = parse_delay_csv_lines(lines)
    write_tables({"rejected_lines": downloads.rejects}, f"{run}/quarantine")
    history = write_history(merge_months(landed, downloads.rows), f"{run}/history", database(spark))
    star = refresh_delay_star(spark, stored, history, f"{run}/star")
    publish_tables(spark, star.publish_order(), database(spark))
    return spark.read.parquet(star.paths[DELAY_FACT_TABLE])


def run_each_download(spark: SparkSession, landed: DataFrame, lines: DataFrame, out: str) -> list[tuple[str | None, str]]:
    """Refresh the star once for every download in ``lines``, each run going on from the one before.

    A download is all files whose names differ only after the last ``_``. Its
    run merges it into the history that the last run left, and publishes. A
    download that has had its run is not merged again. Returns each run's
    download and star folder; the first star has no download.
    """
    runs: list[tuple[str | None, str]] = [(None, f"{out}/first/star")]
    if "_SUCCESS" not in folder_names(spark, f"{runs[0][1]}/{DELAY_FACT_TABLE}"):
        write_delay_star(spark, landed, runs[0][1])
    name = F.regexp_replace("file_name", "_[^_]*$", "")
    history = landed
    for download in sorted(r[0] for r in lines.select(name).distinct().collect()):
        run = f"{out}/download={download}"
        if "_SUCCESS" not in folder_names(spark, f"{run}/star/{DELAY_FACT_TABLE}"):
            parsed = parse_delay_csv_lines(lines.where(name == download))
            landing = write_tables({"rows": parsed.rows, "rejected_lines": parsed.rejects}, f"{run}/snapshot")
            merged = merge_months(history, spark.read.parquet(landing["rows"]))
            written = write_tables({HISTORY_TABLE: merged}, run)[HISTORY_TABLE]
            refresh_delay_star(spark, _paths(runs[-1][1]), spark.read.schema(DELAY_STATS).parquet(written), f"{run}/star")
            publish_tables(spark, _paths(f"{run}/star").items(), database(spark))
        history = spark.read.schema(DELAY_STATS).parquet(f"{run}/{HISTORY_TABLE}")
        runs.append((download, f"{run}/star"))
    return runs


def member_history(spark: SparkSession, runs: list[tuple[str | None, str]]) -> DataFrame:
    """Every keyed member of the last star, the download that added it and the fact rows that hold it."""
    fact = spark.read.parquet(_paths(runs[-1][1])[DELAY_FACT_TABLE])
    found = []
    for dim in DELAY_DIMENSIONS:
        if dim.key is None:
            continue
        # Keys only ever grow, so each run added those above the greatest key before it.
        greatest = [spark.read.parquet(_paths(star)[dim.name]).agg(F.max(dim.key)).first()[0] or 0 for _, star in runs]
        run = F.size(F.filter(F.array(*map(F.lit, greatest)), lambda last: last < F.col(dim.key))) + 1
        names = F.array(*[F.lit(download).cast("string") for download, _ in runs])
        rows = fact.groupBy(dim.key).agg(F.count(F.lit(1)).alias("fact_rows"))
        members = spark.read.parquet(_paths(runs[-1][1])[dim.name]).join(rows, dim.key, "left")
        found.append(members.select(
            F.lit(dim.name).alias("table_name"),
            *[F.col(c).cast("string").alias(f"member_{i}") for i, c in enumerate(dim.columns, 1)],
            F.col(dim.key).alias("member_key"), F.element_at(names, run).alias("added_by"),
            F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
        ))
    return reduce(DataFrame.unionByName, found)


# Entry points taking (spark, data folder) -------------------------------------------


def delay_star_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the star of ``root`` with its downloads, keeping every key that earlier refreshes gave."""
    landed, lines = read_table(spark, root, "delay_stats"), read_table(spark, root, "delay_csv_lines")
    return refresh_from_downloads(spark, landed, lines, source_folder(spark, root, "delay_star_refresh"))


def delay_star_monthly_runs(spark: SparkSession, root: str) -> DataFrame:
    """Run the star of ``root`` through its monthly downloads in turn; returns every member's lasting key."""
    landed, lines = read_table(spark, root, "delay_stats"), read_table(spark, root, "delay_csv_lines")
    return member_history(spark, run_each_download(spark, landed, lines, source_folder(spark, root, "delay_star_monthly_runs")))
