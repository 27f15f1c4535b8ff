"""Jobs over raw flight-status response pages: validate, land, quarantine, audit."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schemas import FLIGHT_STATUS, STATUS_COLUMNS
from skyledger.session import output_root, stored
from skyledger.sources.snapshots import land_snapshot
from skyledger.sources.status_json import (
    classify_pages,
    flatten_pages,
    json_kind,
    page_records,
    poll_day,
    record_checks,
    unusable_pages,
    with_parsed_body,
)
from skyledger.sources.tables import read_table


def _zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def quarantined_records(pages: DataFrame, session_zone: str) -> DataFrame:
    """One row per record of a usable page and failed field check."""
    records = page_records(pages, session_zone)
    checked = records.select("page_id", "pos", record_checks(F.col("record")).alias("reasons"))
    return checked.select("page_id", "pos", F.explode("reasons").alias("reason"))


def duplicate_bodies(pages: DataFrame) -> DataFrame:
    """Pages whose body is byte-identical to at least one other page's.

    Bodies are grouped by their SHA-256 digest and length rather than by the
    text itself, so only 40 bytes per page cross the shuffle; the grouping is
    partially aggregated, so a body retried many times does not load one task.
    """
    digest = pages.select(
        "page_id", F.sha2(F.col("body"), 256).alias("digest"), F.length("body").alias("size")
    )
    groups = digest.groupBy("digest", "size").agg(
        F.min("page_id").alias("first_page_id"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") >= 2)
    return digest.join(groups, ["digest", "size"], "inner").select("page_id", "first_page_id", "copies")


def field_inventory(pages: DataFrame, session_zone: str) -> DataFrame:
    """Paths of members present in records (through nested objects, not arrays),
    with the records holding them, non-null ones and the JSON types seen."""
    spark = pages.sparkSession
    frontier = page_records(pages, session_zone).select(F.lit("").alias("prefix"), F.col("record").alias("node"))
    levels: list[DataFrame] = []
    outer = None
    # The nesting depth of the records bounds this loop (a few levels).
    while True:
        members = spark.sql(
            "SELECT concat(f.prefix, e.key) AS path, e.value AS value "
            "FROM {frontier} AS f, LATERAL variant_explode(f.node) AS e",
            frontier=frontier,
        ).withColumn("kind", json_kind(F.col("value")))
        # Taken apart once: the counts and the next level both read the kept members.
        members = members.select(
            "path", "kind", F.when(F.col("kind") == "object", F.col("value")).alias("node")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        levels.append(stored(members.groupBy("path", "kind").agg(F.count(F.lit(1)).alias("records")), "field-counts"))
        if outer:
            outer.unpersist()
        outer = members
        if levels[-1].where("kind = 'object'").isEmpty():
            break
        frontier = members.where("kind = 'object'").select(F.concat("path", F.lit(".")).alias("prefix"), "node")
    outer.unpersist()
    # A path occurs at most once per record, so counting rows counts records.
    return reduce(DataFrame.unionByName, levels).groupBy("path").agg(
        F.sum("records").alias("records"),
        F.sum(F.when(F.col("kind") != "null", F.col("records")).otherwise(0)).alias("non_null"),
        F.array_sort(F.collect_set("kind")).alias("json_types"),
    )


# Entry points taking (spark, data folder) -------------------------------------------


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "status_pages", spread=True)


def status_page_validation(spark: SparkSession, root: str) -> DataFrame:
    return classify_pages(_pages(spark, root))


def land_pages(pages: DataFrame, session_zone: str, out: str) -> str:
    """Land the records of usable pages under ``out/flight_status`` by poll day and
    the unusable pages under ``out/quarantine``, by poll day too.

    Each body is parsed once, and only the days of ``pages`` are replaced.
    """
    parsed = with_parsed_body(pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        landed = f"{out}/flight_status"
        day = poll_day(session_zone).alias("run_date")
        days = pages.select(day)
        land_snapshot(flatten_pages(parsed, session_zone, parsed=True), landed, days=days)
        land_snapshot(unusable_pages(parsed, parsed=True, keep=(day,)), f"{out}/quarantine", days=days)
    finally:
        parsed.unpersist()
    return landed


def status_page_landing(spark: SparkSession, root: str) -> DataFrame:
    """Flatten usable pages and land them by poll day; quarantine the others.
    Returns the landed rows of the pages' days."""
    pages = _pages(spark, root)
    landed = land_pages(pages, _zone(spark), f"{output_root(spark)}/status_landing")
    days = read_table(spark, root, "status_pages", ["fetched_at"]).select(poll_day(_zone(spark)).alias("run_date"))
    rows = spark.read.schema(FLIGHT_STATUS).parquet(landed)
    return rows.join(days.distinct(), "run_date", "left_semi").select(*STATUS_COLUMNS)


def status_record_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return quarantined_records(_pages(spark, root), _zone(spark))


def duplicate_page_detection(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_bodies(_pages(spark, root))


def record_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    return field_inventory(_pages(spark, root), _zone(spark))
