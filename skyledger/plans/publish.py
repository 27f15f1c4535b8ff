"""Publishing both star schemas as catalog tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.delay_star import DELAY_DIMENSIONS, DELAY_FACT_TABLE, write_delay_star
from skyledger.plans.status_star import STATUS_DIMENSIONS, STATUS_FACT_TABLE, publishable, write_status_star
from skyledger.session import database, output_root
from skyledger.sources.catalog import publish_tables, run_folder
from skyledger.sources.tables import read_table


def build_and_publish(spark: SparkSession, root: str, out: str, db: str) -> list[tuple[str, int | None]]:
    """Write both stars to a new folder under ``out``, then publish their eleven tables in ``db``.

    Every Parquet write finishes before the first table is published;
    dimensions are published before their fact, and the cleaned status rows
    (rawdata_tab) are written but not published.
    """
    out = run_folder(out)
    delay = write_delay_star(spark, read_table(spark, root, "delay_stats"), f"{out}/delay_star")
    status_paths = write_status_star(spark, read_table(spark, root, "flight_status"), f"{out}/status_star")
    return publish_tables(spark, delay.publish_order() + publishable(status_paths), db, count_rows=True)


def publish_star_tables(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish both stars; one row per published table with its row count."""
    published = build_and_publish(spark, root, f"{output_root(spark)}/published", database(spark))
    return spark.createDataFrame(published, "table_name string, row_count bigint")


def star_links(spark: SparkSession, db: str) -> DataFrame:
    """Check the published tables as readers see them: one row per fact and dimension.

    ``orphan_rows`` are fact rows without a member, ``repeated_keys`` values that
    several members hold, and ``unused_members`` those no fact row points at.
    Both sides are counted per value before they meet, so a value that most fact
    rows share costs one row.
    """
    links = [(DELAY_FACT_TABLE, dim.name, dim.key or dim.columns[0]) for dim in DELAY_DIMENSIONS]
    links += [(STATUS_FACT_TABLE, dim.name, dim.key) for dim in STATUS_DIMENSIONS]
    checks = []
    for fact, dimension, key in links:
        held = spark.table(f"`{db}`.`{fact}`").groupBy(key).agg(F.count(F.lit(1)).alias("facts"))
        members = spark.table(f"`{db}`.`{dimension}`").groupBy(key).agg(F.count(F.lit(1)).alias("members"))
        facts, found = F.coalesce("facts", F.lit(0)), F.coalesce("members", F.lit(0))
        checks.append(held.join(members, key, "full_outer").agg(
            F.coalesce(F.sum(facts), F.lit(0)).alias("fact_rows"),
            F.coalesce(F.sum(F.when(found == 0, facts)), F.lit(0)).alias("orphan_rows"),
            F.count_if(F.col(key).isNotNull() & (found > 1)).alias("repeated_keys"),
            F.coalesce(F.sum(F.when(facts == 0, found)), F.lit(0)).alias("unused_members"),
        ).select(F.lit(fact).alias("fact_table"), F.lit(dimension).alias("dimension_table"),
                 F.lit(key).alias("key_column"), "fact_rows", "orphan_rows", "repeated_keys", "unused_members"))
    return reduce(DataFrame.unionByName, checks)


def published_star_check(spark: SparkSession, root: str) -> DataFrame:
    """Publish both stars of ``root``, then check that every fact row finds its members."""
    publish_star_tables(spark, root)
    return star_links(spark, database(spark))
