"""The published carrier scorecard, kept up to date month by month.

A refresh keeps two tables for the next one: each month's sums per carrier, and
the rows of the months that downloads have touched. It reads the landed history
only for months that are revised for the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.cleaning import clean_delay_causes
from skyledger.plans.delay_history import merge_months, winning_downloads
from skyledger.plans.delay_reports import carrier_scorecard_report
from skyledger.plans.delay_star import delay_star_rows
from skyledger.schemas import DELAY_COLUMNS, DELAY_STATS
from skyledger.session import database, source_folder
from skyledger.sources.catalog import last_run, publish_tables, run_folder, write_tables
from skyledger.sources.delay_csv import parse_delay_csv_lines
from skyledger.sources.tables import read_table

SCORECARD_TABLE = "carrier_scorecard"
_MONTH = ["year", "month"]
_SUMS = ("arr_flights", "arr_del15", "arr_cancelled", "arr_diverted")


def monthly_sums(history: DataFrame) -> DataFrame:
    """What the scorecard adds up, per month, carrier code and name."""
    rows = delay_star_rows(clean_delay_causes(history))
    return rows.groupBy(*_MONTH, "carrier", "carrier_name").agg(*[F.sum(c).alias(c) for c in _SUMS])


def refresh_scorecard(spark: SparkSession, landed: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Bring the scorecard under ``out`` up to date with the download ``lines`` and publish it; returns it.

    The months of the downloads are merged again from their rows, whole, and
    replace their earlier sums, so refreshing twice counts nothing twice. Rows
    without a month, carrier or airport never count in a scorecard. Rejected
    lines go to a quarantine table of the run.
    """
    last, run = last_run(spark, out, SCORECARD_TABLE), run_folder(out)
    downloads = parse_delay_csv_lines(lines)
    written = write_tables({"rejected_lines": downloads.rejects, "winners": winning_downloads(downloads.rows)}, run)
    new = spark.read.schema(DELAY_STATS).parquet(written["winners"])
    months = new.select(*_MONTH).distinct()
    if last:
        revised, sums = spark.read.schema(DELAY_STATS).parquet(f"{last}/revised_months"), spark.read.parquet(f"{last}/monthly_sums")
    else:
        revised, sums = landed.select(*DELAY_COLUMNS).limit(0), monthly_sums(landed)
    first_time = months.join(revised.select(*_MONTH).distinct(), _MONTH, "left_anti")
    before = landed.select(*DELAY_COLUMNS).join(first_time, _MONTH, "left_semi").select(*DELAY_COLUMNS)
    before = before.unionByName(revised.join(months, _MONTH, "left_semi").select(*DELAY_COLUMNS))
    # Winners are one row for each key already, so any place serves to compare them.
    merged = merge_months(before, new.withColumns({"file_name": F.lit(""), "line_no": F.lit(0)}))
    others = revised.join(months, _MONTH, "left_anti").select(*DELAY_COLUMNS)
    written |= write_tables({"revised_months": others.unionByName(merged)}, run)
    touched = spark.read.schema(DELAY_STATS).parquet(written["revised_months"]).join(months, _MONTH, "left_semi")
    current = sums.join(months, _MONTH, "left_anti").select(*_MONTH, "carrier", "carrier_name", *_SUMS)
    written |= write_tables({"monthly_sums": current.unionByName(monthly_sums(touched))}, run)
    written |= write_tables({SCORECARD_TABLE: carrier_scorecard_report(spark.read.parquet(written["monthly_sums"]))}, run)
    publish_tables(spark, [(SCORECARD_TABLE, written[SCORECARD_TABLE])], database(spark))
    return spark.read.parquet(written[SCORECARD_TABLE])


def scorecard_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Both scorecards side by side, one row for each carrier code and name in either."""
    sides = [
        card.select(
            F.struct("carrier", "carrier_name").alias("who"), F.col("flights").alias(f"{age}_flights"),
            F.col("ontime_per").alias(f"{age}_ontime_per"), F.col("ontime_rank").alias(f"{age}_rank"),
        )
        for age, card in (("old", old), ("new", new))
    ]
    return sides[0].join(sides[1], "who", "full_outer").select("who.*", *sides[0].columns[1:], *sides[1].columns[1:])


def scorecard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the scorecard of ``root`` with its downloads; returns what changed against the landed history alone."""
    landed, lines = read_table(spark, root, "delay_stats"), read_table(spark, root, "delay_csv_lines")
    new = refresh_scorecard(spark, landed, lines, source_folder(spark, root, "scorecard_refresh"))
    return scorecard_changes(carrier_scorecard_report(delay_star_rows(clean_delay_causes(landed))), new)
