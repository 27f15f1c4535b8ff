"""Approximate summaries of flight-status records, in one pass with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.records import distinct_records
from skyledger.sources.tables import read_table


def distinct_flights_per_date(rows: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated number of distinct flight codes per flight date (HyperLogLog++).

    Each task keeps one fixed-size sketch per date, so memory does not grow
    with the number of flights; repeated rows do not change the estimate.
    """
    coded = rows.where(F.col("flight_icao").isNotNull() & (F.col("flight_icao") != ""))
    return coded.groupBy("flight_date").agg(
        F.approx_count_distinct("flight_icao", relative_sd).cast("double").alias("flights_estimate")
    )


def delay_quantiles_per_airline(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per airline: records with a departure delay, and approximate 50th, 90th
    and 99th percentile delays (rank error at most 1 / ``accuracy``)."""
    delayed = records.where(F.col("departure_delay").isNotNull())
    agg = delayed.groupBy("airline_icao").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("departure_delay", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "airline_icao", "records",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def heavy_routes(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all records, with their counts.

    Routes are a bounded domain (pairs of airports), so their counts are
    aggregated exactly, partially on each task before the shuffle; the total is
    a scalar subquery, not a join. Exact counts lie within any allowed error.
    """
    total = records.select(F.count(F.lit(1))).scalar()
    routed = records.where(F.col("departure_icao").isNotNull() & F.col("arrival_icao").isNotNull())
    counts = routed.groupBy("departure_icao", "arrival_icao").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= total * F.lit(share)).select(
        "departure_icao", "arrival_icao", F.col("n").cast("double").alias("records_estimate")
    )


# Entry points taking (spark, data folder) -------------------------------------------


def distinct_flights_approx(spark: SparkSession, root: str) -> DataFrame:
    return distinct_flights_per_date(read_table(spark, root, "flight_status", ["flight_date", "flight_icao"]))


def delay_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return delay_quantiles_per_airline(distinct_records(read_table(spark, root, "flight_status")))


def route_heavy_hitters_approx(spark: SparkSession, root: str) -> DataFrame:
    return heavy_routes(distinct_records(read_table(spark, root, "flight_status")))
