"""Reports over flight-status records: flights, routes, airlines and polls.

Two kinds of input are used:

* the cleaned star rows (``status_clean`` semantics, repeats counted) for
  ``route_delay_profile`` and ``airline_status_mix``;
* the distinct records (``page_id``, ``pos``) or each flight's latest record
  (``records.latest_per_flight``) for the operational reports.

All aggregations are built-in and partially aggregated before their shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import valid_iso_date
from skyledger.functions.percent import ratio_percent
from skyledger.operators.cleaning import clean_flight_status
from skyledger.operators.records import distinct_records, has_flight_code, latest_per_flight, without_copies
from skyledger.sources.snapshots import MissingSnapshotError
from skyledger.sources.tables import read_table


def _code(name: str):
    return F.col(name).isNotNull() & (F.col(name) != "")


def route_delay_profile_report(clean: DataFrame) -> DataFrame:
    """Per (departure_icao, arrival_icao), null equal to null: records and mean delays."""
    return clean.groupBy("departure_icao", "arrival_icao").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("departure_delay").alias("avg_departure_delay"),
        F.avg("arrival_delay").alias("avg_arrival_delay"),
    )


def airline_status_mix_report(clean: DataFrame) -> DataFrame:
    """Per airline and status: records and their share of the airline's records."""
    agg = clean.groupBy("airline_name", "airline_icao", "flight_status").agg(
        F.count(F.lit(1)).alias("flights")
    )
    # Already one row per (airline, status): a few rows per airline.
    airline = Window.partitionBy("airline_name", "airline_icao")
    return agg.withColumn(
        "share_per", ratio_percent(F.col("flights"), F.sum("flights").over(airline))
    )


def status_transitions(records: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive observations of a flight."""
    flights = has_flight_code(records).select(
        "flight_date", "flight_icao", "run_date", "page_id", "pos", "flight_status"
    )
    ordered = Window.partitionBy("flight_date", "flight_icao").orderBy("run_date", "page_id", "pos")
    pairs = flights.select(
        F.lag("flight_status").over(ordered).alias("from_status"),
        F.col("flight_status").alias("to_status"),
    )
    changed = pairs.where(
        F.col("from_status").isNotNull() & F.col("to_status").isNotNull()
        & (F.col("from_status") != F.col("to_status"))
    )
    return changed.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def daily_status_counts_report(records: DataFrame) -> DataFrame:
    return records.groupBy("run_date", "flight_status").agg(F.count(F.lit(1)).alias("records"))


def poll_lags(records: DataFrame) -> DataFrame:
    """How many days after (negative: before) its flight date each record was polled."""
    dated = records.where(valid_iso_date(F.col("flight_date")))
    lag = F.datediff(F.col("run_date"), F.to_date("flight_date", "yyyy-MM-dd")).cast("int")
    return dated.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("records"))


def busiest_routes(latest: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` routes by number of flights (each flight's latest record)."""
    routes = latest.where(_code("departure_icao") & _code("arrival_icao")).groupBy(
        "departure_icao", "arrival_icao"
    ).agg(F.count(F.lit(1)).alias("flights"))
    order = [F.col("flights").desc(), "departure_icao", "arrival_icao"]
    best = routes.orderBy(*order).limit(top)
    # At most ``top`` rows reach this window.
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "departure_icao", "arrival_icao", "flights",
    )


def departure_airport_delays_report(latest: DataFrame) -> DataFrame:
    """Per departure airport of active or landed flights: flights, reported
    delays, mean delay and the share delayed 15 minutes or more."""
    moving = latest.where(F.col("departure_icao").isNotNull() & F.col("flight_status").isin("active", "landed"))
    delay = F.col("departure_delay")
    agg = moving.groupBy("departure_icao").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(delay).alias("reported"),
        F.avg(delay).alias("avg_departure_delay"),
        F.count_if(delay >= 15).alias("delayed"),
    )
    return agg.select(
        "departure_icao", "flights", "reported", "avg_departure_delay",
        ratio_percent(F.col("delayed"), F.col("reported")).alias("delayed_per"),
    )


def _landed(latest: DataFrame) -> DataFrame:
    return latest.where((F.col("flight_status") == "landed") & F.col("airline_icao").isNotNull())


def _arrival_delay_or_zero():
    return F.coalesce(F.col("arrival_delay"), F.lit(0.0))


def airline_daily_ontime_report(latest: DataFrame) -> DataFrame:
    """Per airline and flight date: landed flights, share arriving under 15
    minutes late (unknown delays count as 0) and mean arrival delay."""
    delay = _arrival_delay_or_zero()
    agg = _landed(latest).groupBy("airline_icao", "flight_date").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(delay < 15).alias("ontime"),
        F.avg(delay).alias("avg_arrival_delay"),
    )
    return agg.select(
        "airline_icao", "flight_date", "landed",
        ratio_percent(F.col("ontime"), F.col("landed")).alias("ontime_per"),
        "avg_arrival_delay",
    )


def hourly_departures(latest: DataFrame) -> DataFrame:
    """Per departure airport and scheduled local hour: flights and mean delay."""
    sched = F.col("departure_scheduled")
    timed = latest.where(
        F.col("departure_icao").isNotNull()
        & sched.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]")
    )
    hour = F.substring(sched, 12, 2).cast("int")
    return timed.groupBy("departure_icao", hour.alias("local_hour")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(F.coalesce(F.col("departure_delay"), F.lit(0.0))).alias("avg_departure_delay"),
    )


def weekday_ontime_report(latest: DataFrame) -> DataFrame:
    """Per airline and ISO weekday (1 = Monday): landed flights and on-time percentage."""
    dated = _landed(latest).where(valid_iso_date(F.col("flight_date")))
    weekday = ((F.dayofweek(F.to_date("flight_date", "yyyy-MM-dd")) + 5) % 7 + 1).cast("int")
    agg = dated.groupBy("airline_icao", weekday.alias("weekday")).agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(_arrival_delay_or_zero() < 15).alias("ontime"),
    )
    return agg.select(
        "airline_icao", "weekday", "landed",
        ratio_percent(F.col("ontime"), F.col("landed")).alias("ontime_per"),
    )


def best_airline_per_route_report(latest: DataFrame) -> DataFrame:
    """For each route, the airline with the lowest mean arrival delay over its
    landed flights (ties to the smallest airline code)."""
    landed = latest.where(
        (F.col("flight_status") == "landed")
        & _code("departure_icao") & _code("arrival_icao") & _code("airline_icao")
    )
    per_airline = landed.groupBy("departure_icao", "arrival_icao", "airline_icao").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(_arrival_delay_or_zero()).alias("avg_arrival_delay"),
    )
    best = per_airline.groupBy("departure_icao", "arrival_icao").agg(
        F.min(F.struct("avg_arrival_delay", "airline_icao", "flights")).alias("b")
    )
    return best.select(
        "departure_icao", "arrival_icao", "b.airline_icao", "b.flights", "b.avg_arrival_delay"
    )


def airline_code_conflicts_report(records: DataFrame) -> DataFrame:
    """Airline codes reported with two or more names, one row per (code, name)."""
    named = records.where(
        _code("airline_icao") & F.col("airline_name").isNotNull()
        & ~F.col("airline_name").isin("", "empty")
    )
    per_name = named.groupBy("airline_icao", "airline_name").agg(F.count(F.lit(1)).alias("records"))
    names = F.count(F.lit(1)).over(Window.partitionBy("airline_icao"))
    return per_name.withColumn("__names", names).where(F.col("__names") >= 2).drop("__names")


def preview_rows(rows: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows by flight date (nulls first), then poll position."""
    return rows.orderBy(F.col("flight_date").asc_nulls_first(), "run_date", "page_id", "pos").limit(n)


# Entry points taking (spark, data folder) -------------------------------------------


def _status(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_status")


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_flight(_status(spark, root))


def route_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    return route_delay_profile_report(clean_flight_status(_status(spark, root)))


def airline_status_mix(spark: SparkSession, root: str) -> DataFrame:
    return airline_status_mix_report(clean_flight_status(_status(spark, root)))


def flight_latest_status(spark: SparkSession, root: str) -> DataFrame:
    return _latest(spark, root)


def flight_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return status_transitions(distinct_records(_status(spark, root)))


def daily_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return daily_status_counts_report(distinct_records(_status(spark, root)))


def late_arrival_lags(spark: SparkSession, root: str) -> DataFrame:
    return poll_lags(distinct_records(_status(spark, root)))


def route_busiest_topk(spark: SparkSession, root: str) -> DataFrame:
    return busiest_routes(_latest(spark, root))


def departure_airport_delays(spark: SparkSession, root: str) -> DataFrame:
    return departure_airport_delays_report(_latest(spark, root))


def airline_daily_ontime(spark: SparkSession, root: str) -> DataFrame:
    return airline_daily_ontime_report(_latest(spark, root))


def hub_hourly_departures(spark: SparkSession, root: str) -> DataFrame:
    return hourly_departures(_latest(spark, root))


def weekday_ontime_profile(spark: SparkSession, root: str) -> DataFrame:
    return weekday_ontime_report(_latest(spark, root))


def best_airline_per_route(spark: SparkSession, root: str) -> DataFrame:
    return best_airline_per_route_report(_latest(spark, root))


def airline_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return airline_code_conflicts_report(distinct_records(_status(spark, root)))


def flight_status_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per record (page_id, pos), dropping landed copies."""
    return without_copies(_status(spark, root))


def status_preview(spark: SparkSession, root: str) -> DataFrame:
    return preview_rows(_status(spark, root))


def poll_day_rows(rows: DataFrame, day: dt.date) -> DataFrame:
    """Every row of poll day ``day`` unchanged; raises when the day has no rows.

    The day filter is pushed into the Parquet scan.
    """
    selected = rows.where(F.col("run_date") == F.lit(day))
    if selected.limit(1).count() == 0:
        raise MissingSnapshotError(f"no flight-status rows for poll day {day}")
    return selected


def status_snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row of poll day 2025-07-04; fails when that day is absent."""
    return poll_day_rows(_status(spark, root), dt.date(2025, 7, 4))


# Sentinel texts the flight-status feed uses in place of a missing value.
STATUS_SENTINELS = ("unknown", "Unknown", "empty")


def status_quality_profile(rows: DataFrame) -> DataFrame:
    """Per column of the landed flight-status rows: total rows and counts of
    null, empty (''), sentinel, non-ASCII, NaN and negative values.

    All counts come from one aggregation pass; repeated landed rows count.
    """
    kinds = {f.name: f.dataType.typeName() for f in rows.schema.fields}
    aggs = [F.count(F.lit(1)).alias("__total")]
    zero = F.lit(0).cast("long")
    for name, kind in kinds.items():
        col = F.col(name)
        text = kind == "string"
        number = kind in ("double", "long", "integer")
        aggs += [
            F.count_if(col.isNull()).alias(f"{name}__null"),
            (F.count_if(col == "") if text else zero).alias(f"{name}__empty"),
            (F.count_if(col.isin(*STATUS_SENTINELS)) if text else zero).alias(f"{name}__sentinel"),
            (F.count_if(col.rlike(r"[^\x00-\x7F]")) if text else zero).alias(f"{name}__non_ascii"),
            (F.count_if(F.isnan(col)) if kind == "double" else zero).alias(f"{name}__nan"),
            (F.count_if(col < 0) if number else zero).alias(f"{name}__negative"),
        ]
    measures = ("null", "empty", "sentinel", "non_ascii", "nan", "negative")
    stats = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("__total").alias("total_rows"),
            *[F.col(f"{name}__{m}").alias(f"{m}_count") for m in measures],
        )
        for name in kinds
    ])
    return rows.agg(*aggs).select(F.explode(stats).alias("s")).select("s.*")


def status_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return status_quality_profile(_status(spark, root))
