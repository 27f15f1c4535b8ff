"""Reports over the delay-cause star: carriers, months, causes and locations.

Every report takes the fact's rows with their natural codes
(``delay_star.delay_star_rows`` or ``delay_star.star_rows_from_tables``).
Rates are ratios of sums, never averages of the stored row percentages, and
like the published percentages they do not subtract cancelled or diverted
flights from on-time. Each report aggregates first (with map-side partial
aggregation), so any window below runs over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import month_index
from skyledger.functions.percent import ratio_percent
from skyledger.operators.cleaning import clean_delay_causes
from skyledger.plans.delay_star import delay_star_rows
from skyledger.schemas import DELAY_CAUSES
from skyledger.sources.tables import read_table

def _flights():
    return F.sum("arr_flights")


def _late():
    return F.sum("arr_del15")


def _ontime(flights: str = "flights", late: str = "late"):
    return ratio_percent(F.col(flights) - F.col(late), F.col(flights))


def carrier_scorecard_report(rows: DataFrame) -> DataFrame:
    """Per (carrier, carrier_name): flights, late flights and the on-time,
    cancelled and diverted percentages, ranked by on-time percentage."""
    agg = rows.groupBy("carrier", "carrier_name").agg(
        _flights().alias("flights"),
        _late().alias("late"),
        F.sum("arr_cancelled").alias("cancelled"),
        F.sum("arr_diverted").alias("diverted"),
    )
    scored = agg.select(
        "carrier", "carrier_name", "flights", "late",
        _ontime().alias("ontime_per"),
        ratio_percent(F.col("cancelled"), F.col("flights")).alias("cancelled_per"),
        ratio_percent(F.col("diverted"), F.col("flights")).alias("diverted_per"),
    )
    # One row per carrier and name: a small, bounded set to rank.
    by_ontime = Window.orderBy(F.col("ontime_per").desc_nulls_last())
    return scored.withColumn("ontime_rank", F.rank().over(by_ontime).cast("int"))


def monthly_delay_profile_report(rows: DataFrame) -> DataFrame:
    """Per calendar month across years: flights, on-time percentage and
    delay minutes per late flight."""
    agg = rows.groupBy("month").agg(
        _flights().alias("flights"), _late().alias("late"), F.sum("arr_delay").alias("minutes")
    )
    return agg.select(
        "month", "flights", _ontime().alias("ontime_per"),
        F.try_divide(F.col("minutes"), F.col("late")).alias("minutes_per_late"),
    )


def delay_cause_breakdown_report(rows: DataFrame) -> DataFrame:
    """Per year and cause: late flights, minutes and the cause's share of the
    year's delay minutes over the five causes."""
    sums = []
    for cause, ct, minutes in DELAY_CAUSES:
        sums += [F.sum(ct).alias(f"{cause}__late"), F.sum(minutes).alias(f"{cause}__min")]
    per_year = rows.groupBy("year").agg(*sums)
    total = sum((F.col(f"{cause}__min") for cause, _, _ in DELAY_CAUSES), F.lit(0.0))
    causes = F.array(*[
        F.struct(
            F.lit(cause).alias("cause"),
            F.col(f"{cause}__late").alias("late_flights"),
            F.col(f"{cause}__min").alias("minutes"),
        )
        for cause, _, _ in DELAY_CAUSES
    ])
    exploded = per_year.select("year", total.alias("total"), F.explode(causes).alias("c"))
    return exploded.select(
        "year", "c.cause", "c.late_flights", "c.minutes",
        F.try_divide(F.col("c.minutes") * 100, F.col("total")).alias("minutes_share"),
    )


def location_delay_profile_report(rows: DataFrame) -> DataFrame:
    """On-time percentage per airport, with subtotals per city, state and overall."""
    agg = rows.rollup("state", "city", "airport").agg(
        F.grouping_id().alias("gid"), _flights().alias("flights"), _late().alias("late")
    )
    level = (
        F.when(F.col("gid") == 0, "airport")
        .when(F.col("gid") == 1, "city")
        .when(F.col("gid") == 3, "state")
        .otherwise("all")
    )
    return agg.select(
        level.alias("level"), "state", "city", "airport", "flights", _ontime().alias("ontime_per")
    )


def carrier_yearly_trend_report(rows: DataFrame) -> DataFrame:
    """Per carrier code and year: on-time percentage and its change in
    percentage points from the carrier's previous calendar year."""
    agg = rows.groupBy("carrier", "year").agg(_flights().alias("flights"), _late().alias("late"))
    scored = agg.withColumn("ontime_per", _ontime())
    previous_year = Window.partitionBy("carrier").orderBy("year").rangeBetween(-1, -1)
    prior = F.first("ontime_per").over(previous_year)
    return scored.select(
        "carrier", "year", "flights", "late", "ontime_per",
        (F.col("ontime_per") - prior).alias("change_pp"),
    )


def carrier_rolling_ontime_report(rows: DataFrame) -> DataFrame:
    """Per carrier and month: on-time percentage over the trailing twelve
    calendar months, and how many of them have rows."""
    agg = rows.groupBy("carrier", "year", "month").agg(
        _flights().alias("flights"), _late().alias("late")
    ).withColumn("mi", month_index(F.col("year"), F.col("month")))
    trailing = Window.partitionBy("carrier").orderBy("mi").rangeBetween(-11, 0)
    return agg.select(
        "carrier", "year", "month",
        ratio_percent(
            F.sum("flights").over(trailing) - F.sum("late").over(trailing),
            F.sum("flights").over(trailing),
        ).alias("ontime_12m"),
        F.count(F.lit(1)).over(trailing).cast("int").alias("months_present"),
    )


def airport_carrier_ranking_report(rows: DataFrame) -> DataFrame:
    """Within each airport and year, carriers ranked by on-time percentage."""
    agg = rows.groupBy("airport", "year", "carrier").agg(
        _flights().alias("flights"), _late().alias("late")
    ).withColumn("ontime_per", _ontime())
    by_ontime = Window.partitionBy("airport", "year").orderBy(F.col("ontime_per").desc_nulls_last())
    return agg.select(
        "airport", "year", "carrier", "flights", "ontime_per",
        F.rank().over(by_ontime).cast("int").alias("rank_in_airport"),
    )


def worst_airport_months_report(rows: DataFrame, top: int = 20, min_flights: float = 100.0) -> DataFrame:
    """The ``top`` airport-months by share of late arrivals, among those with
    at least ``min_flights`` arriving flights."""
    agg = rows.groupBy("airport", "year", "month").agg(
        _flights().alias("flights"), _late().alias("late")
    ).where(F.col("flights") >= min_flights)
    ranked_order = [F.col("late_per").desc(), "airport", "year", "month"]
    best = (
        agg.select("airport", "year", "month", "flights",
                   F.try_divide(F.col("late") * 100, F.col("flights")).alias("late_per"))
        .orderBy(*ranked_order)
        .limit(top)
    )
    # At most ``top`` rows reach this window.
    numbered = best.withColumn("rank", F.row_number().over(Window.orderBy(*ranked_order)).cast("int"))
    return numbered.select("rank", "airport", "year", "month", "flights", "late_per")


def seasonal_airport_index_report(rows: DataFrame) -> DataFrame:
    """Per airport and calendar month: on-time percentage against the
    airport's all-month level, and the month's rank within the airport."""
    agg = rows.groupBy("airport", "month").agg(_flights().alias("flights"), _late().alias("late"))
    airport = Window.partitionBy("airport")
    scored = agg.select(
        "airport", "month", "flights", _ontime().alias("ontime_per"),
        ratio_percent(
            F.sum("flights").over(airport) - F.sum("late").over(airport),
            F.sum("flights").over(airport),
        ).alias("airport_ontime_per"),
    )
    by_ontime = Window.partitionBy("airport").orderBy(F.col("ontime_per").desc_nulls_last())
    return scored.select(
        "airport", "month", "flights", "ontime_per", "airport_ontime_per",
        (F.col("ontime_per") - F.col("airport_ontime_per")).alias("index_pp"),
        F.rank().over(by_ontime).cast("int").alias("month_rank"),
    )


def cause_minutes_by_carrier_report(rows: DataFrame) -> DataFrame:
    """Per carrier and year: delay minutes by cause side by side, their total
    and the largest cause (ties to the earlier cause; null when all are 0)."""
    names = [cause for cause, _, _ in DELAY_CAUSES]
    agg = rows.groupBy("carrier", "year").agg(
        *[F.sum(minutes).alias(f"{cause}_min") for cause, _, minutes in DELAY_CAUSES]
    )
    values = [F.col(f"{n}_min") for n in names]
    top = F.greatest(*values)
    largest = F.lit(None).cast("string")
    for name, value in reversed(list(zip(names, values))):
        largest = F.when(value == top, F.lit(name)).otherwise(largest)
    all_zero = F.lit(True)
    for value in values:
        all_zero = all_zero & (value == 0)
    total = values[0]
    for value in values[1:]:
        total = total + value
    return agg.select(
        "carrier", "year", *[f"{n}_min" for n in names],
        total.alias("total_min"),
        F.when(all_zero, F.lit(None)).otherwise(largest).alias("largest_cause"),
    )


def cancellation_trend_report(clean: DataFrame) -> DataFrame:
    """National cancellation and diversion percentages per month, with the
    trailing twelve-month cancellation percentage (over cleaned rows)."""
    agg = clean.groupBy("year", "month").agg(
        _flights().alias("flights"),
        F.sum("arr_cancelled").alias("cancelled"),
        F.sum("arr_diverted").alias("diverted"),
    ).withColumn("mi", month_index(F.col("year"), F.col("month")))
    # One row per calendar month: a small, bounded series.
    trailing = Window.orderBy("mi").rangeBetween(-11, 0)
    return agg.select(
        "year", "month", "flights",
        ratio_percent(F.col("cancelled"), F.col("flights")).alias("cancelled_per"),
        ratio_percent(F.col("diverted"), F.col("flights")).alias("diverted_per"),
        ratio_percent(F.sum("cancelled").over(trailing), F.sum("flights").over(trailing)).alias("cancelled_12m"),
    )


# Entry points taking (spark, data folder) -------------------------------------------


def _star_rows(spark: SparkSession, root: str) -> DataFrame:
    return delay_star_rows(clean_delay_causes(read_table(spark, root, "delay_stats")))


def carrier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return carrier_scorecard_report(_star_rows(spark, root))


def monthly_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    return monthly_delay_profile_report(_star_rows(spark, root))


def delay_cause_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return delay_cause_breakdown_report(_star_rows(spark, root))


def location_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    return location_delay_profile_report(_star_rows(spark, root))


def carrier_yearly_trend(spark: SparkSession, root: str) -> DataFrame:
    return carrier_yearly_trend_report(_star_rows(spark, root))


def carrier_rolling_ontime(spark: SparkSession, root: str) -> DataFrame:
    return carrier_rolling_ontime_report(_star_rows(spark, root))


def airport_carrier_ranking(spark: SparkSession, root: str) -> DataFrame:
    return airport_carrier_ranking_report(_star_rows(spark, root))


def worst_airport_months(spark: SparkSession, root: str) -> DataFrame:
    return worst_airport_months_report(_star_rows(spark, root))


def seasonal_airport_index(spark: SparkSession, root: str) -> DataFrame:
    return seasonal_airport_index_report(_star_rows(spark, root))


def cause_minutes_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    return cause_minutes_by_carrier_report(_star_rows(spark, root))


def cancellation_trend(spark: SparkSession, root: str) -> DataFrame:
    return cancellation_trend_report(clean_delay_causes(read_table(spark, root, "delay_stats")))


def carrier_cause_shift_report(rows: DataFrame) -> DataFrame:
    """Per carrier code, year and cause: the cause's share of the carrier's late
    flights that year (sum of the cause's _ct over sum of arr_del15, in percent,
    rounded) and its change in percentage points from the previous year."""
    agg = rows.groupBy("carrier", "year").agg(
        _late().alias("late"), *[F.sum(ct).alias(f"{cause}__ct") for cause, ct, _ in DELAY_CAUSES]
    )
    causes = F.array(*[
        F.struct(F.lit(cause).alias("cause"), F.col(f"{cause}__ct").alias("late_flights"))
        for cause, _, _ in DELAY_CAUSES
    ])
    shares = agg.select("carrier", "year", "late", F.explode(causes).alias("c")).select(
        "carrier", "year", "c.cause", "c.late_flights",
        ratio_percent(F.col("c.late_flights"), F.col("late")).alias("share_per"),
    )
    previous_year = Window.partitionBy("carrier", "cause").orderBy("year").rangeBetween(-1, -1)
    return shares.withColumn("change_pp", F.col("share_per") - F.first("share_per").over(previous_year))


def carrier_cause_shift(spark: SparkSession, root: str) -> DataFrame:
    return carrier_cause_shift_report(_star_rows(spark, root))
