"""Flights one after another: the quickest journeys, and delays handed on."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import iso_instant
from skyledger.functions.percent import ratio_percent
from skyledger.operators.records import distinct_records, latest_fields
from skyledger.plans.network import busiest_departure, route_graph
from skyledger.session import scratch_path
from skyledger.sources.tables import read_table

CHANGE_MINUTES = 45
LATE_MINUTES = 15
_DAY = 86_400_000_000  # microseconds


def earliest_arrivals(flights: DataFrame, source: str, change_minutes: int = CHANGE_MINUTES) -> DataFrame:
    """Per day and airport, the earliest arrival from ``source`` and the fewest flights that reach it then.

    ``flights(flight_date, src, dst, leaves, arrives)`` connect on the same day
    if the next leaves at least ``change_minutes`` after the one before arrives.

    Round n finds what n flights reach earlier than fewer do, starting only from
    the airports that round n - 1 improved. Arrivals are one row for each day
    and airport, so they are what moves; the flights stay where they are.
    """
    spark = flights.sparkSession
    flights = flights.where(F.col("dst") != source).repartition("flight_date", "src").persist(StorageLevel.MEMORY_AND_DISK)
    folder = scratch_path(spark, "arrivals")
    found = flights.where(F.col("src") == source)
    rounds = 1
    while True:
        earliest = found.groupBy("flight_date", F.col("dst").alias("icao")).agg(F.min("arrives").alias("arrives"))
        if rounds > 1:
            known = reached.groupBy("flight_date", "icao").agg(F.min("arrives").alias("known"))
            better = F.col("known").isNull() | (F.col("arrives") < F.col("known"))
            earliest = earliest.join(known, ["flight_date", "icao"], "left").where(better).drop("known")
        earliest.write.parquet(f"{folder}/flights={rounds}")
        reached = spark.read.schema("flight_date string, icao string, arrives timestamp, flights int").parquet(folder)
        latest = reached.where(F.col("flights") == rounds).select("flight_date", F.col("icao").alias("src"), F.col("arrives").alias("there"))
        if latest.isEmpty():
            break
        in_time = F.col("leaves") >= F.col("there") + F.make_dt_interval(mins=F.lit(change_minutes))
        found = flights.join(latest, ["flight_date", "src"]).where(in_time)
        rounds += 1
    flights.unpersist()
    best = reached.groupBy("flight_date", "icao").agg(F.min(F.struct("arrives", "flights")).alias("best"))
    return best.select("flight_date", "icao", F.col("best.arrives").alias("earliest_arrival"), "best.flights")


def _late(delay: str) -> Column:
    return F.coalesce(F.nanvl(F.col(delay), F.lit(0.0)) >= LATE_MINUTES, F.lit(False))


def late_after_late(flights: DataFrame) -> DataFrame:
    """Per airport and airline, how often departures leave late after a late and after a punctual arrival.

    ``flights`` are landed flights as text times and codes. A departure follows
    the airline's latest other arrival there within 24 hours before it; of
    several at that instant, one late one is enough.

    This is an as-of join without pairs: arrivals are counted per instant and
    laid beside the departures in order of time. They are split by day, each
    arrival standing in its own and the next one, so that no airline's hub has
    to be sorted as a whole.
    """
    known = flights.select(
        "airline_icao", "departure_icao", "arrival_icao",
        F.unix_micros(iso_instant(F.col("departure_scheduled"))).alias("leaves"),
        F.unix_micros(iso_instant(F.col("arrival_scheduled"))).alias("arrives"),
        _late("departure_delay").alias("left_late"), _late("arrival_delay").cast("long").alias("came_late"),
    ).where("airline_icao != ''")
    keys = ["airline_icao", "airport", "day"]

    def day(at: str) -> Column:
        return F.floor(F.col(at) / _DAY)

    instants = (
        known.where("arrival_icao != '' and arrives is not null")
        .groupBy("airline_icao", F.col("arrival_icao").alias("airport"), F.col("arrives").alias("at"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("came_late").alias("late"))
        .select("*", F.explode(F.array(day("at"), day("at") + 1)).alias("day"))
        .withColumn("here", F.struct("at", "n", "late"))
    )
    before = F.lag("here").over(Window.partitionBy(*keys).orderBy("at"))
    arrivals = instants.select(*keys, "at", F.struct("here", before.alias("before")).alias("arrival"))
    # A flight that ends where it began must not count as what came before itself.
    own = F.when(F.col("arrival_icao") == F.col("departure_icao"), F.struct(F.col("arrives").alias("at"), "came_late"))
    departures = known.where("departure_icao != '' and leaves is not null").select(
        "airline_icao", F.col("departure_icao").alias("airport"), day("leaves").alias("day"), F.col("leaves").alias("at"),
        F.struct("left_late", own.alias("own")).alias("departure"),
    )
    both = arrivals.unionByName(departures, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys).orderBy("at", F.col("departure").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    fed = both.withColumn("last", F.last("arrival", ignorenulls=True).over(so_far)).where("departure is not null")
    itself = F.coalesce(F.col("departure.own.at") == F.col("last.here.at"), F.lit(False))
    feeder = (
        F.when(~itself, F.col("last.here"))
        .when(F.col("last.here.n") == 1, F.col("last.before"))
        .otherwise(F.struct(F.col("last.here.at").alias("at"), F.col("last.here.n").alias("n"),
                            (F.col("last.here.late") - F.col("departure.own.came_late")).alias("late")))
    )
    judged = fed.withColumn("feeder", feeder).where(F.col("feeder.at") >= F.col("at") - _DAY)
    after_late, left_late = F.col("feeder.late") > 0, F.col("departure.left_late")
    counted = judged.groupBy(F.col("airport").alias("departure_icao"), "airline_icao").agg(
        F.count_if(~after_late).alias("after_ontime"), F.count_if(~after_late & left_late).alias("late_after_ontime"),
        F.count_if(after_late).alias("after_late"), F.count_if(after_late & left_late).alias("late_after_late"),
    )
    return counted.withColumn(
        "extra_late_pp",
        ratio_percent(F.col("late_after_late").cast("double"), F.col("after_late"))
        - ratio_percent(F.col("late_after_ontime").cast("double"), F.col("after_ontime")),
    )


# Entry points taking (spark, data folder) -------------------------------------------


def earliest_arrival(spark: SparkSession, root: str) -> DataFrame:
    """How early a traveller can be at every airport on each day, leaving the busiest one."""
    records = read_table(spark, root, "flight_status")
    source = busiest_departure(route_graph(distinct_records(records.select("page_id", "pos", "departure_icao", "arrival_icao")))[1])
    latest = latest_fields(records, "departure_icao", "arrival_icao", "departure_scheduled", "arrival_scheduled")
    flights = latest.where("flight_date is not null and departure_icao != '' and arrival_icao != ''").select(
        "flight_date", F.col("departure_icao").alias("src"), F.col("arrival_icao").alias("dst"),
        iso_instant(F.col("departure_scheduled")).alias("leaves"), iso_instant(F.col("arrival_scheduled")).alias("arrives"),
    )
    return earliest_arrivals(flights.where("arrives > leaves"), source or "")


def delay_propagation(spark: SparkSession, root: str) -> DataFrame:
    """Where airlines hand on delays: late departures after late arrivals, against those after punctual ones."""
    wanted = ("flight_status", "airline_icao", "departure_icao", "arrival_icao", "departure_scheduled",
              "arrival_scheduled", "departure_delay", "arrival_delay")
    latest = latest_fields(read_table(spark, root, "flight_status"), *wanted)
    return late_after_late(latest.where("flight_status = 'landed'"))
