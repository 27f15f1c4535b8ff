"""Flight-status records: de-duplication and per-flight latest state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import stored

FLIGHT_KEY = ("flight_date", "flight_icao")
LATEST_FIELDS = (
    "airline_icao", "flight_status", "departure_icao", "arrival_icao",
    "departure_delay", "arrival_delay", "departure_scheduled", "run_date",
)


def distinct_records(rows: DataFrame) -> DataFrame:
    """One row per record (``page_id``, ``pos``); landed copies are identical.

    Rows are dealt by record first. Copies seldom lie in one file, so looking for
    them there would only sort whole files in memory.
    """
    return rows.repartition("page_id", "pos").dropDuplicates(["page_id", "pos"])


def without_copies(rows: DataFrame) -> DataFrame:
    """:func:`distinct_records` for whole rows of which few are copies.

    Only the records' ids are shuffled, and the rows of records that came more than once.
    """
    came = rows.groupBy("page_id", "pos").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    repeated = stored(came.select(F.col("page_id").alias("_page"), F.col("pos").alias("_pos")), "repeated-records")
    same = rows["page_id"].eqNullSafe(repeated["_page"]) & rows["pos"].eqNullSafe(repeated["_pos"])
    copies = distinct_records(rows.join(repeated, same, "left_semi"))
    return rows.join(repeated, same, "left_anti").unionByName(copies)


def has_flight_code(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("flight_icao").isNotNull() & (F.col("flight_icao") != ""))


def position(prefix: str = "") -> Column:
    """A record's observation order: poll day, page, position in the page."""
    return F.struct(F.col(prefix + "run_date"), F.col(prefix + "page_id"), F.col(prefix + "pos"))


def latest_per_flight(rows: DataFrame) -> DataFrame:
    """Latest record of each flight with its number of distinct observations.

    Rows are clustered by flight once; the de-duplication of landed copies and
    the per-flight aggregation then run on that same partitioning, so the job
    shuffles once. A flight holds only its own polls, so no group is hot.
    """
    flights = has_flight_code(rows).select(
        *FLIGHT_KEY, "page_id", "pos", *[c for c in LATEST_FIELDS if c != "run_date"], "run_date"
    )
    clustered = flights.repartition(*FLIGHT_KEY)
    records = clustered.dropDuplicates([*FLIGHT_KEY, "page_id", "pos"])
    latest = F.max_by(F.struct(*LATEST_FIELDS), position())
    out = records.groupBy(*FLIGHT_KEY).agg(
        latest.alias("latest"), F.count(F.lit(1)).alias("observations")
    )
    return out.select(*FLIGHT_KEY, *[F.col(f"latest.{c}").alias(c) for c in LATEST_FIELDS], "observations")


def latest_fields(rows: DataFrame, *fields: str) -> DataFrame:
    """Each flight's key and the given fields of its latest record.

    Landed copies are identical, so they need not be removed. Rows are dealt by
    flight first: a task then sorts its share of the flights, never a whole file.
    """
    needed = dict.fromkeys([*FLIGHT_KEY, "run_date", "page_id", "pos", *fields])
    clustered = has_flight_code(rows).select(*needed).repartition(*FLIGHT_KEY)
    latest = clustered.groupBy(*FLIGHT_KEY).agg(F.max_by(F.struct(*fields), position()).alias("latest"))
    return latest.select(*FLIGHT_KEY, "latest.*")
