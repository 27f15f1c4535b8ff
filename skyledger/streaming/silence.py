"""Alerts for flights whose updates stop before their outcome is known.

Spark keeps the flights of each date in a few states, each with a timer in event
time. The clock is the latest poll day seen on any flight, so a flight that is
never heard of again still gets its alert, and a date's states are dropped once
their timers end.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skyledger.functions.dates import valid_iso_date
from skyledger.operators.records import FLIGHT_KEY
from skyledger.streaming.ingest import stream_folder
from skyledger.streaming.state import record_stream

OUTCOMES = ("landed", "cancelled", "diverted", "incident")
WAIT_DAYS = 2
ALERTS = "flight_date string, flight_icao string, flight_status string, run_date date"
STATES = 16  # a date's flights are spread over so many, which bounds the size of one
_DAY_MS = 86_400_000


def silent_flights(records: DataFrame, wait_days: int = WAIT_DAYS, states: int = STATES) -> DataFrame:
    """Alerts of a stream of landed ``records`` that arrive by rising ``run_date``.

    A flight is silent if none of its records up to ``wait_days`` days after its
    date tells its outcome. The alert holds the latest of them and is sent when
    the first record of a later poll day arrives, whatever its flight. Records
    that come again or too late change nothing.
    """
    # Midnight in UTC, whatever the session's time zone. A second's delay keeps the day's later batches in time.
    polled = records.withColumn("polled", F.timestamp_seconds(F.unix_date("run_date") * 86_400)).withWatermark("polled", "1 second")
    last_day = F.date_add(F.try_to_date("flight_date", "yyyy-MM-dd"), wait_days)
    in_time = F.floor(F.unix_seconds("polled") / 86_400) <= F.unix_date(last_day)
    # One condition on the clock's own column: taken apart, some of it would be checked before the
    # clock is read, and records left out there could not move it.
    counts = F.coalesce(in_time & valid_iso_date(F.col("flight_date")) & (F.col("flight_icao") != ""), F.lit(False))

    def follow(key: tuple[str, int], rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Of each flight: whether its outcome is known, and its latest record.
        flights = json.loads(state.get[0]) if state.exists else {}
        if state.hasTimedOut:
            state.remove()
            silent = [(key[0], code, last[3], dt.date.fromisoformat(last[0])) for code, (known, last) in flights.items() if not known]
            yield pd.DataFrame(silent, columns=["flight_date", "flight_icao", "flight_status", "run_date"])
            return
        for part in rows:
            statuses = part["flight_status"].astype(object).where(part["flight_status"].notna(), None)
            days = part["run_date"].map(dt.date.isoformat)
            for code, *record in zip(part["flight_icao"], days, part["page_id"].tolist(), part["pos"].tolist(), statuses, strict=True):
                known, last = flights.get(code, (False, record))
                flights[code] = (known or record[3] in OUTCOMES, max(last, record, key=lambda r: r[:3]))
        state.update((json.dumps(flights),))
        ends = (dt.date.fromisoformat(key[0]) - dt.date(1970, 1, 1)).days + wait_days
        state.setTimeoutTimestamp(ends * _DAY_MS + _DAY_MS // 2)  # after the last day's clock, before the next day's

    share = F.pmod(F.xxhash64("flight_icao"), F.lit(states)).alias("share")
    wanted = polled.where(counts).select(*FLIGHT_KEY, "flight_status", "run_date", "page_id", "pos", "polled", share)
    return wanted.groupBy("flight_date", "share").applyInPandasWithState(
        follow, ALERTS, "flights string", "append", GroupStateTimeout.EventTimeTimeout
    )


def run_silent_flights(records: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Start the query that adds each alert to ``out/alerts`` exactly once, also across restarts."""
    writer = silent_flights(records).writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoint").outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer).start(f"{out}/alerts")


def silent_flights_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every alert for a flight that fell silent, once all records of ``root`` have arrived."""
    out = stream_folder(spark, root, "silent_flights")
    run_silent_flights(record_stream(spark, root, "flight_status.parquet"), out).awaitTermination()
    return spark.read.schema(ALERTS).parquet(f"{out}/alerts")
