"""Row-wise cleaning of the two feeds; narrow transformations only (no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import scheduled_date
from skyledger.functions.labels import split_airport_label
from skyledger.functions.percent import ratio_percent
from skyledger.functions.text import blank_to_unknown, strip_non_ascii
from skyledger.schemas import (
    DELAY_CLEAN_COLUMNS,
    DELAY_COLUMNS,
    SHARE_PERCENTS,
    STATUS_FIELDS,
)


def clean_delay_causes(raw: DataFrame) -> DataFrame:
    """Clean monthly delay-cause rows (31 columns out).

    * drop a row when any of the 21 columns is null or NaN (empty text stays);
    * split ``airport_name`` into ``city``, ``state`` and the airport's name;
    * add ``ontime_per`` = (flights - late) * 100 / flights and seven shares
      ``x * 100 / flights``, rounded to 2 places half away from zero; null when
      there were no flights. Cancelled and diverted flights are not subtracted
      from on-time, so the eight percentages can add up to more than 100.
    """
    complete = raw.select(*DELAY_COLUMNS).dropna(how="any")
    city, state, name = split_airport_label(F.col("airport_name"))
    flights = F.col("arr_flights")
    derived = {
        "airport_name": name,
        "city": city,
        "state": state,
        "ontime_per": ratio_percent(flights - F.col("arr_del15"), flights),
    }
    for out, numerator in SHARE_PERCENTS:
        derived[out] = ratio_percent(F.col(numerator), flights)
    return complete.withColumns(derived).select(*DELAY_CLEAN_COLUMNS)


def in_delay_star(clean: DataFrame) -> DataFrame:
    """Cleaned rows that the delay fact keeps: a parsed state and airport name.

    The fact's key joins use SQL equality, so a row whose label did not parse
    (null state or name) finds no airport or state member and is left out.
    """
    return clean.where(
        F.col("city").isNotNull() & F.col("state").isNotNull() & F.col("airport_name").isNotNull()
    )


def clean_flight_status(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean landed flight-status rows (13 columns, plus ``keep`` columns).

    * null or NaN delays become 0;
    * scheduled times become the date written in them (no zone shift);
    * ``''`` and ``'empty'`` airline names, and ``''`` flight / airport codes,
      become ``'Unknown'``; ``airline_icao`` and nulls are left alone;
    * non-ASCII characters are deleted from both airport names;
    * rows whose status is exactly ``'unknown'`` (null stays) and rows without a
      departure or arrival airport are dropped.
    """
    filled = rows.fillna(0.0, subset=["departure_delay", "arrival_delay"])
    cleaned = filled.withColumns(
        {
            "departure_scheduled": scheduled_date(F.col("departure_scheduled")),
            "arrival_scheduled": scheduled_date(F.col("arrival_scheduled")),
            "airline_name": blank_to_unknown(F.col("airline_name"), ("", "empty")),
            "flight_icao": blank_to_unknown(F.col("flight_icao")),
            "arrival_icao": blank_to_unknown(F.col("arrival_icao")),
            "departure_icao": blank_to_unknown(F.col("departure_icao")),
            "departure_airport": strip_non_ascii(F.col("departure_airport")),
            "arrival_airport": strip_non_ascii(F.col("arrival_airport")),
        }
    )
    kept = cleaned.where(
        ~F.col("flight_status").eqNullSafe(F.lit("unknown"))
        & F.col("departure_airport").isNotNull()
        & F.col("arrival_airport").isNotNull()
    )
    return kept.select(*STATUS_FIELDS, *keep)
