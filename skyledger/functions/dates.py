"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def valid_iso_date(text: Column) -> Column:
    """True when ``text`` is exactly a real calendar date ``YYYY-MM-DD``."""
    return (
        text.isNotNull()
        & text.rlike(_ISO_DAY)
        & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    )


def scheduled_date(text: Column) -> Column:
    """The calendar date written in the first ten characters of an ISO-8601 time.

    No time-zone shift is applied: ``2025-03-04T23:30:00-07:00`` gives
    2025-03-04. Null and ``''`` give null; any other text that is not a date
    fails the job (the cast is strict under ANSI mode).
    """
    day = F.substring(F.nullif(text, F.lit("")), 1, 10)
    malformed = F.raise_error(F.concat(F.lit("not a scheduled time: "), text))
    return F.when(day.isNull() | day.rlike(_ISO_DAY), day.cast("date")).otherwise(malformed)


def iso_instant(text: Column) -> Column:
    """The instant of an ISO-8601 time with a UTC offset, or null if it is not one.

    Seconds and their fraction may be missing, and so may the offset's colon.
    """
    colon = F.regexp_replace(text, r"([+-][0-9]{2})([0-9]{2})$", "$1:$2")
    return F.try_to_timestamp(colon, F.lit("yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]XXX"))


def local_date(instant: Column, zone: str, session_zone: str) -> Column:
    """The calendar day of an instant on the clock of ``zone``."""
    wall_clock = instant.cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.lit(session_zone), F.lit(zone), wall_clock))


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return year * F.lit(12) + (month - F.lit(1))
