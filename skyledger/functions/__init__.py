"""Column expressions built from Spark's own functions (no Python UDFs)."""

from skyledger.functions.dates import (
    iso_instant,
    local_date,
    month_index,
    scheduled_date,
    valid_iso_date,
)
from skyledger.functions.labels import split_airport_label
from skyledger.functions.percent import percent, ratio_percent, round_half_up

__all__ = [
    "iso_instant",
    "local_date",
    "month_index",
    "percent",
    "ratio_percent",
    "round_half_up",
    "scheduled_date",
    "split_airport_label",
    "valid_iso_date",
]
