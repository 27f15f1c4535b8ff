"""Percentages of a flight count, computed in double precision.

Spark's ``round`` on a double rounds the value's shortest decimal form half
away from zero (``1.15 * 100 / 200`` gives 0.58), which is the rounding the
published tables use; ``bround`` would round half to even instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column, denominator: Column) -> Column:
    """``numerator * 100 / denominator``; null when the denominator is 0 or null.

    Multiplying before dividing keeps the exact doubles of the published formula.
    """
    return F.try_divide(numerator * F.lit(100), denominator)


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round half away from zero (not to even)."""
    return F.round(value, places)


def ratio_percent(numerator: Column, denominator: Column, places: int | None = 2) -> Column:
    """A rounded percentage of two sums; pass ``places=None`` to keep it unrounded."""
    value = percent(numerator, denominator)
    return value if places is None else round_half_up(value, places)
