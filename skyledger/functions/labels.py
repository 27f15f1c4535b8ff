"""Parsing of airport labels of the form ``City, ST: Airport Name``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_airport_label(label: Column) -> tuple[Column, Column, Column]:
    """Return ``(city, state, name)`` parsed from a label.

    The label is split on ``', '``: the first piece is the city; the second
    piece, split on ``': '``, gives the state and the airport name. Missing
    pieces are null and extra pieces are ignored; text is kept verbatim.
    """
    pieces = F.split(label, ", ")
    rest = F.split(F.get(pieces, 1), ": ")
    return F.get(pieces, 0), F.get(rest, 0), F.get(rest, 1)
