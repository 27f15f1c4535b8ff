"""A landed table under compaction, and alerts for silent flights, over streams in several batches."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.schemas import STATUS_COLUMNS
from skyledger.sources.tables import read_table
from skyledger.streaming import landing
from skyledger.streaming.landing import LandedTable, files_by_day
from tests.conftest import data_dir


def _rows(df) -> list[tuple]:
    return sorted(map(repr, df.select(*STATUS_COLUMNS).collect()))


def test_very_large_days_keep_several_files(spark, tmp_path, monkeypatch):
    rows = read_table(spark, data_dir("sf0.01"), "flight_status").where("run_date < '2025-01-04'")
    table = LandedTable(spark, str(tmp_path))
    for batch in range(3):
        table.add(rows.where(F.col("page_id") % 3 == batch), batch)
    monkeypatch.setattr(landing, "FILE_BYTES", 1000)
    # Pieces as small as these would be put together again, unlike those of a truly large day.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table.compact()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert _rows(table.read()) == _rows(rows) and min(r.files for r in files_by_day(table).collect()) > 1


def _silent(rows: list[tuple]) -> set[tuple]:
    """Alerts by the rule, one flight at a time."""
    last_poll = max(r[2] for r in rows)
    flights = defaultdict(list)
    for page, pos, polled, date, status, code in rows:
        try:
            last = dt.date.fromisoformat(date or "") + dt.timedelta(days=2)
        except ValueError:
            continue
        if code and polled <= last < last_poll:
            flights[date, code].append((polled, page, pos, status))
    known = {"landed", "cancelled", "diverted", "incident"}
    return {(*k, max(v, key=lambda x: x[:3])[3], max(v)[0]) for k, v in flights.items() if not known & {x[3] for x in v}}
