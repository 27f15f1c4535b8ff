"""Landed copies and latest records, over rows made up here."""

from __future__ import annotations

import pytest

from skyledger.operators.records import distinct_records, latest_fields, without_copies


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def records(spark):
    rows = [(p, q, f"2025-01-0{1 + p % 3}", f"XA{q}", p * 10 + (q or 0)) for p in range(6) for q in (0, 1, None)]
    schema = "page_id long, pos int, flight_date string, flight_icao string, departure_delay int"
    return spark.createDataFrame(rows + rows[:5] + rows[:2], schema).selectExpr("*", "date'2025-01-02' AS run_date")


def test_latest_records_are_not_sorted_file_by_file(records):
    latest = latest_fields(records, "departure_delay")
    assert "Aggregate" not in _plan(latest).rsplit("Exchange", 1)[1]
    found = {(r.flight_date, r.flight_icao): r.departure_delay for r in latest.collect()}
    assert len(found) == 9 and found["2025-01-01", "XA1"] == 31


def test_distinct_records_are_not_sorted_file_by_file(records):
    assert "Aggregate" not in _plan(distinct_records(records)).rsplit("Exchange", 1)[1]


def test_only_copies_are_shuffled(records):
    found = without_copies(records)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, records.distinct().collect()))
    assert _plan(without_copies(records)).count("Exchange hashpartitioning") == 1
