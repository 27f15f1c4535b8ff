"""Raw page jobs against a brute-force parse with Python's json module."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import re
import tempfile
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from skyledger.plans import status_pages
from tests.conftest import data_dir

DENVER = ZoneInfo("America/Denver")
_DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
_MISSING = object()


def _pages(scale):
    return pq.read_table(f"{data_dir(scale)}/status_pages.parquet").to_pylist()


def _outcome(page):
    if page["http_status"] != 200:
        return "http_error", None
    try:
        doc = json.loads(page["body"])
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict) or "data" not in doc:
        return "error_body", None
    if not isinstance(doc["data"], list):
        return "null_data", None
    if not doc["data"]:
        return "empty", None
    return "ok", doc["data"]


def _get(record, path):
    node = record
    for part in path.split("."):
        if not isinstance(node, dict) or part not in node:
            return _MISSING
        node = node[part]
    return node


def _text(value):
    if value is _MISSING or value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return json.dumps(value)
    return None


def _delay(value):
    if isinstance(value, bool) or value is _MISSING or value is None:
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str) and _DECIMAL.match(value):
        return float(value)
    return None


def _valid_day(text):
    head = text[:10]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head):
        return False
    try:
        dt.date.fromisoformat(head)
        return True
    except ValueError:
        return False


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_record_quarantine_matches_json_module(spark, scale):
    expected = set()
    for page in _pages(scale):
        outcome, records = _outcome(page)
        if outcome != "ok":
            continue
        for pos, record in enumerate(records):
            record = record if isinstance(record, dict) else {}

            def missing(path):
                return _get(record, path) in (_MISSING, None)

            checks = {
                "no_flight_date": missing("flight_date"),
                "no_departure": missing("departure"),
                "no_arrival": missing("arrival"),
                "text_delay": any(isinstance(_get(record, f"{s}.delay"), str) for s in ("departure", "arrival")),
                "bad_scheduled": any(
                    isinstance(v, str) and not _valid_day(v)
                    for v in (_get(record, "departure.scheduled"), _get(record, "arrival.scheduled"))
                ),
                "no_airport": missing("departure.airport") or missing("arrival.airport"),
            }
            expected |= {(page["page_id"], pos, name) for name, failed in checks.items() if failed}
    got = {tuple(r) for r in status_pages.status_record_quarantine(spark, data_dir(scale)).collect()}
    assert got == expected


def _kind(value):
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_field_inventory_matches_json_module(spark, scale):
    stats = collections.defaultdict(lambda: [0, 0, set()])

    def walk(node, prefix):
        for key, value in node.items():
            path = prefix + key
            entry = stats[path]
            entry[0] += 1
            entry[1] += value is not None
            entry[2].add(_kind(value))
            if isinstance(value, dict):
                walk(value, path + ".")

    for page in _pages(scale):
        outcome, records = _outcome(page)
        if outcome == "ok":
            for record in records:
                if isinstance(record, dict):
                    walk(record, "")
    expected = {p: (n, nn, sorted(k)) for p, (n, nn, k) in stats.items()}
    got = {
        r["path"]: (r["records"], r["non_null"], list(r["json_types"]))
        for r in status_pages.record_field_inventory(spark, data_dir(scale)).collect()
    }
    assert got == expected


def test_landing_takes_no_job_for_each_day(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.01')}/status_pages.parquet").persist()
    tracker = spark.sparkContext.statusTracker()
    jobs = []
    for i, last in enumerate(("2025-01-20", "2025-12-31")):
        spark.sparkContext.setJobGroup(f"landing-{i}", "landing")
        status_pages.land_pages(pages.where(f"fetched_at < '{last}'"), "UTC", tempfile.mkdtemp(prefix="landing-"))
        jobs.append(len(tracker.getJobIdsForGroup(f"landing-{i}")))
    assert jobs[1] <= jobs[0] + 2
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
