"""Quickest journeys and delays handed on, against direct searches over flights made up here."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from skyledger.plans.journeys import earliest_arrival, earliest_arrivals, late_after_late
from tests.conftest import data_dir

START = dt.datetime(2025, 3, 1)


def _flights(rng: random.Random, count: int) -> list[tuple]:
    airports = [f"K{i}" for i in range(9)]
    out = []
    for _ in range(count):
        leaves = START + dt.timedelta(minutes=15 * rng.randrange(90))
        out.append((rng.choice(["2025-03-01", "2025-03-02"]), *rng.sample(airports, 2), leaves, leaves + dt.timedelta(minutes=15 * rng.randint(1, 20))))
    return out


def test_earliest_arrivals_with_fewest_flights(spark):
    rng = random.Random(3)
    for count in (25, 140):
        flights = _flights(rng, count)
        best: dict = {}  # by date, number of flights and airport
        for date in {f[0] for f in flights}:
            reached = {"K0": dt.datetime.min}
            for legs in range(1, 30):
                new = dict(reached)
                for _, src, dst, leaves, arrives in (f for f in flights if f[0] == date):
                    wait = dt.timedelta(0) if src == "K0" else dt.timedelta(minutes=45)
                    if src in reached and leaves >= reached[src] + wait and arrives < new.get(dst, dt.datetime.max):
                        new[dst] = arrives
                        best[date, dst] = (arrives, legs)
                reached = new
        best = {k: v for k, v in best.items() if k[1] != "K0"}
        df = spark.createDataFrame(flights, "flight_date string, src string, dst string, leaves timestamp, arrives timestamp")
        found = {(r.flight_date, r.icao): (r.earliest_arrival.replace(tzinfo=None), r.flights) for r in earliest_arrivals(df, "K0").collect()}
        assert found == best and max(n for _, n in best.values()) > 1
    assert earliest_arrivals(df.where("false"), "K0").count() == 0


def test_earliest_arrival_of_landed_records(spark):
    found = earliest_arrival(spark, data_dir("odd"))
    assert found.columns == ["flight_date", "icao", "earliest_arrival", "flights"]
    assert found.count() == found.select("flight_date", "icao").distinct().count() > 0


def test_departures_after_the_last_arrival(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(900):
        leaves = START + dt.timedelta(minutes=30 * rng.randrange(400))
        arrives = leaves + dt.timedelta(minutes=30 * rng.randint(-4, 12))  # some times are wrong
        src, dst = rng.choices(["KA", "KB", "KC", "", None], [5, 4, 1, 1, 1], k=2)
        rows.append((
            rng.choices(["XA", "XB", "", None], [6, 3, 1, 1])[0], src, dst,
            rng.choices([f"{leaves:%Y-%m-%dT%H:%M:%S}+00:00", "soon", None], [20, 1, 1])[0], f"{arrives:%Y-%m-%dT%H:%M}+00:00",
            rng.choice([None, 3.0, 15.0, float("nan"), 80.0]), rng.choice([None, 14.0, 15.0, float("nan")]),
        ))
    schema = ("airline_icao string, departure_icao string, arrival_icao string, departure_scheduled string, "
              "arrival_scheduled string, departure_delay double, arrival_delay double")
    expected: dict = defaultdict(lambda: [0, 0, 0, 0])
    late = lambda x: x is not None and x >= 15
    for i, (airline, src, _, leaves, _, delay, _) in enumerate(rows):
        if not airline or not src or leaves in (None, "soon"):
            continue
        at = dt.datetime.fromisoformat(leaves)
        before = [(dt.datetime.fromisoformat(r[4]), late(r[6])) for j, r in enumerate(rows) if j != i and r[0] == airline and r[2] == src]
        before = [b for b in before if dt.timedelta(0) <= at - b[0] <= dt.timedelta(hours=24)]
        if before:
            fed_late = any(was for when, was in before if when == max(before)[0])
            counts = expected[src, airline]
            counts[2 * fed_late] += 1
            counts[2 * fed_late + 1] += late(delay)
    found = {tuple(r)[:2]: r for r in late_after_late(spark.createDataFrame(rows, schema)).collect()}
    assert {k: list(r[2:6]) for k, r in found.items()} == dict(expected)
    for r in found.values():
        if r.after_late and r.after_ontime:
            gap = 100 * r.late_after_late / r.after_late - 100 * r.late_after_ontime / r.after_ontime
            assert abs(r.extra_late_pp - gap) < 0.011
        else:
            assert r.extra_late_pp is None
