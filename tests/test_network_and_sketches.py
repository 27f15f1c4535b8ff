"""Graph jobs against brute force on a made-up network; sketches against exact counts."""

from __future__ import annotations

import collections

import duckdb
import numpy as np

from skyledger.operators.graph import connected_components, hop_distances, weighted_pagerank
from skyledger.plans import status_sketches
from tests.conftest import data_dir

EDGES = [("A", "B", 3.0), ("B", "C", 1.0), ("C", "A", 2.0), ("A", "A", 1.0), ("D", "E", 1.0), ("C", "F", 4.0)]
VERTICES = ["A", "B", "C", "D", "E", "F", "G"]


def _graph(spark):
    vertices = spark.createDataFrame([(v,) for v in VERTICES], "id string")
    edges = spark.createDataFrame(EDGES, "src string, dst string, w double")
    return vertices, edges


def test_pagerank_matches_power_iteration(spark):
    vertices, edges = _graph(spark)
    got = {r.id: r.rank for r in weighted_pagerank(vertices, edges).collect()}
    n, idx = len(VERTICES), {v: i for i, v in enumerate(VERTICES)}
    out = collections.Counter()
    for u, _, w in EDGES:
        out[u] += w
    r = np.full(n, 1 / n)
    for _ in range(2000):
        dangling = sum(r[idx[v]] for v in VERTICES if out[v] == 0)
        new = np.zeros(n)
        for u, v, w in EDGES:
            new[idx[v]] += r[idx[u]] * w / out[u]
        r = 0.15 / n + 0.85 * (new + dangling / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in VERTICES:
        assert abs(got[v] - r[idx[v]]) / r[idx[v]] < 1e-4


def test_components_and_hops(spark):
    vertices, edges = _graph(spark)
    labels = {r.id: r.label for r in connected_components(vertices, edges).collect()}
    assert labels == {"A": "A", "B": "A", "C": "A", "F": "A", "D": "D", "E": "D", "G": "G"}
    hops = {r.id: r.hops for r in hop_distances(edges, "A").collect()}
    assert hops == {"A": 0, "B": 1, "C": 2, "F": 3}


def _exact(sql, scale):
    con = duckdb.connect()
    con.execute(f"CREATE TABLE flight_status AS SELECT * FROM read_parquet('{data_dir(scale)}/flight_status.parquet')")
    return con.execute(sql).fetchall()


def test_distinct_flights_within_five_percent(spark):
    exact = dict(_exact(
        "SELECT flight_date, count(DISTINCT flight_icao) FROM flight_status "
        "WHERE flight_icao IS NOT NULL AND flight_icao <> '' GROUP BY 1", "sf0.01"))
    got = {r.flight_date: r.flights_estimate for r in status_sketches.distinct_flights_approx(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_delay_percentiles_rank_error(spark):
    rows = _exact(
        "SELECT airline_icao, list(departure_delay ORDER BY departure_delay) FROM "
        "(SELECT DISTINCT page_id, pos, airline_icao, departure_delay FROM flight_status) "
        "WHERE departure_delay IS NOT NULL GROUP BY 1", "sf0.01")
    delays = {a: v for a, v in rows}
    got = status_sketches.delay_percentiles_approx(spark, data_dir("sf0.01")).collect()
    assert {r.airline_icao for r in got} == set(delays)
    for r in got:
        values = delays[r.airline_icao]
        assert r.records == len(values)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and any((q - 0.01) * len(values) <= k <= (q + 0.01) * len(values) + 1 for k in ranks)


def test_heavy_routes(spark):
    n = _exact("SELECT count(*) FROM (SELECT DISTINCT page_id, pos FROM flight_status)", "sf0.01")[0][0]
    exact = {(a, b): c for a, b, c in _exact(
        "SELECT departure_icao, arrival_icao, count(*) FROM (SELECT DISTINCT page_id, pos, departure_icao, arrival_icao "
        "FROM flight_status) WHERE departure_icao IS NOT NULL AND arrival_icao IS NOT NULL GROUP BY 1, 2", "sf0.01")}
    got = {(r.departure_icao, r.arrival_icao): r.records_estimate
           for r in status_sketches.route_heavy_hitters_approx(spark, data_dir("sf0.01")).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())
