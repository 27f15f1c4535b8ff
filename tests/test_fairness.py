"""Fitted priors and effects against direct solutions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from skyledger.plans.fairness import adjusted_carriers, carrier_adjusted_ontime, carrier_effects, fair_airport_ranking, fair_airports, fit_beta
from tests.conftest import data_dir


def _likelihood(counts, a, b):
    g = math.lgamma
    return sum(g(k + a) - g(a) + g(n - k + b) - g(b) - g(n + a + b) + g(a + b) for n, k in counts)


def test_prior_is_the_most_likely_one(spark):
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 4000, 3000)
    counts = [(float(n), float(rng.binomial(n, rng.beta(6.0, 24.0)))) for n in sizes]
    a, b = fit_beta(spark.createDataFrame(counts, "n double, k double"))
    assert abs(a / 6 - 1) < 0.1 and abs(b / 24 - 1) < 0.1  # the distribution they were drawn from
    best = _likelihood(counts, a, b)
    for by in (0.995, 1.005):
        assert best > max(_likelihood(counts, a * by, b), _likelihood(counts, a, b * by), _likelihood(counts, a * by, b * by))


def test_airports_that_do_not_differ_share_one_level(spark):
    rows = [("A", 100.0, 20.0), ("B", 1000.0, 200.0), ("C", 10.0, 2.0), ("C", 5.0, 1.0), ("D", 5.0, 9.0)]
    schema = "airport string, arr_flights double, arr_del15 double"
    found = fair_airports(spark.createDataFrame(rows, schema)).collect()
    assert {r.airport: (r.flights, r.fair_rank) for r in found} == {"A": (100, 1), "B": (1000, 1), "C": (15, 1)}
    assert all(r.fair_ontime_per == pytest.approx(80) for r in found)
    assert fair_airports(spark.createDataFrame([], schema)).count() == 0
    assert [r.fair_ontime_per for r in fair_airports(spark.createDataFrame([("A", 3.0, 0.0)], schema)).collect()] == [100]


def test_small_airports_lead_less(spark):
    found = fair_airport_ranking(spark, data_dir("sf0.01")).collect()
    joint = sum(r.flights * r.ontime_per for r in found) / sum(r.flights for r in found)
    assert len(found) > 10 and min(r.fair_rank for r in found) == 1
    spread = lambda name: np.std([r[name] for r in found])
    assert spread("fair_ontime_per") < spread("ontime_per") and abs(np.mean([r.fair_ontime_per for r in found]) - joint) < 5


def test_effects_solve_the_whole_system(spark):
    rng = np.random.default_rng(4)
    # Carrier 5 flies alone at its own airports.
    keys = sorted({(int(c), int(a) + 20 * (c == 5), int(p)) for c, a, p in rng.integers(0, (6, 20, 15), (700, 3))})
    n, gap = rng.integers(1, 5000, len(keys)).astype(float), rng.normal(0, 10, len(keys))
    cells = spark.createDataFrame(
        [(f"c{c}", f"a{a}", p, float(w), float(g)) for (c, a, p), w, g in zip(keys, n, gap, strict=True)],
        "carrier string, airport string, period long, n double, gap double",
    )
    x = np.zeros((len(keys), 6 + 40 + 15))
    for row, (c, a, p) in enumerate(keys):
        x[row, [c, 6 + a, 46 + p]] = 1
    direct = np.linalg.solve(x.T @ (x * n[:, None]) + 100 * np.eye(x.shape[1]), x.T @ (n * gap))
    found = {r.carrier: r.effect for r in carrier_effects(cells).collect()}
    assert found == pytest.approx({f"c{c}": direct[c] for c in range(6)}, rel=1e-6)
    assert carrier_effects(cells.where("false")).count() == 0


def test_an_unlucky_network_is_allowed_for(spark):
    # Both carriers are 5 points apart everywhere, but the better one flies mostly where all are late.
    rows = [
        (carrier, airport, 2024, month, flights, flights * late / 100)
        for month in range(1, 13)
        for carrier, airport, flights, late in (
            ("GOOD", "fog", 90000.0, 35.0), ("GOOD", "sun", 10000.0, 5.0), ("POOR", "fog", 10000.0, 40.0), ("POOR", "sun", 90000.0, 10.0)
        )
    ]
    schema = "carrier string, airport string, year long, month long, arr_flights double, arr_del15 double"
    good, poor = adjusted_carriers(spark.createDataFrame(rows, schema)).orderBy("carrier").collect()
    assert good.ontime_per < poor.ontime_per and (good.adjusted_rank, poor.adjusted_rank) == (1, 2)
    assert good.adjusted_ontime_per - poor.adjusted_ontime_per == pytest.approx(5, abs=0.05)
    assert adjusted_carriers(spark.createDataFrame([], schema)).count() == 0


def test_every_carrier_is_adjusted(spark):
    found = carrier_adjusted_ontime(spark, data_dir("odd")).collect()
    assert found and all(50 < r.adjusted_ontime_per < 100 for r in found)
