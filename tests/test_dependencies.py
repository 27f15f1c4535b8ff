"""Minimal dependencies against a search through all of them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from skyledger.plans.dependencies import _violations, column_dependencies, dependencies
from tests.compare import duckdb_result
from tests.conftest import data_dir

COLUMNS = ("a", "b", "c", "d", "e")


def _violating(rows, left, right) -> int:
    groups = defaultdict(Counter)
    for r in rows:
        groups[tuple(r[i] for i in left)][r[right]] += 1
    return sum(g.total() - max(g.values()) for g in groups.values())


@pytest.mark.parametrize("most", [0.0, 0.05])
def test_all_minimal_dependencies_are_found(spark, most):
    rng = random.Random(6)
    rows = []
    for _ in range(400):
        a, b = rng.choice(["x", "y", None, ""]), rng.choice(["x", "y", None, "z"])
        rows.append((a, b, f"{a}{b}" if rng.random() > 0.03 else "odd", str(b)[0], rng.choice("pq")))
    expected = {}
    for size in range(5):
        for left in combinations(range(5), size):
            for right in set(range(5)) - set(left):
                n = _violating(rows, left, right)
                if n <= most * len(rows) and not any(set(less) <= set(left) and to == right for less, to in expected):
                    expected[left, right] = n
    df = spark.createDataFrame([(*r, 1) for r in rows], "a string, b string, c string, d string, e string, rows int")
    found = {(tuple(COLUMNS.index(c) for c in r.determinant), COLUMNS.index(r.dependent)): r.violating_rows for r in dependencies(df, COLUMNS, most).collect()}
    assert found == expected and ((1,), 3) in found
    assert dependencies(df.where("false"), COLUMNS).count() == 0


def test_a_part_of_the_determinants_never_breaks_a_rule_more_often(spark):
    rows = spark.range(3000).selectExpr("id % 97 AS a", "id % 7 AS b", "id % 2 AS c", "1L AS rows")
    rules = [((), "b"), (("a",), "b"), (("a", "c"), "b"), (("b",), "a")]
    whole, part = _violations(rows, rules), _violations(rows, rules, parts=8)
    assert whole[(), "b"] == part[(), "b"] == 3000 - 429
    assert all(part[rule] <= whole[rule] for rule in rules) and 0 < part[("a",), "b"] < whole[("a",), "b"] / 3


def test_codes_determine_names(spark):
    folder = data_dir("sf0.01")
    found = {(r.table_name, tuple(r.determinant), r.dependent): r.violating_rows for r in column_dependencies(spark, folder).collect()}
    for table, code, name in (
        ("delay_stats", "airport", "airport_name"), ("delay_stats", "carrier_name", "carrier"),
        ("flight_status", "airline_icao", "airline_name"), ("flight_status", "flight_icao", "airline_icao"),
    ):
        _, rows = duckdb_result(f"""
            SELECT sum(held - most)::BIGINT FROM (
                SELECT sum(n) AS held, max(n) AS most
                FROM (SELECT {code} AS code, {name}, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY code
            )""", folder)
        assert found[table, (code,), name] == rows[0][0] > 0
    assert not any(name == "flight_date" for _, _, name in found)
