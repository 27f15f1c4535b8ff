"""Malformed and unusual inputs, reruns without rows, and graphs of great length."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.functions.dates import iso_instant, scheduled_date
from skyledger.operators.graph import connected_components, hop_distances


def test_scheduled_times(spark):
    good = ["2025-03-04T08:15:00-07:00", "2025-03-04T08:15-07:00", "2025-03-04T08:15:00.25-0700", "2025-03-04T15:15:00Z"]
    bad = ["2025-03-04T08:15:00", "2025-03-04", "2025-02-30T08:15:00Z", "", None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(good + bad)], "i int, x string")
    assert [r[0] for r in df.orderBy("i").select(iso_instant(F.col("x")).isNotNull()).collect()] == [True] * 4 + [False] * 5
    for text in ("2025", "2025-03", "2025-3-4T00:00"):
        with pytest.raises(Exception, match="not a scheduled time"):
            spark.createDataFrame([(text,)], "x string").select(scheduled_date(F.col("x"))).collect()


def test_long_path_graph(spark):
    names = [f"v{i:04d}" for i in range(1200)]
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    vertices = spark.createDataFrame([(n,) for n in [*names, "alone"]], "id string")
    labels = {r.id: r.label for r in connected_components(vertices, edges).collect()}
    assert labels == {n: "v0000" for n in names} | {"alone": "alone"}
    hops = hop_distances(edges.where("src < 'v0012'"), "v0003").collect()
    assert {r.id: r.hops for r in hops} == {f"v{i:04d}": i - 3 for i in range(3, 13)}
