"""Connected components of a graph too large for one machine.

Alternating star contraction: every step re-links a vertex's neighbours to the
smallest of them, so trees flatten and the number of steps grows with the
logarithm of the graph's size, not with its diameter. A vertex with very many
neighbours is no hot spot: its minimum is pre-aggregated before the shuffle, and
the join back is an ordinary one whose large keys adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import drop_scratch, scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``(id, component)`` for every vertex of ``edges(src, dst)``.

    ``component`` is the smallest vertex reachable, itself included. Direction,
    repeated edges and self-loops make no difference; rows with a null end are
    left out, and so are vertices without any edge to another vertex.
    """
    spark = edges.sparkSession
    links = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")
    ).distinct()
    path, seen = None, None
    while True:
        fresh = scratch_path(spark, "components")
        links.write.parquet(fresh)
        links = spark.read.parquet(fresh)
        if path:
            drop_scratch(spark, path)
        path = fresh
        state = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == seen or state[0] == 0:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        seen = state
        links = _small_star(_large_star(links))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each vertex's larger neighbours to the smallest of its neighbours and itself."""
    nearest = (
        links.select(F.col("b").alias("u"), F.col("b").alias("v"))
        .unionByName(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
        .groupBy("u").agg(F.min("v").alias("m"))
    )
    return links.join(nearest, F.col("b") == F.col("u")).select("a", F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of those."""
    nearest = links.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
    moved = links.join(nearest, F.col("a") == F.col("u")).where(F.col("b") != F.col("m"))
    return (
        moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
        .unionByName(nearest.select(F.col("u").alias("a"), F.col("m").alias("b")))
        .distinct()
    )
