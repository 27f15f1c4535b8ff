"""Iterative graph algorithms over edge DataFrames.

Each iteration is a DataFrame job (join + aggregate) whose result is stored
before the next one reads it: plans stay small and a lost executor never
replays the loop. Loops run until they have converged, whatever the size.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import components
from skyledger.session import ensure_checkpoint_dir, scratch_path


def _settle(df: DataFrame) -> DataFrame:
    """Checkpoint one iteration's vertex state reliably, so each iteration's plan
    starts from stored data instead of replaying the loop."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def weighted_pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    relative_tolerance: float = 5e-5,
    block: int = 10,
) -> DataFrame:
    """PageRank with edge weights: ``vertices(id)``, ``edges(src, dst, w)``.

    The ranks solve r(v) = (1 - d) / N + d * (sum over u of r(u) * w(u, v) / W(u)
    + D / N), where D is the rank held by vertices without outgoing edges, and
    sum to 1. With uniform teleport and uniform redistribution of dangling rank,
    r is the normalised solution of y = (1 - d) / N + d * P y, where P leaves
    dangling rank out; iterating y needs no global sum per step.

    The rank vector is joined to the transitions at each step; adaptive execution
    broadcasts it while it is small. ``block`` steps run per job. y's L1 error is at most d / (1 - d) times its
    last L1 move; iteration stops once that bound is ``relative_tolerance`` of
    the smallest possible rank, (1 - d) / N.
    """
    spark = vertices.sparkSession
    n = vertices.count()
    if n == 0:
        return vertices.select(F.col("id"), F.lit(None).cast("double").alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    # A zero-weight self step per vertex makes every vertex a destination.
    steps = edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).unionByName(
        vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("p"))
    )
    transitions = _settle(steps.repartition("src"))
    teleport = F.lit((1.0 - damping) / n)
    tolerance = relative_tolerance * (1.0 - damping) ** 2 / (2.0 * damping * n)

    def step(ranks: DataFrame, keep_previous: bool) -> DataFrame:
        spread = ranks.select(F.col("id").alias("src"), F.col("rank").alias("r"))
        summed = transitions.join(spread, "src").groupBy("dst").agg(
            (teleport + F.lit(damping) * F.sum(F.col("p") * F.col("r"))).alias("rank")
        ).withColumnRenamed("dst", "id")
        if not keep_previous:
            return summed
        previous = ranks.select("id", F.col("rank").alias("previous"))
        return summed.join(previous, "id")

    ranks = _settle(vertices.select("id", F.lit(1.0 / n).alias("rank")))
    while True:
        current = ranks
        for i in range(block):
            current = step(current.select("id", "rank"), keep_previous=i == block - 1)
        ranks = _settle(current)
        moved = ranks.select(F.sum(F.abs(F.col("rank") - F.col("previous")))).first()[0]
        if moved is None or moved <= tolerance:
            break
    total = ranks.select(F.sum("rank")).first()[0]
    return ranks.select("id", (F.col("rank") / F.lit(total)).alias("rank"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex id of its undirected component."""
    found = components.connected_components(edges)
    return vertices.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("label"))


def hop_distances(edges: DataFrame, source: str) -> DataFrame:
    """Fewest directed edges from ``source`` to each reachable vertex (breadth first).

    Each hop adds only its new vertices to the stored result.
    """
    spark = edges.sparkSession
    links = edges.select("src", "dst").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    folder = scratch_path(spark, "hops")
    frontier = spark.createDataFrame([(source,)], "id string")
    hops = 0
    while True:
        frontier.write.parquet(f"{folder}/hops={hops}")
        reached = spark.read.schema("id string, hops int").parquet(folder)
        latest = reached.where(F.col("hops") == hops).select(F.col("id").alias("src"))
        if latest.isEmpty():
            break
        frontier = links.join(latest, "src").select(F.col("dst").alias("id")).distinct().join(reached.select("id"), "id", "left_anti")
        hops += 1
    links.unpersist()
    return reached
