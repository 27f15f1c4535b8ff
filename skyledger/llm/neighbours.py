"""Approximate nearest neighbours over learned partitions.

A neighbour graph over a bounded sample of vectors is cut into balanced parts
that keep neighbours together. A small classifier learns which parts a vector's
neighbours lie in; it puts every vector into its most probable part and sends a
query to several: as few as find the wanted share of neighbours for vectors held
out of the fit. There, candidates are ranked by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.sources.tables import read_table

SAMPLE = 10_000
PARTS = 64
RECALL = 0.94  # wanted on held-out vectors; leaves room for the error of a small sample
HELD_OUT = 5  # one in so many vectors of the sample
GRAPH_NEIGHBOURS = 10
CHUNK_ROWS = 20_000  # a larger part is spread over several tasks
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


@dataclass(frozen=True)
class Router:
    """A linear classifier from vectors to parts."""

    weights: np.ndarray
    bias: np.ndarray

    def parts(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable parts of each vector, most probable first."""
        scores = vectors @ self.weights + self.bias
        return np.argsort(-scores, axis=1, kind="stable")[:, :count].astype(np.int32)


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Indices of each vector's ``k`` best others by inner product."""
    found = []
    for first in range(0, len(vectors), 512):
        scores = vectors[first : first + 512] @ vectors.T
        scores[np.arange(len(scores)), first + np.arange(len(scores))] = -np.inf
        found.append(np.argpartition(-scores, k - 1, axis=1)[:, :k].copy())  # a view would keep the whole block
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Part of each vertex: few neighbours apart, no part above 1.1 times the mean size.

    Starts from halving along the widest direction, then moves vertices to the
    part of most of their neighbours while there is room.
    """
    groups = [np.arange(len(vectors))]
    while len(groups) < parts:
        largest = groups.pop(int(np.argmax([len(g) for g in groups])))
        centred = vectors[largest] - vectors[largest].mean(axis=0)
        widest = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = largest[np.argsort(centred @ widest, kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    part = np.empty(len(vectors), np.int64)
    for i, group in enumerate(groups):
        part[group] = i
    room = int(1.1 * len(vectors) / parts) + 1
    sizes = np.bincount(part, minlength=parts)
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts), np.int32)
        np.add.at(votes, (np.repeat(np.arange(len(graph)), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        wanted = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(part)), part]
        moved = 0
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if sizes[wanted[i]] < room:
                sizes[part[i]] -= 1
                sizes[wanted[i]] += 1
                part[i] = wanted[i]
                moved += 1
        if not moved:
            break
    return part


def fit_router(vectors: np.ndarray, parts: int = PARTS, steps: int = 300) -> Router:
    """Learn the parts of a sample and a softmax regression to the parts of each vector's neighbours."""
    vectors = vectors.astype(np.float32)
    parts = min(parts, max(1, len(vectors) // 50))
    if parts == 1:
        return Router(np.zeros((vectors.shape[1], 1), np.float32), np.zeros(1, np.float32))
    graph = neighbour_graph(vectors, GRAPH_NEIGHBOURS)
    part = balanced_parts(vectors, graph, parts)
    target = np.zeros((len(vectors), parts), np.float32)
    near = np.concatenate([np.arange(len(vectors))[:, None], graph], axis=1)
    np.add.at(target, (np.repeat(np.arange(len(near)), near.shape[1]), part[near].ravel()), 1 / near.shape[1])
    scale = 1 / max(float(np.linalg.norm(vectors, axis=1).mean()), 1e-12)
    x = vectors * scale
    w, b = np.zeros((x.shape[1], parts), np.float32), np.zeros(parts, np.float32)
    speed = [np.zeros_like(w), np.zeros_like(b)]
    for _ in range(steps):  # gradient descent with momentum on the cross-entropy
        logits = x @ w + b
        found = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (found / found.sum(axis=1, keepdims=True) - target) / len(x)
        speed = [0.9 * speed[0] - 20 * (x.T @ error), 0.9 * speed[1] - 20 * error.sum(axis=0)]
        w, b = w + speed[0], b + speed[1]
    return Router(w * np.float32(scale), b)


def parts_to_search(router: Router, vectors: np.ndarray, queries: np.ndarray, k: int, recall: float) -> int:
    """The fewest most probable parts that hold the wanted share of the queries' ``k`` nearest ``vectors``.

    Neighbours in a sample are farther than those in the whole table, so that
    the share found there is rather higher.
    """
    parts = len(router.bias)
    if parts == 1 or not len(queries):
        return parts
    k = min(k, len(vectors))
    home = router.parts(vectors, 1)[:, 0]
    found = np.zeros(parts, np.int64)
    for first in range(0, len(queries), 512):
        asked = queries[first : first + 512]
        near = np.argpartition(-(asked @ vectors.T), k - 1, axis=1)[:, :k]
        place = np.argsort(router.parts(asked, parts), axis=1)
        found += np.bincount(np.take_along_axis(place, home[near], axis=1).ravel(), minlength=parts)
    return min(parts, int(np.searchsorted(np.cumsum(found), recall * found.sum())) + 1)


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _routed(vector: Column | str, router: Broadcast, count: int) -> Column:
    def route(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            found = router.value.parts(_matrix(vectors), count) if len(vectors) else np.zeros((0, 1), np.int32)
            yield pa.array(list(found), pa.list_(pa.int32()))

    route.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(route, "array<int>")(vector)


def best_of(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> pa.Table:
    """Each query's ``k`` best rows but itself by exact inner product, ties to smaller ids."""
    found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for first in range(0, len(queries), 64):
        q, own = queries[first : first + 64], query_ids[first : first + 64]
        rough = q @ rows.T
        rough[own[:, None] == ids[None, :]] = -np.inf
        least = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
        # The last bits of a matrix product depend on a row's place; near ties are computed again one by one.
        i, j = np.nonzero((rough >= (least - slack)[:, None]) & np.isfinite(rough))
        exact = (q[i] * rows[j]).sum(axis=1)
        order = np.lexsort((ids[j], -exact, i))
        i, j, exact = i[order], j[order], exact[order]
        rank = np.arange(len(i)) - np.searchsorted(i, i)
        found.append((own[i[rank < k]], ids[j[rank < k]], exact[rank < k]))
    return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], schema=_FOUND)


def _chunks(vectors: DataFrame, name: str) -> DataFrame:
    """How many chunks of about CHUNK_ROWS vectors each part needs."""
    return vectors.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / CHUNK_ROWS).cast("int").alias(name))


def _chunked(vectors: DataFrame, sizes: DataFrame, own: str, others: str) -> DataFrame:
    """Put each vector into one of its side's chunks, once for every chunk of the other side."""
    return vectors.join(F.broadcast(sizes), "part").select(
        "part", "vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), own).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias("others"),
    )


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, recall: float = RECALL) -> DataFrame:
    """Rows ``(query_id, rank, vec_id, score)``: the ``k`` nearest found for each row that meets ``queries``.

    Candidates are all rows of ``vectors(vec_id, embedding)`` but the query's
    own. Vectors that are null, zero, or hold a null or non-finite component
    take no part, and neither do those shorter or longer than most. Only the
    router and the number of parts to search, for a share ``recall`` of the true
    neighbours, are fitted on a sample, of about SAMPLE rows picked by a hash.
    Repeated rows are candidates each; other columns are left out.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    )
    shape = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if shape is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == shape["n"])
    share = min(1.0, SAMPLE / shape["count"])
    sample = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1_000_000 * share)).select("embedding").toArrow()
    if not sample.num_rows:
        sample = usable.select("embedding").limit(SAMPLE).toArrow()
    known = _matrix(sample["embedding"])
    held_out = np.arange(len(known)) % HELD_OUT == HELD_OUT - 1
    fitted = fit_router(known[~held_out])
    probes = parts_to_search(fitted, known[~held_out], known[held_out], k, recall)
    router = spark.sparkContext.broadcast(fitted)

    placed = usable.withColumn("part", _routed("embedding", router, 1)[0])
    asked = usable.where(queries).withColumn("part", F.explode(_routed("embedding", router, probes)))
    # Both sides of a part are cut into chunks, and every chunk of rows meets every chunk of queries.
    sizes = _chunks(placed, "row_chunks").join(_chunks(asked, "query_chunks"), "part")
    rows = _chunked(placed, sizes, "row_chunks", "query_chunks")
    asked = _chunked(asked, sizes, "query_chunks", "row_chunks")
    asked = asked.select("part", "others", "own", "vec_id", "embedding").toDF("to_part", "to_chunk", "from_chunk", "vec_id", "embedding")

    def search(mine: pa.Table, asking: pa.Table) -> pa.Table:
        if not mine.num_rows or not asking.num_rows:
            return _FOUND.empty_table()
        return best_of(
            _matrix(asking["embedding"]), asking["vec_id"].to_numpy(), _matrix(mine["embedding"]), mine["vec_id"].to_numpy(), k
        )

    found = rows.groupBy("part", "own", "others").cogroup(asked.groupBy("to_part", "to_chunk", "from_chunk")).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(read_table(spark, folder, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 20 == 0)
