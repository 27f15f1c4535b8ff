"""Mining hard negatives with an inverted multi-index.

Vectors are dealt over shards. In a shard, two codebooks, one for each half of
the dimensions, form a grid of cells that hold its vectors. An anchor's inner
product with anything in a cell is at most the sum of two half scores, each that
of the codeword plus what the cell's radius allows. A heap visits the cells by
that sum, best first, and stops as soon as no cell left can change what was
found. The results are therefore exact, however the codebooks turn out.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.session import stored
from skyledger.sources.tables import read_table

SHARD_ROWS = 50_000
ANCHOR_ROWS = 20_000
CODEWORDS = 16  # of each half, where a shard has rows enough
_CELL_ROWS = 50
_POSITIVES = "anchor_id long, positive_id long, positive_score long"
_NEGATIVES = "anchor_id long, positive_score long, negative_id long, negative_score long"


def _codebook(rows: np.ndarray, count: int, steps: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codewords, code of each row, greatest distance of a row from its codeword) by k-means."""
    centres = rows[np.linspace(0, len(rows) - 1, count).astype(int)].copy()
    for step in range(steps + 1):
        codes = (rows @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        if step < steps:
            sizes = np.bincount(codes, minlength=count)
            order = np.argsort(codes, kind="stable")
            filled = np.flatnonzero(sizes)
            sums = np.add.reduceat(rows[order], np.cumsum(sizes)[filled] - sizes[filled], axis=0)
            centres[filled] = sums / sizes[filled, None]
    radii = np.zeros(count)
    np.maximum.at(radii, codes, np.linalg.norm(rows - centres[codes], axis=1))
    return centres, codes, radii


class CellIndex:
    """Vectors by cell of two half-space codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.half = rows.shape[1] // 2
        count = int(np.clip(np.sqrt(len(rows) / _CELL_ROWS), 1, CODEWORDS))
        self.books = [_codebook(part, count) for part in (rows[:, : self.half], rows[:, self.half :])]
        cells = self.books[0][1] * count + self.books[1][1]
        order = np.argsort(cells, kind="stable")
        self.ids, self.labels, self.rows = ids[order], labels[order], rows[order]
        self.ends = np.cumsum(np.bincount(cells, minlength=count * count))
        self.count = count

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, slice]]:
        """(greatest inner product possible, rows) of each filled cell, by falling bound."""
        halves = (query[: self.half], query[self.half :])
        bounds = [c @ q + np.linalg.norm(q) * r for q, (c, _, r) in zip(halves, self.books, strict=True)]
        left, right = (np.argsort(-b, kind="stable") for b in bounds)
        heap = [(-(bounds[0][left[0]] + bounds[1][right[0]]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = left[i] * self.count + right[j]
            first = self.ends[cell - 1] if cell else 0
            if first < self.ends[cell]:
                yield -bound, slice(first, self.ends[cell])
            if j + 1 < self.count:
                heapq.heappush(heap, (-(bounds[0][left[i]] + bounds[1][right[j + 1]]), i, j + 1))
            if j == 0 and i + 1 < self.count:
                heapq.heappush(heap, (-(bounds[0][left[i + 1]] + bounds[1][right[0]]), i + 1, 0))


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:count]
    return scores[order], ids[order]


def _out_of_reach(bound: float, score: float) -> bool:
    """Whether a whole-numbered score lies above a bound, rounding errors allowed for."""
    return bound + 0.5 + 1e-9 * abs(bound) < score


def nearest_of_label(index: CellIndex, own_id: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids) of the ``count`` best rows of an index of one label, ties to smaller ids."""
    scores, ids = np.zeros(0), np.zeros(0, np.int64)
    for bound, rows in index.cells(query):
        if len(ids) == count and _out_of_reach(bound, scores[-1]):
            break
        found = index.rows[rows] @ query
        keep = index.ids[rows] != own_id
        if len(ids) == count:
            keep &= found >= scores[-1]
        if keep.any():
            scores, ids = _best(np.append(scores, found[keep]), np.append(ids, index.ids[rows][keep]), count)
    return scores, ids


def nearest_in_windows(
    index: CellIndex, label: int, query: np.ndarray, tops: list[int], percent: int, count: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each top score, (top, scores, ids) of the ``count`` best rows of other labels from ``percent`` % of it up to it."""
    least = {top: -(-percent * top // 100) for top in tops if top >= 0}  # below zero the window is empty
    found = {top: (np.zeros(0), np.zeros(0, np.int64)) for top in least}
    need = dict(least)  # what a row must score to change a window
    for bound, rows in index.cells(query):
        if not need or _out_of_reach(bound, min(need.values())):
            break
        scores = index.rows[rows] @ query
        keep = (scores >= min(need.values())) & (index.labels[rows] != label)
        if not keep.any():
            continue
        scores, ids = scores[keep], index.ids[rows][keep]
        for top in need:
            inside = (scores >= need[top]) & (scores <= top)
            if inside.any():
                found[top] = _best(np.append(found[top][0], scores[inside]), np.append(found[top][1], ids[inside]), count)
                if len(found[top][0]) == count:
                    need[top] = max(least[top], int(found[top][0][-1]))
    for top, (scores, ids) in found.items():
        yield top, scores, ids


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _table(parts: list[tuple], schema: str) -> pa.Table:
    """Rows from (anchor, ..., array, array) parts, single values repeated."""
    names = [field.split()[0] for field in schema.split(", ")]
    full = [[np.broadcast_to(v, len(part[-1])) for v in part] for part in parts]
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*full, strict=True)] or [np.zeros(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns, strict=True)))


def _in_blocks(rows: DataFrame, anchors: DataFrame, search, schema: str) -> DataFrame:
    """Results of ``search(rows, anchors)`` for every shard of rows and every block of anchors."""
    shards, blocks = (max(1, -(-df.count() // size)) for df, size in ((rows, SHARD_ROWS), (anchors, ANCHOR_ROWS)))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own)
        again = [F.col(c).alias(c) for c in df.columns]  # both sides may stem from one table
        return df.select(*again, part, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    mine = dealt(rows, "shard", shards, "block", blocks).groupBy("shard", "block")
    asking = dealt(anchors, "to_block", blocks, "to_shard", shards).groupBy(F.col("to_shard").cast("long"), F.col("to_block").cast("int"))
    return mine.cogroup(asking).applyInArrow(search, schema)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80
) -> DataFrame:
    """Rows ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors(vec_id, label, vector)`` hold whole numbers, and a score is an inner
    product with the anchor; higher scores come first, ties by smaller ``vec_id``.
    Each row that meets ``anchors`` is paired with its best ``positives`` other
    rows of the same label, and each pair gets the best ``negatives`` rows of
    other labels that score at least ``percent`` % of the positive and no more
    than it. All are found exactly, as long as scores stay below 2^53.

    Rows with a null label or vector, or a null component, take no part, and
    neither do vectors shorter or longer than most. Of rows with the same
    ``vec_id`` only the smallest counts. Other columns are left out, and a pair
    without such negatives gives no row. Every anchor meets every shard, so the
    work grows with anchors times rows; no group holds more than one shard and
    one block of anchors.
    """
    spark = vectors.sparkSession
    whole = vectors.where("label is not null and vector is not null and forall(vector, x -> x is not null)").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("vector").cast("array<double>").alias("vector"),
    )
    once = whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    once = stored(once, "vectors")
    usual = once.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None or usual["n"] == 0:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = once.where(F.size("vector") == usual["n"])
    asking = rows.where(anchors)

    def search_label(mine: pa.Table, asked: pa.Table) -> pa.Table:
        if not mine.num_rows or not asked.num_rows:
            return _table([], _POSITIVES)
        ids, labels, matrix = mine["vec_id"].to_numpy(), mine["label"].to_numpy(), _matrix(mine["vector"])
        queries, own, kinds = _matrix(asked["vector"]), asked["vec_id"].to_numpy(), asked["label"].to_numpy()
        order = np.argsort(labels, kind="stable")
        found = []
        for kind in np.unique(kinds):
            same = order[slice(*np.searchsorted(labels[order], [kind, kind + 1]))]
            if len(same):
                index = CellIndex(ids[same], labels[same], matrix[same])
                for i in np.flatnonzero(kinds == kind):
                    scores, near = nearest_of_label(index, own[i], queries[i], positives)
                    found.append((own[i], near, scores))
        return _table(found, _POSITIVES)

    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = _in_blocks(rows, asking, search_label, _POSITIVES).withColumn("place", F.row_number().over(by_score))
    pairs = stored(pairs.where(F.col("place") <= positives).drop("place"), "positives")
    tops = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("tops"))

    def search_others(mine: pa.Table, asked: pa.Table) -> pa.Table:
        if not mine.num_rows or not asked.num_rows:
            return _table([], _NEGATIVES)
        index = CellIndex(mine["vec_id"].to_numpy(), mine["label"].to_numpy(), _matrix(mine["vector"]))
        anchor = zip(asked["vec_id"].to_pylist(), asked["label"].to_pylist(), _matrix(asked["vector"]), asked["tops"].to_pylist(), strict=True)
        return _table([
            (own, top, near, scores)
            for own, label, query, wanted in anchor
            for top, scores, near in nearest_in_windows(index, label, query, wanted, percent, negatives)
        ], _NEGATIVES)

    found = _in_blocks(rows, asking.join(tops, "vec_id"), search_others, _NEGATIVES)
    by_score = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= negatives)
    return pairs.join(ranked, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector.

    Components count in 256ths, rounded down. Every seventh row gets the next of
    the ten labels first, so that anchors also meet rows that are labelled wrongly.
    """
    finite = "forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding", "label"]).where(finite).select(
        "vec_id", label.alias("label"), F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector")
    )
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
