"""Handling texts in Arrow batches: slices balanced by bytes, and words as integer codes."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import stored

SLICE_BYTES = 4 << 20


def balanced(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose ``column`` holds about ``size`` bytes each, one row at least."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    first, done = 0, 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(first, last - first)
        first, done = last, int(ends[last - 1])


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts' UTF-8 bytes; null counts as empty."""
    return texts.fill_null("").cast(pa.binary()).to_pylist()


def word_codes(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Each text's words as codes: (codes of all texts, words per text, the word of each code)."""
    index: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = np.fromiter(
        map(index.__getitem__, itertools.chain.from_iterable(texts)), np.int32, int(counts.sum())
    )
    return codes, counts, list(index)


def document_fold(doc_id: Column | str, folds: int) -> Column:
    """A document's fold, 0 to ``folds`` - 1, from the checksum of its id as text."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def hashed_sample(rows: DataFrame, group: str, ids: list[str], size: int) -> DataFrame:
    """The same ``size`` rows of each ``group`` every time, picked by a hash of their ids and numbered in ``place``.

    Of a large group only about twice as many rows, or a few more, reach the task that numbers them.
    """
    # Stored, the counts have a known size, so that Spark need not shuffle the rows to join them.
    counts = stored(rows.groupBy(group).agg(F.count(F.lit(1)).alias("of_group")), "group-sizes")
    share = F.pmod(F.xxhash64(*ids), F.lit(1 << 40)) / F.lit(float(1 << 40))
    some = rows.join(counts, group).where(share < F.lit(2.0 * size + 20) / F.col("of_group")).drop("of_group")
    order = Window.partitionBy(group).orderBy(share, *ids)
    return some.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
