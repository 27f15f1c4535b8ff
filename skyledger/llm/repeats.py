"""Removing passages that occur more than once in a corpus.

Seed and extend: winnowing picks a few anchors, short runs of words, from every
document, so that any two copies of a long enough passage share one. Anchors
that occur once are dropped after one shuffle; around the others, each window of
full length is compared, which extends the match to both sides and leaves the
maximal repeats. A passage shared by very many documents is no hot spot: copies
met within one batch are settled there, and only one of them is sent on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import balanced, utf8, word_codes
from skyledger.session import stored
from skyledger.sources.tables import read_table

WINDOW_WORDS = 35
ANCHOR_WORDS = 20
_BASE = 0x9E3779B97F4A7C15
_PLACES = pa.schema([("key", pa.int64()), ("row", pa.int64()), ("place", pa.int32()), ("known", pa.bool_())])


@dataclass(frozen=True)
class Windows:
    """Every full window of some texts, in order."""

    text: np.ndarray  # which text it is in
    start: np.ndarray  # its first word there
    key: np.ndarray  # hash of its words
    anchor: np.ndarray  # first word of its anchor
    anchor_key: np.ndarray


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each place on, wrapping around as 64-bit numbers do."""
    power = np.cumprod(np.full(len(words), _BASE, np.uint64))
    back = np.cumprod(np.full(len(words), pow(_BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power, dtype=np.uint64)])
    return (sums[length:] - sums[:-length]) * back[: len(words) - length + 1]


def windows_of(texts: list[list[bytes]], size: int, anchor: int) -> Windows:
    codes, counts, distinct = word_codes(texts)
    none = np.zeros(0, np.int64)
    if len(codes) < size:
        return Windows(none, none, none, none, none)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in distinct), np.uint64, len(distinct))[codes]
    ends = np.cumsum(counts)
    text = np.repeat(np.arange(len(texts)), counts)
    first = np.flatnonzero(np.arange(len(codes)) + size <= ends[text])
    runs = _run_hashes(hashes, anchor)
    # Copies of a window have the same smallest run, wherever they stand.
    chosen = first + sliding_window_view(runs, size - anchor + 1)[first].argmin(axis=1)
    text, begin = text[first], (ends - counts)[text[first]]
    keys = _run_hashes(hashes, size)[first]
    return Windows(text, first - begin, keys.view(np.int64), chosen - begin, runs[chosen].view(np.int64))


def _places(keys: np.ndarray, rows: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """Places with their keys. Of equal keys the first stands for all; the others are
    known to be repeated and get keys of their own, which spreads them evenly."""
    _, firsts, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    known = counts[inverse] > 1
    later = known.copy()
    later[firsts] = False
    own = (rows.view(np.uint64) + places.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE)
    keys = np.where(later, own.view(np.int64), keys)
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(rows), pa.array(places.astype(np.int32)), pa.array(known)], schema=_PLACES)


def _joined(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _seeded(found: Windows, seeds: list[list[int] | None]) -> np.ndarray:
    """Which windows have an anchor among their text's seeds."""
    span = 1 + max(int(found.anchor.max(initial=0)), max((max(s) for s in seeds if s), default=0))
    wanted = np.concatenate([np.zeros(0, np.int64), *(i * span + np.array(s, np.int64) for i, s in enumerate(seeds) if s)])
    return np.isin(found.text * span + found.anchor, wanted)


def _anchors(size: int, anchor: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for part in balanced(batch, "text"):
                found = windows_of([t.split() for t in utf8(part["text"])], size, anchor)
                rows = part["row"].to_numpy()[found.text]
                new = np.ones(len(rows), bool)
                new[1:] = (found.text[1:] != found.text[:-1]) | (found.anchor[1:] != found.anchor[:-1])
                parts.append((found.anchor_key[new], rows[new], found.anchor[new]))
            if parts:
                yield _places(*_joined(parts))

    return find


def _extended(size: int, anchor: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for part in balanced(batch, "text"):
                found = windows_of([t.split() for t in utf8(part["text"])], size, anchor)
                some = _seeded(found, part["seeds"].to_pylist())
                parts.append((found.key[some], part["row"].to_numpy()[found.text[some]], found.start[some]))
            if parts:
                yield _places(*_joined(parts))

    return find


def _removed(size: int, anchor: int):
    kind = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in balanced(batch, "text"):
                texts, seeds = [t.split() for t in utf8(part["text"])], part["seeds"].to_pylist()
                touched = [i for i, s in enumerate(seeds) if s]
                found = windows_of([texts[i] for i in touched], size, anchor)
                some = _seeded(found, [seeds[i] for i in touched])
                starts = np.split(found.start[some], np.searchsorted(found.text[some], np.arange(1, len(touched))))
                kept = dict(enumerate(texts))
                single = part["single"].to_pylist()
                for i, repeated in zip(touched, starts, strict=False):
                    repeated = np.setdiff1d(repeated, np.array(single[i] or [], np.int64))
                    change = np.zeros(len(texts[i]) + 1, np.int64)
                    np.add.at(change, repeated, 1)
                    np.add.at(change, repeated + size, -1)
                    kept[i] = [w for w, c in zip(texts[i], np.cumsum(change).tolist(), strict=False) if not c]
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array([b" ".join(kept[i]) for i in range(len(texts))], pa.binary()).cast(pa.string()),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([len(t) - len(kept[i]) for i, t in enumerate(texts)], pa.int64()),
                ], schema=kind)

    return remove


def _with_counts(places: DataFrame) -> DataFrame:
    return places.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key")))


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Drop every word covered by a window of ``window`` words that also starts elsewhere.

    Rows ``(doc_id, text, n_words, n_removed)``, one for each row of
    ``docs(doc_id, text)``; ``text`` holds the kept words, joined by one space.
    Words are runs of anything but ASCII white space. Windows are judged on the
    input, so all copies of a passage go, repeated rows included, and copies may
    overlap or stand in one document. A null text has no words; other columns
    are left out.
    """
    known: Column = F.col("known") | (F.col("n") > 1)
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    places = "key long, row long, place int, known boolean"
    anchors = docs.select("row", "text").mapInArrow(_anchors(window, anchor), places)
    seeds = stored(
        _with_counts(anchors).where(known).groupBy("row").agg(F.collect_set("place").alias("seeds")), "seeds"
    )
    seeded = docs.join(seeds, "row", "left")
    candidates = seeded.where("seeds is not null").select("row", "text", "seeds").mapInArrow(_extended(window, anchor), places)
    # Few windows around a repeated anchor occur once, so those are what is sent back.
    single = _with_counts(candidates).where(~known).groupBy("row").agg(F.collect_list("place").alias("single"))
    return seeded.join(single, "row", "left").select("doc_id", "text", "seeds", "single").mapInArrow(
        _removed(window, anchor), "doc_id long, text string, n_words long, n_removed long"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document as repeated passages, and a checksum of the text that stays."""
    found = without_repeats(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
