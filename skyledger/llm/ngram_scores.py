"""Scoring texts with an n-gram model by deleted interpolation.

A word's probability mixes three estimates: how often it follows the word before
it, how often it occurs at all, and a share for words never seen. The weights
depend on how frequent the word before it is; expectation-maximisation learns
them on counts held out from the estimates.

Every word and every pair of words is counted, without a table that must fit one
machine. Texts are taken in blocks. A block sends each of its distinct words and
pairs once, as a hash with its count, to the bucket of that hash; the bucket adds
up all blocks and sends the totals back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import balanced, document_fold, utf8, word_codes
from skyledger.session import stored
from skyledger.sources.tables import read_table

FOLDS = 10
HELD_OUT, DELETED = 0, 1  # folds kept from learning, and from the estimates while weights are learned
BUCKET_BYTES = 16 << 20  # of text for each bucket
SLICE_BYTES = 8 << 20
_SCALE = 4  # steps of a factor of two in the histograms that the weights are learned from

_SENT = "block long, bucket int, words binary, word_counts binary, pair_counts binary, texts binary, codes binary"
_BLOCK = f"{_SENT}, pairs binary"
_SEEN = "kept long, n long, distinct_kept long, distinct long"
_TOTALS = f"{_SENT}, {_SEEN}"
_COUNTED = f"texts binary, word binary, pair binary, evidence array<struct<level: long, pair: long, word: long, n: long>>, {_SEEN}"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
_TEXT = np.dtype([("doc_id", "i8"), ("null", "?"), ("fold", "u1"), ("n", "i8")])


@dataclass
class Model:
    """What every task needs: totals of the corpus, and the weights by the context's level.

    Totals have two entries: without the deleted fold, and with it.
    """

    total: np.ndarray
    distinct: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.full((64, 3), 1 / 3))

    def scores(self, pair: np.ndarray, word: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(additively smoothed word log-probability, mixed log-probability), both to base 10."""
        base = np.log10((word + 0.1) / (self.total[1] + 0.1 * (self.distinct[1] + 1)))
        weights = self.weights[levels(context)]
        mixed = weights[:, 0] * pair / np.maximum(context, 1) + weights[:, 1] * word / max(self.total[1], 1)
        return base, np.log10(mixed + weights[:, 2] / (self.distinct[1] + 1))


def levels(counts: np.ndarray) -> np.ndarray:
    """Frequency bucket of contexts: 0 for those never seen, then one for each doubling."""
    return np.frexp(counts.astype(float))[1]


@dataclass(frozen=True)
class Occurrences:
    """The tokens of some texts: distinct hashes, the code of each token, its text."""

    distinct: np.ndarray
    codes: np.ndarray
    text: np.ndarray


def occurrences(texts: list[bytes]) -> Occurrences:
    """Words with A-Z in lower case and one end for each text, as the empty word."""
    codes, counts, words = word_codes([[*t.lower().split(), b""] for t in texts])
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))
    return Occurrences(hashes, codes, np.repeat(np.arange(len(texts)), counts))


def _packed(values: np.ndarray) -> bytes:
    """An array's bytes, compressed by their place in the number, after its length."""
    places = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(places, "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    places = np.frombuffer(pa.decompress(data[8:], n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(places.reshape(size, n).T).view(kind).reshape(n)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted hashes as steps from one to the next."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; before a text's first is the end of another text."""
    x = np.roll(tokens, 1) * np.uint64(0x9E3779B97F4A7C15) + tokens
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [x.split() for x in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.table({name: pa.array(c, kinds[kind]) for c, (name, kind) in zip(columns, fields, strict=True)})


def _blocks(buckets: int):
    """Pack each block's distinct words and pairs with their counts, a row for each bucket of hashes."""
    starts = np.array([i * 2**64 // buckets for i in range(buckets)], np.uint64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in balanced(batch, "text", SLICE_BYTES):
                block += 1
                seen = occurrences(utf8(part["text"]))
                texts = np.zeros(part.num_rows, _TEXT)
                ids = part["doc_id"]
                texts["doc_id"], texts["null"] = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
                texts["fold"], texts["n"] = part["fold"].to_numpy(), np.bincount(seen.text, minlength=part.num_rows)
                order = np.argsort(seen.distinct)
                words, place = seen.distinct[order], np.empty(len(order), np.uint32)
                place[order] = np.arange(len(order))
                codes = place[seen.codes]
                pairs, pair = np.unique(_pairs(words[codes]), return_inverse=True)
                fold = texts["fold"][seen.text]
                learned = (fold != HELD_OUT) & (fold != DELETED), fold != HELD_OUT
                word_counts, pair_counts = (
                    np.stack([np.bincount(x[some], minlength=len(keys)) for some in learned], axis=1).astype(np.uint32)
                    for x, keys in ((codes, words), (pair, pairs))
                )
                w, p = (np.append(np.searchsorted(keys, starts), len(keys)) for keys in (words, pairs))
                rows = []
                for b in range(buckets):
                    home = b == block % buckets  # what is known of the texts travels with one of the rows
                    i, j, k, m = w[b], w[b + 1], p[b], p[b + 1]
                    if home or i < j or k < m:
                        rows.append((
                            block, b, _packed_keys(words[i:j]), _packed(word_counts[i:j].ravel()), _packed(pair_counts[k:m].ravel()),
                            texts.tobytes() if home else b"", _packed(codes) if home else b"", _packed_keys(pairs[k:m]),
                        ))
                yield from _table(rows, _BLOCK).to_batches()

    return pack


def _summed(keys: list[np.ndarray], counts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Totals over all blocks for the keys of each, and for each distinct key."""
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    own = np.concatenate([_unpacked(c, np.uint32) for c in counts]).reshape(-1, 2)
    totals = np.stack([np.bincount(at, own[:, i], minlength=len(distinct)) for i in (0, 1)], axis=1).astype(np.int64)
    edges = np.cumsum([0, *map(len, keys)])
    return [_packed(totals[at[i:j]].ravel()) for i, j in zip(edges, edges[1:])], totals


def _bucket_totals(table: pa.Table) -> pa.Table:
    """Each block's counts replaced by those of the whole corpus; the first row tells what the bucket holds."""
    columns = table.to_pydict()
    columns["word_counts"], words = _summed([_keys(x) for x in columns["words"]], columns["word_counts"])
    columns["pair_counts"], _ = _summed([_keys(x) for x in columns.pop("pairs")], columns["pair_counts"])
    for name, value in zip(("kept", "n", "distinct_kept", "distinct"), [*words.sum(axis=0), *(words > 0).sum(axis=0)], strict=True):
        columns[name] = [int(value)] + [0] * (table.num_rows - 1)
    return _table(list(zip(*columns.values(), strict=True)), _TOTALS)


def _counted(table: pa.Table) -> pa.Table:
    """One block's texts with the corpus counts of each token and of its pair, and the evidence of the deleted fold."""
    rows = table.sort_by("bucket").to_pydict()  # buckets are ranges, so this is the order of the hashes
    words = np.concatenate([_keys(x) for x in rows["words"]])
    word_counts, pair_counts = (
        np.concatenate([_unpacked(x, np.int64) for x in rows[name]]).reshape(-1, 2) for name in ("word_counts", "pair_counts")
    )
    texts, codes = b"".join(rows["texts"]), _unpacked(b"".join(rows["codes"]), np.uint32)
    _, at = np.unique(_pairs(words[codes]), return_inverse=True)
    word, pair = word_counts[codes], pair_counts[at]
    known = np.frombuffer(texts, _TEXT)
    deleted = np.repeat(known["fold"] == DELETED, known["n"])
    # A word is the context of the next one, so its count is the context's as well.
    found = _evidence(pair[deleted, 0], word[deleted, 0], np.roll(word[:, 0], 1)[deleted])
    evidence = pa.StructArray.from_arrays([pa.array(found[c].to_numpy(np.int64)) for c in found], names=list(found))
    return pa.table({
        "texts": [texts], "word": [_packed(word[:, 1].copy())], "pair": [_packed(pair[:, 1].copy())],
        "evidence": pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), evidence),
        **{name: [sum(rows[name])] for name in ("kept", "n", "distinct_kept", "distinct")},
    })


def _steps(values: np.ndarray) -> np.ndarray:
    """Rounded logarithms; -9999 stands for 0."""
    return np.where(values > 0, np.round(_SCALE * np.log2(np.maximum(values, 1e-300))), -9999).astype(np.int64)


def _evidence(pair: np.ndarray, word: np.ndarray, context: np.ndarray) -> pd.DataFrame:
    """Deleted occurrences by the context's level, the pair's share of the context and the word's count."""
    rows = pd.DataFrame({"level": levels(context).astype(np.int64), "pair": _steps(pair / np.maximum(context, 1)), "word": _steps(word)})
    return rows.groupby(["level", "pair", "word"]).size().reset_index(name="n")


def learned_weights(evidence: pd.DataFrame, unseen: float, steps: int = 100) -> np.ndarray:
    """Weights of the three estimates for each context bucket, by expectation-maximisation."""
    weights = np.full((64, 3), 1 / 3)
    def size(steps: np.ndarray) -> np.ndarray:
        return np.where(steps == -9999, 0.0, 2.0 ** (steps / _SCALE))

    overall = [(slice(None), evidence)] + [(int(level), rows) for level, rows in evidence.groupby("level")]
    for level, rows in overall:  # a context bucket without deleted words keeps the weights of all
        found = np.stack([size(rows["pair"].to_numpy()), size(rows["word"].to_numpy()), np.full(len(rows), unseen)], axis=1)
        n, w = rows["n"].to_numpy(float), np.full(3, 1 / 3)
        for _ in range(steps if len(rows) else 0):
            share = found * w
            w = (n[:, None] * share / share.sum(axis=1, keepdims=True)).sum(axis=0) / n.sum()
        w = np.maximum(w, 1e-6)
        weights[level] = w / w.sum()
    return weights


def _text_scores(model: Broadcast):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                texts = np.frombuffer(batch["texts"][row].as_py(), _TEXT)
                word, pair = (_unpacked(batch[name][row].as_py(), np.int64) for name in ("word", "pair"))
                base, mixed = model.value.scores(pair, word, np.roll(word, 1))
                first = np.cumsum(texts["n"]) - texts["n"]  # every text has a token, its end
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(texts["doc_id"], mask=texts["null"]), "held_out": texts["fold"] == HELD_OUT, "n_tokens": texts["n"],
                    "n_known": np.add.reduceat((word > 0).astype(np.int64), first),
                    "base_score": np.add.reduceat(base, first), "score": np.add.reduceat(mixed, first),
                })

    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """Log-probabilities to base 10 of every text of ``docs(doc_id, text, fold)``.

    Texts of fold 0 are only scored, all others are learned from too. Columns:
    ``doc_id, held_out, n_tokens, n_known`` (tokens seen in learning),
    ``train_tokens, base_score`` (words alone, smoothed by 0.1) and ``score``.
    A null text counts as empty: one token, the end. Repeated rows are counted
    and returned again each time, other columns are left out.
    """
    docs = docs.select("doc_id", "text", F.col("fold").cast("int").alias("fold"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    totals = docs.mapInArrow(_blocks(size // BUCKET_BYTES + 1), _BLOCK).groupBy("bucket").applyInArrow(_bucket_totals, _TOTALS)
    counted = stored(totals.groupBy("block").applyInArrow(_counted, _COUNTED), "word-counts")
    seen = counted.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("kept", "n", "distinct_kept", "distinct"))).first()
    model = Model(np.array(seen[:2]), np.array(seen[2:]))
    evidence = counted.select(F.inline("evidence")).groupBy("level", "pair", "word").agg(F.sum("n").alias("n")).toPandas()
    share = evidence["word"] - _SCALE * np.log2(max(seen[0], 1))
    evidence["word"] = share.where(evidence["word"] != -9999, -9999)
    model.weights = learned_weights(evidence, 1 / (model.distinct[0] + 1))
    scores = counted.select("texts", "word", "pair").mapInArrow(_text_scores(docs.sparkSession.sparkContext.broadcast(model)), _SCORES)
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(seen[1]).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under a model of the corpus; one fold of ten is held out."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return score_texts(docs.withColumn("fold", document_fold("doc_id", FOLDS)))
