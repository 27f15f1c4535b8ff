"""Finding benchmark items inside training documents.

The test items form a small BM25 inverted index, and every passage of every
document is a query against it. Scores are shares of an item's own weight, so
one threshold fits all items. Block-max WAND keeps this cheap: the best score of
every term in every block of items bounds what a passage can reach there, and
only blocks that may hold an item above the threshold are searched. What is retrieved counts as contamination only if the
passage also holds the item's question and its answer.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import balanced
from skyledger.session import stored
from skyledger.sources.tables import read_table

THRESHOLD = 0.75
OVERLAP = 0.8
SHINGLE_WORDS = 5
#: Items of one index; a larger benchmark gets several, so none outgrows a broadcast. All weigh words alike.
INDEX_ITEMS = 50_000
BLOCKS = 32
_K1, _B = 1.2, 0.75
_WORD = re.compile(r"\w+")
_MATCH = pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question", pa.float64()), ("answer", pa.float64())])


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _shingles(of: list[str]) -> set[tuple[str, ...]]:
    size = min(SHINGLE_WORDS, len(of))
    return {tuple(of[i : i + size]) for i in range(len(of) - size + 1)} if of else set()


def _held(part: list[str], passage: list[str]) -> float:
    """Share of a part's shingles that the passage has; a part without words counts as held."""
    wanted = _shingles(part)
    size = min(SHINGLE_WORDS, len(part))
    there = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)}
    return len(wanted & there) / len(wanted) if wanted else 1.0


@dataclass(frozen=True)
class Benchmark:
    """What the weights of all items depend on, whichever index they are in."""

    items: int
    usual: float  # mean number of words
    longest: int
    holders: dict[str, int]  # items that have a word

    @staticmethod
    def of(rows: list[tuple[int, str | None, str | None]]) -> Benchmark:
        texts = [words(r[1] or "") + words(r[2] or "") for r in rows]
        lengths = [len(t) for t in texts]
        return Benchmark(len(rows), sum(lengths) / max(1, len(rows)), max(lengths, default=0), Counter(w for t in texts for w in set(t)))


class ItemIndex:
    """BM25 index of ``(item_id, question, answer)`` rows; null parts count as empty.

    The rows may be some of a benchmark's items; their weights follow all of them.
    """

    def __init__(
        self, rows: list[tuple[int, str | None, str | None]], threshold: float = THRESHOLD, whole: Benchmark | None = None
    ):
        whole = whole or Benchmark.of(rows)
        self.threshold = threshold
        self.ids = [r[0] for r in rows]
        self.parts = [(words(r[1] or ""), words(r[2] or "")) for r in rows]
        texts = [Counter(q + a) for q, a in self.parts]
        lengths = [sum(t.values()) for t in texts]
        self.span = whole.longest
        usual, holders = max(1.0, whole.usual), whole.holders
        found: defaultdict[str, list[tuple[int, float]]] = defaultdict(list)
        for item, (text, length) in enumerate(zip(texts, lengths, strict=True)):
            weights = {
                w: math.log(1 + (whole.items - holders[w] + 0.5) / (holders[w] + 0.5))
                * n * (_K1 + 1) / (n + _K1 * (1 - _B + _B * length / usual))
                for w, n in text.items()
            }
            total = sum(weights.values())
            for w, weight in weights.items():
                found[w].append((item, weight / total))
        self.terms = {w: i + 1 for i, w in enumerate(found)}  # 0 stands for all other words
        size = max(1, -(-len(rows) // BLOCKS))
        self.postings: list[dict[int, list[tuple[int, float]]]] = [{} for _ in range(BLOCKS)]
        self.best = np.zeros((len(found) + 1, BLOCKS), np.float32)  # a term's largest score in each block
        for w, scores in found.items():
            for item, score in scores:
                term, block = self.terms[w], item // size
                self.postings[block].setdefault(term, []).append((item, score))
                self.best[term, block] = max(self.best[term, block], score)

    def search(self, terms: list[int], block: int) -> list[tuple[int, float]]:
        """Every item of a block that scores at least the threshold for a passage with these distinct terms."""
        lists = [(self.postings[block][t], float(self.best[t, block])) for t in terms if t in self.postings[block]]
        cursors = [[postings[0][0], 0, postings, best] for postings, best in lists]
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for item, _, _, best in cursors:
                bound += best
                if bound >= self.threshold - 1e-6:
                    pivot = item
                    break
            if pivot is None:  # not even all lists together can reach the threshold
                break
            # No item before the pivot can reach it either.
            score = 0.0
            for c in cursors:
                if c[0] > pivot:
                    break
                while c[1] < len(c[2]) and c[2][c[1]][0] < pivot:
                    c[1] += 1
                if c[1] < len(c[2]) and c[2][c[1]][0] == pivot:
                    score += c[2][c[1]][1]
                    c[1] += 1
                c[0] = c[2][c[1]][0] if c[1] < len(c[2]) else None
            if score >= self.threshold:
                found.append((pivot, score))
            cursors = [c for c in cursors if c[0] is not None]
        return found

    def matches(self, own: list[str]) -> list[dict]:
        """The items that a text with the words ``own`` contains, each with its best passage's figures."""
        if not own or not self.span:
            return []
        terms = np.fromiter(map(self.terms.get, own, repeat(0)), np.int32, len(own))
        # Passages of twice the longest item overlap by half, so one of them holds all of any item.
        # A term counts once in each half.
        halves = np.arange(len(own)) // self.span
        half, term = np.divmod(np.unique((halves * len(self.best) + terms)[terms > 0]), len(self.best))
        bounds = np.zeros((int(halves[-1]) + 2, BLOCKS), np.float32)
        filled, first = np.unique(half, return_index=True)
        if len(filled):
            bounds[filled] = np.add.reduceat(self.best[term], first, axis=0)
        bounds = bounds[:-1] + bounds[1:]
        best: dict[int, dict] = {}
        for row, block in zip(*np.nonzero(bounds >= self.threshold - 1e-3), strict=True):
            a = int(row) * self.span
            b = a + 2 * self.span
            present = np.unique(terms[a:b]).tolist()
            for item, score in self.search(present, int(block)):
                question, answer = (_held(part, own[a:b]) for part in self.parts[item])
                if min(question, answer) >= OVERLAP and score > best.get(item, {"score": 0})["score"]:
                    best[item] = {"item_id": self.ids[item], "score": score, "question": question, "answer": answer}
        return list(best.values())


def _lower_words(text: Column) -> Column:
    """The words of a text column, as :func:`words` finds them."""

    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([words(t) for t in texts.fill_null("").to_pylist()], pa.list_(pa.string()))

    split.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(split, "array<string>")(text)


def index_items(items: DataFrame, index_rows: int = INDEX_ITEMS) -> list[Broadcast]:
    """Broadcast indexes of ``items(item_id, question, answer)``, each of about ``index_rows`` rows at most.

    How rare a word is, and how long items are, is counted once over all items,
    so scores do not depend on the number of indexes.
    """
    context = items.sparkSession.sparkContext
    whole = F.concat(_lower_words(F.col("question")), _lower_words(F.col("answer")))
    split = stored(items.select("item_id", "question", "answer", whole.alias("words")), "benchmark-items")
    count, usual, longest = split.agg(F.count(F.lit(1)), F.mean(F.size("words")), F.max(F.size("words"))).first()
    shards = -(-count // index_rows)
    split = split.withColumn("shard", F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(max(1, shards))))
    held = split.select("shard", F.explode(F.array_distinct("words")).alias("word"))
    holders = stored(held.groupBy("word").agg(F.count(F.lit(1)).alias("items")), "word-holders")
    indexes = []
    for shard in range(shards):
        rows = split.where(F.col("shard") == shard).select("item_id", "question", "answer").collect()
        known = holders.join(held.where(F.col("shard") == shard), "word", "left_semi").collect()
        index = ItemIndex([tuple(r) for r in rows], whole=Benchmark(count, usual, longest, {r.word: r["items"] for r in known}))
        indexes.append(context.broadcast(index))
    return indexes


def benchmark_matches(text: Column | str, indexes: list[Broadcast]) -> Column:
    """The benchmark items that a text contains: an array of structs, empty for a null text.

    Every text is read once, whatever the number of indexes. Items that occur
    twice in a benchmark are found twice.
    """

    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            whole = pa.RecordBatch.from_arrays([texts.fill_null("")], ["text"])
            found = []
            for part in balanced(whole, "text"):
                for own in map(words, part[0].to_pylist()):
                    found.append([m for index in indexes for m in index.value.matches(own)])
            yield pa.array(found, pa.list_(_MATCH))

    match.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(match, "array<struct<item_id: long, score: double, question: double, answer: double>>")(text)


def questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """``benchmark(item_id, text)`` with its last sentence as the answer; a single sentence is both."""
    last = r"(?s)^(.*[.!?])\s+(\S.*)$"
    return benchmark.where("text is not null").select(
        "item_id",
        F.when(F.col("text").rlike(last), F.regexp_extract("text", last, 1)).otherwise(F.col("text")).alias("question"),
        F.when(F.col("text").rlike(last), F.regexp_extract("text", last, 2)).otherwise(F.col("text")).alias("answer"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item, its score and the shares found."""
    indexes = index_items(questions_and_answers(read_table(spark, folder, "benchmark", ["item_id", "text"])))
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return docs.select("doc_id", F.explode(benchmark_matches("text", indexes)).alias("match")).select(
        "doc_id", "match.item_id", "match.score",
        F.col("match.question").alias("question_overlap"), F.col("match.answer").alias("answer_overlap"),
    )
