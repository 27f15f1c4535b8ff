"""Near-duplicate documents by SimHash fingerprints.

Fingerprints a few bits apart are found by equality joins alone. A fingerprint
is cut into so few segments that two linked ones differ by at most one bit in
some segment; every segment is indexed once for each of its bits with that bit
left out, so such a pair meets under one key at least, and is then verified.
Copies share a fingerprint and take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import balanced, utf8
from skyledger.operators.components import connected_components
from skyledger.session import stored
from skyledger.sources.tables import read_table

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
#: Longer runs of one key are linked by walking from neighbour to neighbour, not pair by pair.
SHORT_RUN = 16
#: Fingerprints with more than this share of all rows, so at most its inverse in number, are joined without a shuffle.
HEAVY_SHARE = 1 / 1000
_BLOCK = 1 << 16
_LINKS = pa.schema([("src", pa.int64()), ("dst", pa.int64())])


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The text's SimHash as an unsigned number; 0 for a text without words.

    A bit is set when more than half of the shingles' hashes have it. Shingles
    are runs of ``shingle_words`` words with A-Z in lower case, repeats
    included; a shorter text is a single shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    first = np.concatenate([[0], ends[: n - 1] + 1]).tolist()
    last = ends[-n:].tolist()
    hash64 = xxhash.xxh64_intdigest
    hashes = np.fromiter((hash64(joined[a:b], SEED) for a, b in zip(first, last, strict=True)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, _BLOCK):
        part = hashes[i : i + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """A text column's fingerprint as a signed 64-bit number; a null text counts as empty."""

    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            whole = pa.RecordBatch.from_arrays([texts], ["text"])
            found = [fingerprint(t, shingle_words) for part in balanced(whole, "text") for t in utf8(part[0])]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    signed.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(signed, "long")(text)


def _variants(value: str, max_bits: int) -> Column:
    """Keys of a fingerprint: each segment with one bit left out, marked with that bit."""
    edges = np.linspace(0, BITS, max_bits // 2 + 2).round().astype(int)
    keys = []
    for low, high in zip(edges, edges[1:]):
        segment = f"(shiftrightunsigned({value}, {low}) & {(1 << int(high - low)) - 1}L)"
        keys += [f"({segment} & {~(1 << int(bit - low))}L) | shiftleft({bit}L, 56)" for bit in range(low, high)]
    return F.explode(F.expr(f"array({', '.join(keys)})"))


def _close_pairs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of one key that connect whatever is linked at all."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.concatenate([starts, [len(keys)]]))
    left, right = [], []
    short = np.repeat(sizes <= SHORT_RUN, sizes)
    k, p = keys[short], prints[short]
    for gap in range(1, SHORT_RUN):
        near = np.flatnonzero((k[gap:] == k[:-gap]) & (np.bitwise_count(p[gap:] ^ p[:-gap]) <= max_bits))
        left.append(p[near])
        right.append(p[near + gap])
    for start, size in zip(starts[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN], strict=True):
        rest = prints[start : start + size]
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                one = reached.pop()
                near = np.bitwise_count(rest ^ one) <= max_bits
                found, rest = rest[near], rest[~near]
                left.append(np.full(len(found), one))
                right.append(found)
                reached.extend(found)
    return np.concatenate(left), np.concatenate(right)


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(src, dst)`` that connect the distinct ``prints(fingerprint)`` at most ``max_bits`` apart.

    Fingerprints that differ by more are never linked; those that differ by no
    more are linked directly or through others.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, np.ndarray]] = []

        def linked() -> pa.RecordBatch:
            keys, values = (np.concatenate(x) for x in zip(*kept, strict=True))
            pairs = np.unique(np.stack(_close_pairs(keys, values, max_bits)), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in pairs], schema=_LINKS)

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch["key"].to_numpy()
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            # The last key's rows may go on in the next batch.
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                kept.append((keys[:cut], values[:cut]))
                yield linked()
                kept = []
            elif kept and kept[-1][0][-1] != keys[-1]:
                yield linked()
                kept = []
            kept.append((keys[cut:], values[cut:]))
        if kept:
            yield linked()

    variants = prints.select("fingerprint", _variants("fingerprint", max_bits).alias("key"))
    return variants.repartition("key").sortWithinPartitions("key").mapInArrow(link, "src long, dst long").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Rows ``(doc_id, fingerprint, component_id)``, one for each row of ``docs(doc_id, text)``.

    ``fingerprint`` is a signed 64-bit number; ``component_id`` the smallest
    ``doc_id`` reached over links of at most ``max_bits`` differing bits. Null
    and empty texts have the fingerprint 0 and are linked like any other;
    repeated rows come back repeated, other columns are left out, and an empty
    table gives an empty result. A null ``doc_id`` names a group only if it has
    no other. Very long texts are fingerprinted whole.
    """
    marked = stored(docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint")), "fingerprints")
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows"))
    # Vertices are ordered by smallest document, null last, so that a component is named by its answer.
    vertex = F.struct(F.isnull("first").alias("unnamed"), F.col("first").alias("doc_id"), "fingerprint")
    ends = firsts.select("fingerprint", vertex.alias("vertex"))
    links = (
        linked_fingerprints(firsts, max_bits)
        .join(ends.toDF("src", "from"), "src")
        .join(ends.toDF("dst", "to"), "dst")
        .select(F.col("from").alias("src"), F.col("to").alias("dst"))
    )
    linked = connected_components(links).select("id.fingerprint", "component")
    classes = stored(
        firsts.join(linked, "fingerprint", "left").select(
            "fingerprint", F.coalesce("component.doc_id", "first").alias("component_id"), "rows"
        ),
        "fingerprint-classes",
    )
    heavy = F.col("rows") > HEAVY_SHARE * marked.count()
    few, many = F.broadcast(classes.where(heavy).drop("rows")), classes.where(~heavy).drop("rows")
    found = marked.join(few, "fingerprint").unionByName(
        marked.join(few.select("fingerprint"), "fingerprint", "left_anti").join(many, "fingerprint")
    )
    return found.select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    found = near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
