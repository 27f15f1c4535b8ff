"""Packing tokenized documents into training sequences of a fixed length.

Bounded-space online best fit: each task reads its documents once and places
every piece into the open sequence that it fills best. A fixed number of
sequences is open at a time, found through a bitset keyed by free space; when
one too many is open, the fullest closes. Rows leave as soon as they are placed,
so memory does not grow with the input, and nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from skyledger.llm.batches import balanced
from skyledger.llm.tokens import default_tokenizer, encoder
from skyledger.sources.tables import read_table

SCHEMA = "doc_id long, piece int, start long, tokens binary, sequence_id long, offset long"
_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
    ("tokens", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])
_TASK_BITS = 33


class OpenSequences:
    """At most ``limit`` sequences of ``capacity`` tokens that still take pieces."""

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self._capacity, self._limit, self._next = capacity, limit, first_id
        self._by_room: defaultdict[int, list[int]] = defaultdict(list)
        self._rooms = 0  # bit r is set while a sequence with room for r tokens is open
        self._open = 0

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of ``length`` tokens, 1 to ``capacity``."""
        fitting = self._rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self._capacity, self._next
            self._next += 1
        if room > length:
            self._by_room[room - length].append(sequence)
            self._rooms |= 1 << (room - length)
            self._open += 1
            if self._open > self._limit:
                self._take((self._rooms & -self._rooms).bit_length() - 1)
        return sequence, self._capacity - room

    def _take(self, room: int) -> int:
        sequences = self._by_room[room]
        sequence = sequences.pop()
        if not sequences:
            self._rooms ^= 1 << room
        self._open -= 1
        return sequence


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_token: int = 0,
    open_sequences: int = 4096,
) -> DataFrame:
    """Place every document of ``docs(doc_id, text)`` into sequences of ``capacity`` tokens.

    A document is its text's token ids and then ``end_token``; a null text
    counts as empty, so it is the end token alone. Only a document longer than
    ``capacity`` is cut: its first piece takes the remainder, all others are
    full. Repeated rows are packed again each time, other columns are left out,
    and an empty table gives no row. One row per piece: ``tokens`` holds the ids
    as little-endian unsigned 32-bit numbers, ``start`` the number of ids before
    the piece, ``sequence_id`` and ``offset`` its place.
    """
    end = end_token.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << _TASK_BITS)
        for batch in batches:
            for part in balanced(batch, "text"):
                ids = [x + end for x in encoder(tokenizer).ids(part["text"].fill_null("").to_pylist())]
                pieces = []
                for doc_id, tokens in zip(part["doc_id"].to_pylist(), ids, strict=True):
                    length = len(tokens) // 4
                    first = length % capacity or capacity
                    starts = [0, *range(first, length, capacity)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], length], strict=True)):
                        pieces.append((doc_id, piece, a, tokens[4 * a : 4 * b]))
                pieces.sort(key=lambda x: -len(x[3]))  # long pieces first leave less room unused
                rows = [(*x, *bins.place(len(x[3]) // 4)) for x in pieces]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _ARROW, strict=True)], schema=_ARROW
                )

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return pack_documents(docs, default_tokenizer()).select(
        "doc_id", "piece", "start",
        (F.octet_length("tokens") / 4).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"),
        "sequence_id", "offset",
    )
