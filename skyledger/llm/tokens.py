"""Token ids and token counts of whole texts with a public tokenizer.

Encoding dominates the cost, and words repeat. A text is therefore cut at safe
boundaries, between a word and the white space or sign after it, which no token
of the supported tokenizers crosses; every distinct piece is encoded once for each
batch, all pieces of a batch together, and a text's tokens are those of its
pieces. Whether a tokenizer allows the cuts is tried out when it is loaded; one
that does not gets whole texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import balanced
from skyledger.sources.tables import read_table

CACHED_PIECES = 1_000_000
BATCH_PIECES = 20_000
SEGMENT_CHARS = 1 << 20
#: Cutting these must not change a tokenizer's ids, or its texts are encoded whole.
_TRIAL = ["a b", "It's  so.\n\nTo  be, 12 34!\t x ", " Über  　den 東京 \n", "x" * 40 + " y", "\r\n a\n"]


class PieceEncoder:
    """Encodes texts piece by piece with the tokenizer at ``path`` (``.json`` or ``.model``).

    No begin, end or added special tokens, no truncation, no padding; special
    strings inside a text are read as the tokenizer's own default has it.
    """

    def __init__(self, path: str):
        self._encode, self._encode_pieces, words, self._drop_space = _library(path)
        self._pieces = re.compile(words)
        self._cut = re.compile(r"(?<=\S)(?= )")
        # Python counts these as white space, tokenizers' patterns do not.
        self._whole = re.compile("[\x1c-\x1f]")
        self._cache: dict[str, bytes] = {}
        self.cuts = True
        self.cuts = self.ids(_TRIAL) == self._encode(_TRIAL)

    def _split(self, text: str) -> list[str]:
        pieces = self._pieces.findall(text)
        return pieces[:1] + [p[1:] for p in pieces[1:]] if self._drop_space else pieces

    def ids(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit numbers."""
        if not self.cuts:
            return self._encode(texts)
        whole = {i: self._encode([t])[0] for i, t in enumerate(texts) if self._whole.search(t)}
        pieces = [[] if i in whole else self._split(t) for i, t in enumerate(texts)]
        if len(self._cache) > CACHED_PIECES:
            self._cache.clear()
        missing = list(set().union(*pieces).difference(self._cache))
        for first in range(0, len(missing), BATCH_PIECES):
            some = missing[first : first + BATCH_PIECES]
            self._cache.update(zip(some, self._encode_pieces(some), strict=True))
        known = self._cache.__getitem__
        return [whole[i] if i in whole else b"".join(map(known, p)) for i, p in enumerate(pieces)]

    def counts(self, texts: list[str]) -> list[int]:
        """Each text's number of tokens; a long text is counted segment by segment."""
        short = {i: t for i, t in enumerate(texts) if len(t) <= SEGMENT_CHARS}
        found = dict(zip(short, self.ids(list(short.values())), strict=True))
        return [
            len(found[i]) // 4 if i in found else sum(len(self.ids([part])[0]) // 4 for part in self._segments(t))
            for i, t in enumerate(texts)
        ]

    def _segments(self, text: str) -> Iterator[str]:
        if not self.cuts or self._drop_space or self._whole.search(text):
            yield text
            return
        first = 0
        while first < len(text):
            cut = self._cut.search(text, first + SEGMENT_CHARS)
            last = cut.start() if cut else len(text)
            yield text[first:last]
            first = last


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def _library(path: str) -> tuple[Callable, Callable, str, bool]:
    """How a tokenizer file encodes texts and pieces, the pattern of a piece, and
    whether every piece but a text's first gives up its leading space."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)

        def encode(texts: list[str]) -> list[bytes]:
            return [_packed(x) for x in model.encode(texts, num_threads=1)]

        return encode, encode, r" *[^ ]+| +", True  # the library itself puts a space before every text
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: list[str]) -> list[bytes]:
        return [_packed(x.ids) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        found = tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        ids = _packed(found.ids)
        ends = np.cumsum(4 * np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    # A run of letters also ends where a plain sign follows it; an accent may still belong to the letter.
    return encode_texts, encode_pieces, r"\s*[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[!-/:-@\[-`{-~])|\s*\S+|\s+", False


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of ``path``, loaded once for each Python worker."""
    return PieceEncoder(path)


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_count(text: Column | str, tokenizer: str) -> Column:
    """Number of tokens of a text column; null counts as an empty text, 0 tokens.

    ``tokenizer`` is a file that every executor has under the same path.
    """

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            whole = pa.RecordBatch.from_arrays([texts.fill_null("")], ["text"])
            lengths = [n for part in balanced(whole, "text") for n in encoder(tokenizer).counts(part[0].to_pylist())]
            yield pa.array(lengths, pa.int64())

    count.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(count, "long")(text)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 1024 tokens."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", default_tokenizer()).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > 1024)
