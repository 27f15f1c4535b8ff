"""Token counts against the libraries themselves, and packing by unpacking it again."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import tokens
from skyledger.llm.packing import pack_documents

TEXTS = [
    None, "", " ", "Plain words, it's fine.\n\nNew  line\t x ", "a<|endoftext|>b <|endoftext|>", "\x1c odd \x1f!\x85 signs é",
    "don't 'so' x²3 ½5 añoğ éa", "東京 　は", "word " * 3000, "no_space" * 500, "!\x1c a !\x1c",
]


def test_counts_equal_the_library(spark):
    path = tokens.default_tokenizer()
    library = Tokenizer.from_file(path)
    df = spark.createDataFrame(list(enumerate(TEXTS)), "i long, text string").repartition(3)
    found = {r.i: r.n for r in df.select("i", tokens.token_count("text", path).alias("n")).collect()}
    assert found == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_long_texts_count_by_segments(name, monkeypatch):
    monkeypatch.setattr(tokens, "SEGMENT_CHARS", 50)
    encoder = tokens.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = [t or "" for t in TEXTS]
    assert encoder.counts(texts) == [len(x) // 4 for x in encoder._encode(texts)]


def test_packing_round_trip(spark):
    path = tokens.default_tokenizer()
    texts = TEXTS + [f"text number {i} " * (i % 60 + 1) for i in range(400)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    rows = pack_documents(docs.repartition(2), path, capacity=256, end_token=0).collect()
    whole, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r.tokens, "<u4")
        whole.setdefault(r.doc_id, []).append((r.piece, r.start, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        pieces = sorted(whole[i], key=lambda x: x[0])
        ids = np.concatenate([p[2] for p in pieces])
        assert ids.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p[1] for p in pieces] == np.cumsum([0, *(len(p[2]) for p in pieces[:-1])]).tolist()
        assert all(len(p[2]) == 256 for p in pieces[1:])
    total = 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
        total += end
    assert len(sequences) <= total / 256 * 1.03 + 2
    assert pack_documents(docs.where(F.lit(False)), path).count() == 0
