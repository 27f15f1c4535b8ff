"""Repeated passages against a direct count of all windows."""

from __future__ import annotations

from collections import Counter

from skyledger.llm.repeats import without_repeats


def expected(texts: list[str | None], size: int) -> list[tuple[str, int, int]]:
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for j in range(i, i + size)}
        out.append((b" ".join(x for j, x in enumerate(w) if j not in gone).decode(), len(w), len(gone)))
    return out


def test_removes_exactly_the_repeated_windows(spark):
    passage = " ".join(f"p{i}" for i in range(50))
    # Invented texts: copies, overlaps, a passage twice in one text, odd white space.
    texts = [
        passage, f"a b {passage} c", f"x {passage[:-4]} y", None, "", "short text", "t " * 90,
        f"{passage}\t{passage}", " ".join(f"u{i}" for i in range(80)), "é ü " * 10,
        " ".join(f"p{i}" for i in range(16, 50)), " ".join(f"p{i}" for i in range(15, 50)),
    ]
    texts += [f"k{i} " + passage for i in range(40)]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, seeds string")
    for parts in (1, 7):
        rows = sorted(without_repeats(docs.repartition(parts)).collect())
        assert [tuple(r)[1:] for r in rows] == expected(texts, 35)


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(36))
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [tuple(r) for r in without_repeats(docs).collect()] == [(1, "", 36, 36)] * 2
    assert without_repeats(docs.where("false")).count() == 0
