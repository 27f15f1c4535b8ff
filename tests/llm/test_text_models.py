"""Language identification on held-out texts, and n-gram scores against a direct count."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pandas as pd

from skyledger.llm.language import DISCOUNT, ORDER, fit_identifier, kneser_ney, language_of
from skyledger.llm.ngram_scores import learned_weights, score_texts


def invented(syllables: str, rng: random.Random, words: int) -> str:
    """Text of a made-up language."""
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 3))) for _ in range(words))


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    kinds = {"aa": "the ing er on at th", "bb": "le eau oi que ré an", "cc": "sch ung ei ver ß ch"}
    rows = [(i, invented(kinds[k], rng, rng.randint(3, 60)), k) for i, k in enumerate(sorted(kinds) * 60)]
    learn = spark.createDataFrame([*rows, (900, None, "aa"), (901, "no label", None)], "doc_id long, text string, lang string")
    shared = spark.sparkContext.broadcast(fit_identifier(learn))
    asked = [(i, invented(kinds[k], rng, 8), k) for i, k in enumerate(sorted(kinds) * 40)]
    asked += [(900, None, "und"), (901, "", "und"), (902, "12 34 !?", "und"), (903, "10² ½ 5 Ⅷ", "und")]
    df = spark.createDataFrame(asked, "doc_id long, text string, lang string")
    found = df.select("*", language_of("text", shared).alias("found")).collect()
    known = [r for r in found if r.lang != "und"]
    assert sum(r.found.lang == r.lang for r in known) >= 0.98 * len(known)
    assert sum(r.found.rejected for r in known) <= 0.02 * len(known)
    assert all(0 <= r.found.score <= 1 for r in found)
    assert all(r.found.lang == "und" and r.found.rejected and r.found.score == 0 for r in found if r.lang == "und")
    noise = spark.createDataFrame([("xqzj wvkx qqzw kxjv zzqx jwkq " * 5,)], "text string")
    assert noise.select(language_of("text", shared)["rejected"]).first()[0]


def test_language_without_labelled_texts(spark):
    none = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    shared = spark.sparkContext.broadcast(fit_identifier(none))
    assert none.select(language_of("text", shared)["lang"]).first()[0] == "und"


def test_scores_against_a_direct_count(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    chain = {w: rng.choices(words, k=4) for w in words}  # every word has few successors
    texts: list[str | None] = [None, "", "Only THIS one"]
    for _ in range(400):
        text = [rng.choice(words)]
        while len(text) < 40:
            text.append(rng.choice(chain[text[-1]]))
        texts.append(" ".join(text))
    rows = [(i, t, i % 10, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fold int, score string")
    found = {r.doc_id: r for r in score_texts(docs.repartition(3)).collect()}
    tokens = [[*(t or "").lower().split(), ""] for t in texts]
    seen = Counter(w for i, t in enumerate(tokens) if i % 10 for w in t)
    total, distinct = sum(seen.values()), len(seen)
    assert len(found) == len(texts)
    for i, t in enumerate(tokens):
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(t), sum(w in seen for w in t), total, i % 10 == 0)
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in t), abs_tol=1e-6)
    held = [r for r in found.values() if r.held_out]
    # The chain is worth more than half of what single words leave open.
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)
    assert score_texts(docs.where("false")).count() == 0


def test_rare_words_are_contexts_of_their_own(spark):
    # 3,000 words, each far below a thousandth of the text and each always followed by the same one.
    rng = random.Random(3)
    follower = {f"a{i}": f"b{i}" for i in range(3000)}
    texts = [" ".join(f"{a} {follower[a]}" for a in rng.choices(list(follower), k=30)) for _ in range(2000)]
    docs = spark.createDataFrame([(i, t, i % 10) for i, t in enumerate(texts)], "doc_id long, text string, fold int")
    held = score_texts(docs.repartition(3)).where("held_out").agg({"score": "sum", "base_score": "sum"}).first()
    # Half of the words are certain from the one before them.
    assert held["sum(score)"] > 0.6 * held["sum(base_score)"]


def test_weights_are_learned_from_held_out_counts():
    # Half of the words are known from their context with probability 1/4, half only at all.
    evidence = pd.DataFrame({"level": [3, 3], "pair": [-8, -9999], "word": [-40, -24], "n": [500, 500]})
    weights = learned_weights(evidence, 1e-9)
    assert np.allclose(weights.sum(axis=1), 1)
    assert abs(weights[3][0] - 0.5) < 0.02 and weights[3][1] > 0.45


def test_character_model_against_the_formulas():
    words = {" anna ": 3, " ann ": 2, " banana ": 5, " nab ": 1}
    counts = Counter()
    for word, n in words.items():
        for end in range(2, len(word) + 1):
            counts[word[max(0, end - ORDER) : end]] += n

    def count(gram: str) -> int:
        """Occurrences of the longest n-grams and of a word's first letters, else the letters that come before."""
        before = {x for x in " abn" if len(gram) < ORDER and count(x + gram)}
        return counts[gram] + len(before)

    letters = [x for x in " abn" if count(x)]

    def chance(gram: str) -> float:
        if not gram:
            return 1 / (len(letters) + 1)
        after = [count(gram[:-1] + x) for x in " abn"]
        if not sum(after):
            return chance(gram[1:])
        rest = DISCOUNT * sum(n > 0 for n in after) / sum(after)
        return max(count(gram) - DISCOUNT, 0) / sum(after) + rest * chance(gram[1:])

    models = kneser_ney(pd.DataFrame([("x", g, n) for g, n in counts.items()], columns=["lang", "gram", "n"]))
    asked = ["anna", "banabba", "n", "zan"]
    found, length = models.word_scores(asked)
    for word, score in zip(asked, found[:, 0], strict=True):
        padded = f" {word} "
        expected = sum(math.log(chance(padded[max(0, end - ORDER) : end])) for end in range(2, len(padded) + 1))
        assert math.isclose(score, expected, rel_tol=1e-5)
    assert length.tolist() == [len(w) + 1 for w in asked]
