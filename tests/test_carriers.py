"""Similar names and lasting shifts against direct searches."""

from __future__ import annotations

import functools
import math
import random
import re

import numpy as np

from skyledger.plans.carriers import best_segments, carrier_name_matches, name_matches, ontime_change_points
from tests.conftest import data_dir


def _near(a: str, b: str) -> bool:
    if a == b or min(len(a), len(b)) < 5:
        return a == b
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def test_all_similar_names_are_found(spark):
    # Made-up names with common words, misspelt ones, quotes and repeats.
    rng = random.Random(9)
    cores = "heronwing marlowe quillfeather vantor tidebreak élan saltmere kestrel jet".split()
    kinds = ["Air", "Airlines", "Airways", "Inc.", "Express", '"Regional"', ""]

    def misspelt(word: str) -> str:
        i = rng.randrange(len(word))
        return rng.choice([word, word, word[:i] + word[i + 1 :], word[:i] + "x" + word[i:], word[:i] + "x" + word[i + 1 :]])

    sides = [[" ".join([misspelt(rng.choice(cores)).title(), *rng.sample(kinds, 2)]) for _ in range(70)] + ["", None, "--"] for _ in range(2)]
    left, right = (spark.createDataFrame([(n,) for n in side], "name string") for side in sides)
    words = {n: set(re.findall(r"[^\W_]+", n.lower())) for side in sides for n in side if n}
    names = [n for n in words if words[n]]
    weight = lambda w: math.log1p(len(names) / sum(w in words[n] for n in names))
    expected = {}
    for a in {n for n in sides[0] if n and words[n]}:
        for b in {n for n in sides[1] if n and words[n]}:
            held = [sum(weight(w) for w in words[x] if any(_near(w, o) for o in words[y])) for x, y in ((a, b), (b, a))]
            score = sum(held) / sum(weight(w) for n in (a, b) for w in words[n])
            if score >= 0.7:
                expected[a, b] = round(score, 9)
    found = {(r.left_name, r.right_name): round(r.similarity, 9) for r in name_matches(left, right).collect()}
    assert found == expected and len(expected) > 50


def test_carriers_find_their_airlines(spark):
    found = {(r.carrier, r.carrier_name): r.airline_name for r in carrier_name_matches(spark, data_dir("sf0.01")).collect()}
    assert found["SE", 'Saltmere "Express" Airlines'] == "Saltmere Express" and found["VZ", "Vantor Air"] == "Vantor Air"
    assert not any(code == "XR" for code, _ in found)  # that carrier is not in the other feed


def test_segments_are_the_best_ones():
    rng = np.random.default_rng(5)
    for n in (1, 7, 8, 9, 17, 20):
        for kind in range(4):
            values = rng.normal(size=n) + (np.arange(n) > n // 2) * 3 * kind if kind else np.full(n, 2.5)
            penalty = (np.diff(values) ** 2).mean() * math.log(n) if n > 1 else 0

            @functools.cache
            def cuts(first: int) -> list[tuple[int, ...]]:
                """All ways to cut the rest into segments of four values at least."""
                return [(n,)] + [(e, *rest) for e in range(first + 4, n - 3) for rest in cuts(e)]

            def cost(ends: tuple[int, ...]) -> float:
                return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in zip((0, *ends), ends, strict=False))

            best = min(cuts(0) if n >= 8 else [(n,)], key=lambda ends: (round(cost(ends), 7), len(ends), ends))
            assert [b for _, b in best_segments(values, 4)] == list(best)


def test_change_points_cover_all_months(spark):
    found = ontime_change_points(spark, data_dir("odd")).collect()
    assert found and all(r.first_period <= r.last_period and r.months > 0 for r in found)
    groups = {(r.carrier, r.airport) for r in found}
    assert all(r.months >= 12 for r in found if sum((x.carrier, x.airport) == (r.carrier, r.airport) for x in found) > 1) and len(groups) > 10
