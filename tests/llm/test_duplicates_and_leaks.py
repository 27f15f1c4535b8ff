"""Fingerprint classes and benchmark matches against brute force."""

from __future__ import annotations

import random

import xxhash

from skyledger.llm.decontamination import ItemIndex, benchmark_matches, index_items
from skyledger.llm.simhash import fingerprint, linked_fingerprints, near_duplicates
from skyledger.operators.components import connected_components


def components(nodes: list, linked) -> dict:
    root = {n: n for n in nodes}
    for n in nodes:
        reached, work = {n}, [n]
        while work:
            a = work.pop()
            new = [b for b in nodes if b not in reached and linked(a, b)]
            reached.update(new)
            work += new
        root[n] = min(reached)
    return root


def test_fingerprint_follows_its_definition():
    words = "The quick brown Fox the quick brown fox É x".split()
    shingles = [" ".join(w.lower() if w.isascii() else w for w in words[i : i + 4]) for i in range(7)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 7)
    assert fingerprint("\t".join(words).encode(), 4) == expected
    assert fingerprint(b" \n", 4) == 0
    assert fingerprint(b"One two", 4) == xxhash.xxh64_intdigest(b"one two", 42)


def test_links_reach_all_close_fingerprints(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for p in list(prints)[:30]:  # chains and dense groups around some
        for _ in range(12):
            for b in rng.sample(range(64), rng.randint(1, 5)):
                p ^= 1 << b
            prints.add(p)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = {r.id: r.component for r in connected_components(linked_fingerprints(df)).collect()}
    mask = (1 << 64) - 1
    assert {p: found.get(p, p) for p in signed} == components(signed, lambda a, b: ((a ^ b) & mask).bit_count() <= 4)


def test_classes_of_odd_rows(spark):
    rows = [(5, "a b c d e"), (2, "A b\tc d e"), (9, None), (7, ""), (7, ""), (1, "other words are here now")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    found = sorted((r.doc_id, r.component_id) for r in near_duplicates(df).collect())
    assert found == [(1, 1), (2, 2), (5, 2), (7, 7), (7, 7), (9, 7)]
    assert near_duplicates(df.where("false")).count() == 0


def test_groups_are_named_by_their_smallest_document(spark):
    """Copies changed in a few of many words, in any order of ids, and documents without an id between them."""
    rng = random.Random(6)
    rows = []
    for group in range(12):
        words = [f"g{group}w{rng.randrange(900)}" for _ in range(3000)]
        for _ in range(rng.randint(1, 9)):
            words[rng.randrange(len(words))] = "changed"
            rows.append(" ".join(words))
    rows += rows[:5]
    ids = rng.sample(range(1000), len(rows))
    ids = [None if i % 5 == 4 else n for i, n in enumerate(ids)]
    found = near_duplicates(spark.createDataFrame(list(zip(ids, rows, strict=True)), "doc_id long, text string")).collect()
    prints = {fingerprint(t.encode(), 4) for t in rows}
    group_of = components(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 4)
    smallest: dict[int, int | None] = {}
    for i, t in zip(ids, rows, strict=True):
        group = group_of[fingerprint(t.encode(), 4)]
        smallest[group] = min((n for n in (i, smallest.get(group)) if n is not None), default=None)
    expected = [(i, smallest[group_of[fingerprint(t.encode(), 4)]]) for i, t in zip(ids, rows, strict=True)]
    assert len(set(group_of.values())) < len(prints)
    assert sorted(((r.doc_id, r.component_id) for r in found), key=str) == sorted(expected, key=str)


def test_long_path_is_one_component(spark):
    edges = spark.range(3000).selectExpr("id as src", "id + 1 as dst").union(spark.createDataFrame([(9000, 8000), (5, 5)], "src long, dst long"))
    found = connected_components(edges).collect()
    assert len(found) == 3003 and {r.component for r in found} == {0, 8000}


def test_index_retrieves_all_above_the_threshold():
    rng = random.Random(4)
    vocabulary = [f"v{i}" for i in range(80)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=12)), " ".join(rng.choices(vocabulary, k=4))) for i in range(150)]
    index = ItemIndex(rows, threshold=0.5)
    for _ in range(50):
        terms = sorted({index.terms[w] for w in rng.sample(vocabulary, 35) if w in index.terms})
        found = {item for block in range(len(index.postings)) for item, _ in index.search(terms, block)}
        scores: dict[int, float] = {}
        for block in index.postings:
            for t in terms:
                for item, score in block.get(t, []):
                    scores[item] = scores.get(item, 0) + score
        assert found == {i for i, s in scores.items() if s >= 0.5}


def test_items_are_found_wherever_they_stand(spark):
    rng = random.Random(5)

    def filler(n: int) -> str:
        return " ".join(f"f{rng.randrange(4000)}" for _ in range(n))

    question, answer = "Which seven rivers cross the old border near here?", "The Blue one and six others do."
    items = spark.createDataFrame([(1, question, answer), (2, None, None), (3, "x y", None)], "item_id long, question string, answer string")
    texts = [f"{filler(n)} {question.upper()} {answer} {filler(500)}" for n in (0, 13, 40, 700)]
    texts += [f"{filler(50)} {question}", f"{filler(50)} {answer}", filler(900), None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = df.select("doc_id", benchmark_matches("text", index_items(items)).alias("m")).collect()
    assert {r.doc_id: [m.item_id for m in r.m] for r in found} == {i: [1] if i < 4 else [] for i in range(len(texts))}
    assert df.select(benchmark_matches("text", index_items(items.where("false")))).count() == len(texts)


def test_matches_do_not_depend_on_the_number_of_indexes(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(vocabulary[: rng.choice([40, 400])], k=rng.randint(6, 30))), " ".join(rng.choices(vocabulary, k=rng.randint(1, 9)))) for i in range(60)]
    items += [(60, None, None), items[3]]
    texts = []
    for _, question, answer in items[:60]:  # changed copies, so that some score close to the threshold
        words = f"{question} {answer}".split()
        for i in range(0, len(words), rng.choice([9, 12, 30])):
            words[i] = "other"
        texts.append(" ".join([*rng.choices(vocabulary, k=50), *words, *rng.choices(vocabulary, k=900)]))
    texts.append(" ".join(rng.choices(vocabulary, k=60_000)) + f" {items[3][1]} {items[3][2]}")
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, question string, answer string")
    found = []
    for rows in (1000, 7):
        indexes = index_items(table, rows)
        matches = df.select("doc_id", benchmark_matches("text", indexes).alias("m")).collect()
        found.append((len(indexes), {r.doc_id: sorted((m.item_id, round(m.score, 9), m.question, m.answer) for m in r.m) for r in matches}))
    assert found[0][0] == 1 and found[1][0] == 9 and found[0][1] == found[1][1]
    assert 10 < sum(map(bool, found[0][1].values())) and [m[0] for m in found[0][1][60]].count(3) == 2
