"""Main text, pseudonyms, nearest neighbours and the pipeline on small tables built here."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.llm.main_text import extract_main_text, induced_wrapper, main_text
from skyledger.llm.neighbours import fit_router, nearest_neighbours, parts_to_search
from skyledger.llm.pseudonyms import pseudonym_key, pseudonymized

PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><header><a href="/">Site {i}</a></header>
<nav class=top><ul><li>Menu {i}<li>Other</ul></nav><div class="cookie-notice">We use cookies {i}</div>
<div id="content"><article><header><h1>Title {i}</h1></header><p>First&nbsp;&amp; {i}
 line<br>goes <b>on<p>Second {i} &lt;p&gt;<script>var x = "<p>no</p>";</script><ul><li>one {i}<li>two</ul>
<form><p>Sign up {i}</p></form><aside>See also {i}</aside></article><section class="comments"><p>Nice {i}</p></section></div>
<footer>&copy; {i}</footer></body></html>"""


def test_main_text_without_other_parts(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(i=i)) for i in range(12)]
    rows += [(20, None, None), (21, "http://a.example/x", ""), (22, "no url", "bare <i>text</i>"), (3, "http://a.example/3", PAGE.format(i=3))]
    found = extract_main_text(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.text for r in found}
    for i in range(12):
        assert texts[i] == f"Title {i}\nFirst & {i} line goes on\nSecond {i} <p>\none {i}\ntwo"
    assert (texts[20], texts[21], texts[22]) == ("", "", "bare text")


def texts_of(spark, pages: dict[str, list[str]]) -> dict[str, list[str]]:
    """Main texts of the pages of each host."""
    rows = [(i, f"http://{host}/{i}", page) for host, found in pages.items() for i, page in enumerate(found)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.url: r.text for r in found}
    return {host: [texts[f"http://{host}/{i}"] for i in range(len(of))] for host, of in pages.items()}


def test_main_text_keeps_headlines_and_bodies(spark):
    body = [" ".join(f"word{i}x{j}" for j in range(60)) for i in range(4)]
    nested = [f"<article><h1>Head {i}</h1><div class=body><p>{b}</p></div></article>" for i, b in enumerate(body)]
    stub = [f"<div class=page><h1>Head {i}</h1>{f'<p>{b}</p>' * (i > 0)}</div>" for i, b in enumerate(body)]
    found = texts_of(spark, {"nested": nested} | {f"stub{n}": stub for n in range(20)})
    whole = [f"Head {i}\n{b}" for i, b in enumerate(body)]
    assert found.pop("nested") == whole
    assert all(texts == ["Head 0", *whole[1:]] for texts in found.values())


def test_main_text_in_elements_with_names_of_other_parts(spark):
    comment = "<div class=comments><p>Nice {0}</p></div>"
    layouts = {
        "sidebar": "<div class='content has-sidebar'><h1>Head {0}</h1><p>A text that is much longer than what readers say {0}</p></div>" + comment,
        "status": "<article class='post comment-status-open'><h1>Head {0}</h1><p>A text that is much longer than what readers say {0}</p>" + comment + "</article>",
    }
    found = texts_of(spark, {host: [page.format(i) for i in range(5)] for host, page in layouts.items()})
    assert all(t == [f"Head {i}\nA text that is much longer than what readers say {i}" for i in range(5)] for t in found.values())


def test_main_text_without_repeated_blocks(spark):
    page = "<article><h1>Head {0}</h1><p>First {0}</p><div class=box>Support <a href=/>us</a></div><p>Last <b>word</b> {0}</p></article>"
    found = texts_of(spark, {"box": [page.format(i) for i in range(9)]})
    assert found["box"] == [f"Head {i}\nFirst {i}\nLast word {i}" for i in range(9)]


def test_main_text_with_stray_quotes(spark):
    pages = [
        '<article><p title="5" tall">First paragraph</p><p class="x">Second</p></article>',
        "<article><p data-x=it's>First</p><p>It's second</p><p>Third</p></article>",
        '<article><p title="a > b">One</p><p title=\'"\'>Two</p><p title="never ends>Three</p></article>',
    ]
    found = texts_of(spark, {f"q{i}": [page] for i, page in enumerate(pages)})
    assert [t for (t,) in found.values()] == ["First paragraph\nSecond", "First\nIt's second\nThird", "One\nTwo\nThree"]


def test_main_text_of_deep_pages():
    for tag in ("div", "b"):
        pages = [f"<{tag}>" * 5000 + f"<p>Deep text {i}</p>" + f"</{tag}>" * 4999 + f"<p>Last {i}</p>" for i in range(6)]
        began = time.perf_counter()
        wrapper = induced_wrapper(pages)
        texts = [main_text(page, wrapper) for page in pages]
        assert texts == [f"Deep text {i}\nLast {i}" for i in range(6)]
        assert time.perf_counter() - began < 6  # under a second for each page


def test_main_text_keeps_names_with_a_word_of_other_parts(spark):
    page = ("<article><h1>Head {0}</h1><div class='share-price'>Up {0} %</div><div class='share-buttons'>Send {0}</div>"
            "<p class=related-work>Earlier work {0}</p><div class='cookie-notice'>We use {0}</div></article>")
    found = texts_of(spark, {"one": [page.format(0)], "six": [page.format(i) for i in range(6)]})
    assert all(t == f"Head {i}\nUp {i} %\nEarlier work {i}" for texts in found.values() for i, t in enumerate(texts))


def luhn(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up values in the formats of personal data.
    cards = [f"{n:015d}" for n in range(4000, 4300)]
    cards = [next(c + d for d in "0123456789" if luhn(c + d)) for c in cards]
    texts = [f"card {c}, again {c}." for c in cards]
    texts += [None, "", "plain $1 text", "bad 4000000000000001 300.1.2.3 2023-02-30", "born 1999-12-31", "at 10.0.0.1!", "a.b9@mail.example"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string")
    found = {r.i: r for r in pseudonymized(df, "text", "it's a key", "n_changed").collect()}
    new = [re.findall(r"\d{16}", found[i].text) for i in range(len(cards))]
    assert all(a == b and luhn(a) for a, b in new) and len({a for a, _ in new}) == len(cards)
    assert all(a != c for (a, _), c in zip(new, cards, strict=True))
    rest = [found[i] for i in range(len(cards), len(texts))]
    assert [r.text for r in rest[:4]] == texts[len(cards) : len(cards) + 4] and all(r.n_changed == 0 for r in rest[:4])
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d", rest[4].text) and rest[4].text != texts[-3]
    assert re.fullmatch(r"at \d+\.\d+\.\d+\.\d+!", rest[5].text) and rest[5].text != texts[-2]
    assert re.fullmatch(r"[a-z0-9]\.[a-z0-9]{2}@mail\.example", rest[6].text) and rest[6].text != texts[-1]


def test_pseudonyms_of_international_numbers(spark):
    # Made-up phone numbers, and account numbers from the format's published examples.
    phones = "743 555 3824;7435553824;+17435553824;+49 30 12345678;+33 1 42 68 53 00;+34 612 345 678;+44 20 7946 0958;01 42 68 53 00;030 12345678".split(";")
    accounts = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "FR1420041010050500013M02606", "ES9121000418450200051332"]
    kept = ["DE88 3704 0044 0532 0130 00", "12 345 678 people", "in 2023 200 times", "part x7435553824y"]
    texts = [f"at {v} EUR" for v in phones + accounts + kept]
    df = spark.createDataFrame(list(enumerate(texts)), "i long, text string")
    new = [r.text for r in pseudonymized(df, "text", "key").orderBy("i").collect()]
    assert [re.sub(r"\d", "0", t) for t in new] == [re.sub(r"\d", "0", t) for t in texts]
    n = len(phones) + len(accounts)
    assert all(a != b for a, b in zip(new[:n], texts, strict=False)) and new[n:] == texts[n:]
    assert [t[3:6] for t in new[3:6]] == ["+49", "+33", "+34"]
    for t in new[len(phones) : n]:
        account = t[3:-4].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


NAMES = ["abcdefghijklmnopqrstuvwxyz0123456789", "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿßœšž", "αβγδεζηθικλμνξοπρστυφχψω", "абвгдежзийклмнопрстуфхцчшщъыьэюяёєії"]


def permuted(value: str, alphabets: list[str], key: str) -> str:
    """The keyed permutation of strings, written out directly."""
    halves = [value[: len(value) // 2], value[len(value) // 2 :]]
    for i in range(1, 9):
        side = i % 2  # odd rounds change the second half
        digest = hashlib.sha256("\0".join([key, str(i), halves[1 - side]]).encode()).hexdigest()
        new = ""
        for j, letter in enumerate(halves[side], 1):
            own = next((x for x in alphabets if letter in x), None)
            amount = int(digest[4 * j % 60 :][:4], 16)
            new += own[(own.index(letter) + amount) % len(own)] if own else letter
        halves[side] = new
    return "".join(halves)


def test_pseudonyms_follow_the_permutation_in_any_alphabet(spark):
    # Made-up addresses and numbers.
    names = ["a", "anna.b9", "müller", "иван", "νίκος", "jürgen_иван7"]
    rows = [(f"to {n}@mail.example, 219-09-9{i}9{i}.",) for i, n in enumerate(names)] + [("書道@mail.example",)]
    for column in ("f", "c", "text", "m", "u"):
        df = pseudonymized(spark.createDataFrame(rows, f"{column} string"), column, "my own secret")
        found = [r[0] for r in df.collect()]
        key = "my own secret".encode().hex()
        for i, (text, name) in enumerate(zip(found, names, strict=False)):
            if name != "νίκος":  # ί has no place in the alphabets and becomes a Latin letter
                assert text.startswith(f"to {permuted(name, NAMES, key + 'mail')}@mail.example, ")
            social = permuted(f"219099{i}9{i}", ["0123456789"], key + "social")
            assert text.endswith(f" {social[:3]}-{social[3:5]}-{social[5:]}.")
        assert not set("書道νκς") & set("".join(found[-1:])) and df.columns == [column]
    plan = df._jdf.queryExecution().toString()
    assert "my own secret" not in plan and key not in plan


def test_different_dates_get_different_pseudonyms(spark):
    days = [f"{d.day:02d}/{d.month:02d}/{d.year}" for d in (dt.date(1999, 1, 1) + dt.timedelta(days=i) for i in range(730))]
    texts = sorted({*days, *(f"{m}/{d}/{y}" for d, m, y in (x.split("/") for x in days))})
    df = spark.createDataFrame([(t, t) for t in texts], "old string, new string")
    found = pseudonymized(df, "new", "key").collect()
    assert len({r.new for r in found}) == len(texts) and sum(r.new == r.old for r in found) < 5


def test_runs_without_a_key_draw_one(spark):
    with pytest.warns(UserWarning, match="pseudonymSecret"):
        assert pseudonym_key(spark) != pseudonym_key(spark)


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 16)) + 2 * rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)]
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [1.0, None] * 8), (9060, [float("nan")] * 16), (9080, [1.0]), (9100, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("part", F.lit("x"))
    found = nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for query in range(0, 3000, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:10]
        own = found[found["query_id"] == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own["score"], scores[own["vec_id"]], atol=1e-12)
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 0.9 * 1500 and set(found["query_id"]) == set(range(0, 3000, 20))
    few = nearest_neighbours(df.where("vec_id < 3 or vec_id > 8999"), F.lit(True)).collect()
    assert len(few) == 6
    assert nearest_neighbours(df.where("false"), F.lit(True)).count() == 0


def test_clustered_vectors_are_searched_in_few_parts():
    rng = np.random.default_rng(4)
    centres = 4 * rng.normal(size=(40, 24))
    clustered = centres[rng.integers(0, 40, 5000)] + rng.normal(size=(5000, 24))
    spread = rng.normal(size=(5000, 24))
    counts = []
    for vectors in (clustered, spread):
        router = fit_router(vectors[:4000])
        counts.append(parts_to_search(router, vectors[:4000], vectors[4000:], 20, 0.9))
    assert counts[0] <= 8 < counts[1] < len(router.bias)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, tmp_path):
    words = "the house stands near a river and people walk there every day while rain falls softly on old roofs".split()
    rng = np.random.default_rng(7)
    texts = [" ".join(rng.choice(words, 60)) for _ in range(120)]
    leak = "Who built the tall stone tower by the river bank? It was the miller and his three sons."
    texts += [texts[0], texts[0], f"{texts[1]} {leak} {texts[2]}", None, "", " ".join(rng.choice(words, 60)) + " 4111111111111111"]
    rows = [(i, t, "en", "s", len(t or ""), "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string, source string, n_chars long, found string")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    found = {r.doc_id: r.text for r in kept.collect()}
    assert kept.count() == len(found)
    assert set(range(120)) <= set(found) and not {120, 121, 122, 123, 124} & set(found)
    assert found[7] == texts[7] and "4111111111111111" not in found[125]
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(found)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
