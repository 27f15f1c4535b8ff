"""Language identification with character language models.

One interpolated Kneser-Ney model over the characters of words is learned for
each language. The n-grams of all languages share sorted arrays of hashes, so a
character costs one binary search however many languages there are. A text gets
the language with the lowest cross-entropy per character; it is rejected when
even that is far above what known texts of the language reach.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import balanced, document_fold, hashed_sample, word_codes
from skyledger.sources.tables import read_table

ORDER = 5
DISCOUNT = 0.75
EXCESS = 0.6  # share by which a text's entropy may exceed its language's before it is rejected
UNKNOWN = "und"
WORD_BLOCK = 20_000  # distinct words scored at once, which bounds the memory for their characters
_WORD = re.compile(r"[^\W\d_]+")
_FACTORS = np.cumprod(np.full(ORDER, 0x9E3779B97F4A7C15, np.uint64))


def letter_words(text: str) -> list[str]:
    """Runs of letters in lower case. Number signs such as ² and ½ count as word characters, but are none."""
    found = _WORD.findall(text.lower())
    if all(map(str.isalpha, found)):
        return found
    return [w for run in found for w in "".join(c if c.isalpha() else " " for c in run).split()]


@dataclass(frozen=True)
class CharacterModels:
    """Log-probabilities of character n-grams: a row for each hash, a column for each language."""

    languages: tuple[str, ...]
    grams: tuple[np.ndarray, ...]  # of each order, sorted hashes
    scores: tuple[np.ndarray, ...]
    contexts: tuple[np.ndarray, ...]  # of each order, sorted hashes of what precedes the last character
    weights: tuple[np.ndarray, ...]  # log-weight of the shorter n-gram after each context
    floor: float  # log-probability of a character never seen

    def word_scores(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(log-probability of each word in each language, characters of each word with its end)."""
        points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.int64)
        at = np.arange(len(points))
        spaces = np.flatnonzero(points == 32)
        before = np.maximum.accumulate(np.where(points == 32, at, 0))[:-1]
        order = np.minimum(at[1:] - before + 1, ORDER)
        found = self._scores(points, at[1:], order)
        return np.add.reduceat(found, spaces[:-1], axis=0), np.diff(spaces)

    def _scores(self, points: np.ndarray, at: np.ndarray, order: np.ndarray) -> np.ndarray:
        out = np.zeros((len(at), len(self.languages)))
        todo = np.arange(len(at))
        for k in range(ORDER, 0, -1):
            mine = todo[order[todo] >= k]
            if not len(mine):
                continue
            hashes = sum((points[at[mine] - j] + 1).astype(np.uint64) * _FACTORS[j] for j in range(k))
            hit, row = _find(self.grams[k - 1], hashes)
            out[mine[hit]] += self.scores[k - 1][row[hit]]
            missed = mine[~hit]
            context = sum(
                ((points[at[missed] - j] + 1).astype(np.uint64) * _FACTORS[j - 1] for j in range(1, k)),
                np.zeros(len(missed), np.uint64),
            )
            hit2, row = _find(self.contexts[k - 1], context)
            out[missed[hit2]] += self.weights[k - 1][row[hit2]]
            done = np.zeros(len(at), bool)
            done[mine[hit]] = True
            todo = todo[~done[todo]]
        out[todo] += self.floor
        return out


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    row = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return table[row] == wanted, row


def _hashes(grams: pd.Index, length: int) -> np.ndarray:
    if not length:
        return np.zeros(len(grams), np.uint64)
    points = np.array(grams, f"U{length}").view(np.uint32).reshape(-1, length)[:, ::-1].astype(np.uint64) + np.uint64(1)
    return (points * _FACTORS[:length]).sum(axis=1, dtype=np.uint64)


def kneser_ney(counts: pd.DataFrame) -> CharacterModels:
    """Models from ``counts(lang, gram, n)``: n-grams of ORDER characters, shorter ones only at a word's start.

    Shorter n-grams count how many different characters precede them.
    """
    languages = tuple(sorted(counts["lang"].unique()))
    table = counts.pivot_table(index="gram", columns="lang", values="n", aggfunc="sum", fill_value=0)
    by_order: dict[int, pd.DataFrame] = {}
    for k in range(ORDER, 0, -1):
        own = table[table.index.str.len() == k]
        if k < ORDER:
            longer = by_order[k + 1] > 0
            own = pd.concat([own, longer.groupby(longer.index.str[1:]).sum()]).groupby(level=0).sum()
        by_order[k] = own
    floor = -np.log(len(by_order[1]) + 1.0)
    grams, scores, contexts, weights = [], [], [], []
    lower = None
    for k in range(1, ORDER + 1):
        own = by_order[k]
        context = own.index.str[:-1]
        total = own.groupby(context).sum()
        kinds = (own > 0).groupby(context).sum()
        weight = (DISCOUNT * kinds / total.where(total > 0)).fillna(1.0)
        rest = np.exp(floor) if lower is None else lower.reindex(own.index.str[1:]).to_numpy()
        share = ((own - DISCOUNT).clip(lower=0) / total.where(total > 0).reindex(context).to_numpy()).fillna(0.0)
        lower = share + weight.reindex(context).to_numpy() * rest
        for keys, values, length, to_keys, to_values in (
            (lower.index, lower, k, grams, scores), (weight.index, weight, k - 1, contexts, weights)
        ):
            hashes = _hashes(keys, length)
            sort = np.argsort(hashes)
            to_keys.append(hashes[sort])
            to_values.append(np.log(values.to_numpy(float)[sort]).astype(np.float32))
    return CharacterModels(languages, tuple(grams), tuple(scores), tuple(contexts), tuple(weights), float(floor))


def text_entropies(models: CharacterModels, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(nats per character of each text in each language, characters of each text); texts without letters have 0."""
    codes, counts, words = word_codes([letter_words(t) for t in texts])
    total, length = np.zeros((len(texts), len(models.languages))), np.zeros(len(texts))
    if words and models.languages:
        blocks = [models.word_scores(words[i : i + WORD_BLOCK]) for i in range(0, len(words), WORD_BLOCK)]
        by_word, chars = (np.concatenate(part) for part in zip(*blocks, strict=True))
        some = np.flatnonzero(counts)
        first = np.concatenate([[0], np.cumsum(counts[some])[:-1]])
        total[some] = np.add.reduceat(by_word[codes], first, axis=0)
        length[some] = np.add.reduceat(chars[codes], first)
    return -total / np.maximum(length, 1)[:, None], length


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character models with what known texts reach: the usual entropy of each
    language, how far a text of one character may exceed it, and the softness of scores."""

    models: CharacterModels
    usual: np.ndarray
    spread: np.ndarray
    softness: float

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """(language, score from 0 to 1, whether rejected) of each text."""
        entropy, length = text_entropies(self.models, texts)
        if not self.models.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(texts)), best]
        behind = (entropy - lowest[:, None]) * np.sqrt(length)[:, None] / self.softness
        score = np.where(length > 0, 1 / np.exp(-behind).sum(axis=1), 0.0)
        allowed = self.usual[best] + np.maximum(EXCESS * self.usual[best], self.spread[best] / np.sqrt(np.maximum(length, 1)))
        names = [self.models.languages[b] if n else UNKNOWN for b, n in zip(best, length, strict=True)]
        return names, score, (length == 0) | (lowest > allowed)


def _labelled_sample(docs: DataFrame, per_language: int) -> DataFrame:
    known = docs.where("lang is not null")
    picked = hashed_sample(known.select("doc_id", "lang"), "lang", ["doc_id"], per_language).select("doc_id", "place")
    # The ids of a bounded sample: per_language for each language.
    return known.where("text is not null").join(F.broadcast(picked.dropDuplicates(["doc_id"])), "doc_id")


def fit_identifier(docs: DataFrame, per_language: int = 1000) -> LanguageIdentifier:
    """Learn from labelled ``docs(doc_id, text, lang)``.

    At most ``per_language`` whole documents of each language are used, which
    bounds the models; every fifth of them is kept from the counts to calibrate
    scores and rejection. Rows without a language or text are left out.
    """
    sample = _labelled_sample(docs.select("doc_id", "text", "lang"), per_language)
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    counts = (
        sample.where("place % 5 != 0").select("lang", words.alias("word"))
        .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("word", F.concat(F.lit(" "), "word", F.lit(" ")))
        .select("lang", "n", F.explode(F.expr(
            f"transform(sequence(2, length(word)), i -> substring(word, greatest(i - {ORDER - 1}, 1), least(i, {ORDER})))"
        )).alias("gram"))
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ).toPandas()
    if counts.empty:
        none = (np.zeros(0, np.uint64),) * ORDER
        return LanguageIdentifier(CharacterModels((), none, (), none, (), 0.0), np.zeros(0), np.zeros(0), 1.0)
    models = kneser_ney(counts)
    shared = docs.sparkSession.sparkContext.broadcast(models)
    schema = pa.schema([("lang", pa.string()), ("length", pa.float64()), ("own", pa.float64()), ("other", pa.float64())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {name: i for i, name in enumerate(shared.value.languages)}
        for batch in batches:
            for part in balanced(batch, "text"):
                entropy, length = text_entropies(shared.value, part["text"].to_pylist())
                names = part["lang"].to_pylist()
                own = np.array([e[place[x]] if x in place else np.nan for e, x in zip(entropy, names, strict=True)])
                other = np.array([
                    min((v for i, v in enumerate(e) if i != place.get(x)), default=np.inf)
                    for e, x in zip(entropy, names, strict=True)
                ])
                yield pa.RecordBatch.from_arrays([part["lang"], length, own, other], schema=schema)

    known = sample.where("place % 5 = 0").select("text", "lang").mapInArrow(
        measure, "lang string, length double, own double, other double"
    ).where("length > 0 and not isnan(own)").toPandas()
    excess = known.assign(usual=known.groupby("lang")["own"].transform("median"))
    excess["far"] = (excess["own"] - excess["usual"]) * np.sqrt(excess["length"])
    by = excess.groupby("lang").agg(usual=("usual", "first"), far=("far", "max")).reindex(models.languages)
    usual = by["usual"].fillna(-models.floor).to_numpy()
    # The softness under which scores of the calibration texts lose least.
    lead = ((known["other"] - known["own"]) * np.sqrt(known["length"])).clip(-1e6, 1e6).to_numpy()
    options = np.geomspace(0.1, 10, 21)
    loss = [np.logaddexp(0, -lead / s).mean() if len(lead) else 0.0 for s in options]
    return LanguageIdentifier(
        models, usual, 1.5 * by["far"].fillna(0).clip(lower=0).to_numpy() + usual, float(options[int(np.argmin(loss))])
    )


def language_of(text: Column | str, identifier: Broadcast) -> Column:
    """A text's ``struct(lang, score, rejected)``.

    A text that is null or has no letter gets the language ``und``, the score 0
    and is rejected. Only the text is looked at. Of equal languages the
    alphabetically first wins.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            whole = pa.RecordBatch.from_arrays([texts.fill_null("")], ["text"])
            found = [identifier.value.predict(part[0].to_pylist()) for part in balanced(whole, "text")]
            columns = [np.concatenate([np.asarray(x[i]) for x in found]) if found else [] for i in range(3)]
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind, strict=True)], fields=list(kind))

    predict.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(predict, "struct<lang: string, score: double, rejected: boolean>")(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; fold 0 of 5 is held out from learning."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    held_out = document_fold("doc_id", 5) == 0
    identifier = spark.sparkContext.broadcast(fit_identifier(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), language_of("text", identifier).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
