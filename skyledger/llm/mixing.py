"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. Where the budget exceeds what the source
holds, complete epochs come first: each document is taken so many times whole.
The rest is a fraction of an epoch, filled by Efraimidis-Spirakis sampling:
every document draws an exponential key divided by its quality, and documents
are taken in the order of their keys until the budget is spent.

No source is sorted as a whole. Keys fall into many narrow slices; the sizes of
the slices are summed first, so a slice knows what lies before it, and only the
documents within one slice are sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.session import stored
from skyledger.sources.tables import read_table

MOST_EPOCHS = 3
WORD = r"[^\x20\x09-\x0D]+"
#: Slices in which the keys of one octave are sorted: none holds over a 4000th of the documents of one quality.
SLICES = 1024
_LEAST_QUALITY = 1e-9
_DRAWS = 1 << 52


def word_count(text: Column | str) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most: float = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources(weight, source_size)``: its share of all sizes by weight.

    No target exceeds ``most`` times the source's size; what is over goes to the
    other sources by weight, until none is above. Sources without a positive
    weight get 0. There is one row for each source, and they are ranked in one task.
    """
    open_ = F.coalesce(F.col("weight") > 0, F.lit(False))
    limited = sources.withColumn("_weight", F.when(open_, F.col("weight")).otherwise(0).cast("double")).withColumn(
        "_limit", F.when(open_, most * F.col("source_size")).otherwise(0).cast("double")
    )
    # A source is full from the level limit / weight on. The level at which all words are spent is
    # found among those reached if exactly the sources that are full earlier stop at their limits.
    full_at = F.when(F.col("_weight") > 0, F.try_divide("_limit", "_weight")).otherwise(0.0)
    earlier = Window.orderBy("_full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    all_of = Window.partitionBy()
    spent = F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    left = F.sum("_weight").over(all_of) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    level = F.try_divide(F.sum("source_size").over(all_of) - spent, left)
    reached = limited.withColumn("_full_at", full_at).withColumn("_level", level)
    common = F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(all_of)
    target = F.least(F.col("_limit"), F.coalesce(common, F.lit(float("inf"))) * F.col("_weight"))
    return reached.withColumn("target", F.when(F.col("_weight") > 0, target).otherwise(0.0)).drop(
        "_weight", "_limit", "_full_at", "_level"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, most: float = MOST_EPOCHS, seed: int = 11, keep: Sequence[str] = ()
) -> DataFrame:
    """How often each row of ``docs(doc_id, source, size, quality)`` is taken under ``weights(source, weight)``.

    ``size`` is the number of words. Adds ``source_size``, ``target``, ``epochs`` (times taken
    whole) and ``part`` (words taken once more, from the start of the text). Each
    source takes its target to the word: only the last document of its fraction
    may be cut. The same rows and seed always give the same mix.

    A null size counts as 0, and null is a source of its own. Documents of
    higher ``quality`` tend to come first; null counts as 1, and zero or less as
    next to nothing. A source that ``weights`` lacks takes no words. Repeated
    rows are taken each for itself, other columns are left out unless ``keep``
    names them, and an empty table gives no row.
    """
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_DRAWS)) + F.lit(0.5)) / F.lit(float(_DRAWS))
    quality = F.greatest(F.coalesce(F.nanvl(F.col("quality").cast("double"), F.lit(0.0)), F.lit(1.0)), F.lit(_LEAST_QUALITY))
    keyed = docs.select(
        "doc_id", "source", *keep,
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("_source"),
        F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        (-F.log(draw) / quality).alias("_key"),
    ).withColumn("_slice", F.floor(F.log2("_key") * SLICES))
    slices = stored(keyed.groupBy("_source", "_slice").agg(F.sum("size").alias("_size")), "mix-slices")
    named = weights.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source"), "weight"
    )
    sources = slices.groupBy(F.col("_source").alias("source")).agg(F.sum("_size").alias("source_size"))
    targets = source_targets(sources.join(named, "source", "left"), most).select(
        F.col("source").alias("_source"), "source_size", "target"
    )
    before = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(
        "_source", "_slice", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")
    ).join(targets, "_source")
    earlier = Window.partitionBy("_source", "_slice").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.col("_start") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0)).cast("long")
    placed = keyed.join(starts, ["_source", "_slice"]).withColumn("_begin", begins).withColumn("epochs", epochs)
    part = F.greatest(F.lit(0), F.least("size", budget - F.col("epochs") * F.col("source_size") - F.col("_begin")))
    return placed.select("doc_id", "source", *keep, "size", "source_size", "target", "epochs", part.alias("part"))


def mixed_texts(mix: DataFrame) -> DataFrame:
    """The texts of a mix that kept ``text``, ``(doc_id, source, epoch, text)``: one row each time a document is taken.

    A document that is taken in part gives its first words, joined by spaces.
    """
    times = mix.where("size > 0").withColumn(
        "epoch", F.explode(F.expr("filter(sequence(1L, epochs + 1), e -> e <= epochs or part > 0)"))
    )
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("part").cast("int")), " ")
    whole = (F.col("epoch") <= F.col("epochs")) | (F.col("part") == F.col("size"))
    return times.select("doc_id", "source", "epoch", F.when(whole, F.col("text")).otherwise(cut).alias("text"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 1, 2, 3, 1, 2, 3 and so on by name.

    Documents labelled as good come before unlabelled ones, those labelled as bad after them.
    """
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "source"])
    # Only sizes go on from here, not the texts.
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = sized.select("source").distinct().select("source", ((place - 1) % 3 + 1).alias("weight"))
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"]).groupBy("doc_id").agg(F.max("quality").alias("label"))
    quality = F.when(F.col("label") > 0, 2.0).when(F.col("label") <= 0, 0.5)
    mix = mix_sources(sized.join(labels, "doc_id", "left").withColumn("quality", quality), weights)
    taken = F.col("epochs") * F.col("size") + F.col("part")
    return mix.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")
