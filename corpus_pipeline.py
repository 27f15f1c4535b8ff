"""From raw documents to packed training sequences.

Every stage takes (spark, docs, folder), works on all that the one before it
kept, and returns a DataFrame; all but the last return the columns of
``documents``. Each result is written before the next stage reads it, so a lost
executor costs no more than its own part of one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import benchmark_matches, index_items, questions_and_answers
from skyledger.llm.language import fit_identifier, language_of
from skyledger.llm.packing import pack_documents
from skyledger.llm.pseudonyms import pseudonym_key, pseudonymized
from skyledger.llm.simhash import near_duplicates
from skyledger.llm.tokens import default_tokenizer
from skyledger.session import drop_scratch, scratch_ends_here, scratch_path, stored
from skyledger.sources.tables import read_table


def in_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach, and those without a letter."""
    identifier = spark.sparkContext.broadcast(fit_identifier(docs))
    return docs.where(~language_of("text", identifier)["rejected"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of repeated rows."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    found = stored(near_duplicates(docs.select(key.alias("doc_id"), "text")), "near-duplicate-groups")
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    copies = found.where(~first).select(F.col("doc_id").alias("_key"))
    repeated = found.where(first).groupBy(F.col("doc_id").alias("_key")).count().where("count > 1").select("_key")
    # Ids and hashes decide; whole documents are compared only where a row is repeated.
    keyed = docs.select(F.struct(*docs.columns).alias("_document"), key.alias("_key"))
    single = keyed.join(copies.unionByName(repeated), "_key", "left_anti")
    one_of_repeated = keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return single.unionByName(one_of_repeated).select("_document.*")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain the question and the answer of a benchmark item."""
    indexes = index_items(questions_and_answers(read_table(spark, folder, "benchmark", ["item_id", "text"])))
    return docs.where(F.size(benchmark_matches("text", indexes)) == 0)


def with_pseudonyms(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts; ``n_chars`` follows the new text."""
    changed = pseudonymized(docs, "text", pseudonym_key(spark))
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, each piece with its place in the training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", in_known_languages),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("pseudonyms for personal data", with_pseudonyms),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder.

    A stage's input and whatever it stored on its way are deleted once its
    result is written.
    """
    docs, written = read_table(spark, folder, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        with scratch_ends_here(spark):
            kept = stage(spark, docs, folder)
            kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
        if written:
            drop_scratch(spark, written)
        written = path
    return docs
