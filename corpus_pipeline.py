"""The corpus pipeline: from stored documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it kept.
All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from macroseries.llm.exact_dedup import exact_copies
from macroseries.llm.language_id import fit_language_model, learnable, predicted_language
from macroseries.llm.mixing import mix
from macroseries.llm.packing import pack
from macroseries.llm.simhash import near_duplicates
from macroseries.sources.tables import new_run_folder, read_table


def shares_ids(docs: DataFrame) -> bool:
    """Whether several rows have the same ``doc_id``, or none."""
    return not docs.groupBy("doc_id").count().where("count > 1").isEmpty()


def row_key(shared: bool, *first: Column) -> Column:
    """What the operators get as ``doc_id``. Where ids are ``shared``, it tells apart rows of different text and
    orders them by ``first``, then by id."""
    if not shared:
        return F.col("doc_id")
    return F.struct(*(c.alias(f"first_{k}") for k, c in enumerate(first)), "doc_id", F.sha2("text", 256).alias("digest"))


def keep_rows(docs: DataFrame, key: Column, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is a ``doc_id`` of ``chosen``, where null is an id like any other."""
    chosen = chosen.select(F.col("doc_id").alias("chosen_id")).distinct()
    return docs.join(chosen, key.eqNullSafe(F.col("chosen_id")), "left_semi")


def name_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language (no text, or none with a letter) and fill in missing ``lang`` values.
    Where no document can be learned from, they stay missing."""
    lettered = docs.where(F.col("text").rlike("\\p{L}"))
    model = fit_language_model(learnable(docs))
    if model is None:
        return lettered
    return lettered.withColumn("lang", F.coalesce("lang", predicted_language(F.col("text"), model)["lang"]))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts keep the document with the largest id, and of repeated rows one."""
    shared = shares_ids(docs)
    key = row_key(shared)
    kept = keep_rows(docs, key, exact_copies(docs.withColumn("doc_id", key)).where("kept"))
    return kept.dropDuplicates(["doc_id", "text"]) if shared else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each near-duplicate group keep the document with the smallest id, one without id only if none has any."""
    key = row_key(shares_ids(docs), F.col("doc_id").isNull())
    groups = near_duplicates(docs.withColumn("doc_id", key), shingle_words=3, max_bits=2)
    return keep_rows(docs, key, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of the mix."""
    key = row_key(shares_ids(docs))
    copies = (mix(docs.withColumn("doc_id", key)).groupBy(F.col("doc_id").alias("mixed_id"))
              .agg(F.max("copies").alias("mixed_copies")))
    return (docs.join(copies.where("mixed_copies > 0"), key.eqNullSafe(F.col("mixed_id")))
            .withColumn("mixed_copy", F.explode(F.sequence(F.lit(1), F.col("mixed_copies")))).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the mixed documents in sequences of 2,048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language_id", name_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each written down before the next one starts."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
