"""Exact deduplication by content-defined chunk recipes.

A text is cut where its content says so (after a sentence or line end), so equal passages
give equal chunks. Each distinct chunk's text is moved once, to make sure that its hash names
no other text; from then on a document is its recipe, the ordered list of chunk identifiers,
and only recipes are grouped and joined, however long the documents are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from .columns import ascii_lower

# From 1,024 characters on, a chunk ends after the next sentence or line end, at 8,192 at the latest.
CHUNKS = r"(?s).{1024,8192}?(?<=[.!?\n])|.{1,8192}"


def chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNKS), F.lit(0))


def distinct_chunks(texts: DataFrame, chunk_hash: Callable[[Column], Column]) -> DataFrame:
    """Every different chunk once, with its hash."""
    return (texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
            .select(chunk_hash(F.col("chunk")).alias("hash"), "chunk").distinct())


def clashing_hashes(distinct: DataFrame) -> DataFrame:
    """Hashes that name several different chunks, as a 64-bit hash does for a few of 10^11 chunks."""
    return distinct.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")


def recipes(docs: DataFrame, chunk_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Per row ``doc_id``, ``text_sha256`` of the lower-cased text and its ``recipe``: the chunk
    identifiers in order, ``variants`` added for chunks that share their hash with another text."""
    texts = docs.select("doc_id", ascii_lower(F.col("text")).alias("text"))
    plain = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"),
                         F.transform(chunks(F.col("text")), lambda c: chunk_hash(c)).alias("recipe"))
    distinct = distinct_chunks(texts, chunk_hash)
    clashes = clashing_hashes(distinct)
    if clashes.isEmpty():
        return plain.withColumn("variants", F.lit(None).cast("array<struct<pos:int,variant:string>>"))
    named = distinct.join(clashes, "hash", "left_semi").select("chunk", F.sha2("chunk", 256).alias("variant"))
    found = (texts.select(F.sha2("text", 256).alias("text_sha256"), F.posexplode(chunks(F.col("text"))))
             .join(named, F.col("col") == F.col("chunk"))
             .groupBy("text_sha256").agg(F.array_sort(F.collect_set(F.struct("pos", "variant"))).alias("variants")))
    return plain.join(found, "text_sha256", "left")


def exact_copies(docs: DataFrame, chunk_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored): ``keep_id``, the
    largest id among the rows of equal text (A to Z in either case; null is empty), ``group_size``,
    ``kept`` and ``text_sha256``. A row without id ranks below all others. Rows that repeat the kept
    id all say ``kept``. An empty table gives no row."""
    rows = recipes(docs, chunk_hash)
    key = F.struct("recipe", "variants")
    groups = (rows.groupBy(key.alias("key")).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1").withColumn("first", F.xxhash64("key")))
    # Joining on a second key makes Spark shuffle the groups anew, so that it can split a text
    # with very many copies over several tasks.
    rows = rows.select("doc_id", "text_sha256", key.alias("key"), F.xxhash64(key).alias("first"))
    return (rows.join(groups, ["key", "first"], "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256"))


def exact_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group, survivor and digest of every stored document."""
    return exact_copies(read_table(spark, tables_dir, "documents"))
