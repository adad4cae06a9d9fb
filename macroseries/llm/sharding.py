"""Sharding by jump consistent hashing.

A document's id alone decides its shard, without a table of shards. When shards are appended, only the documents
that the new shards take move, and they move nowhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..operators.numbering import numbered
from ..sources.tables import read_table
from .columns import stored, uniform


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key``, 0 to ``shards - 1``.

    With every appended shard, a key moves there with the chance of an even share. Instead of trying shard by
    shard, the key's next move is drawn directly: from shard b it jumps to floor((b + 1) / u), u being a
    number in (0, 1) drawn from the key and b. The last jump that stays below ``shards`` counts.
    """
    def after(shard: Column) -> Column:
        return F.struct(shard.cast("long").alias("shard"),
                        F.floor((shard + 1) / uniform(key, shard.cast("long"))).cast("long").alias("next"))

    state = after(F.lit(0))
    # About ln(shards) jumps are usual, and one per shard is the most; the second pass is for what the first leaves.
    for jumps in (min(shards, 50), shards):
        todo = F.when(state["next"] < shards, F.sequence(F.lit(1), F.lit(jumps))).otherwise(F.array().cast("array<int>"))
        state = F.aggregate(todo, state, lambda s, _: F.when(s["next"] < shards, after(s["next"])).otherwise(s))
    return state["shard"].cast("int")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored): its ``size`` (bytes of the text
    and 1), ``text_crc32``, its ``shard`` of ``shards``, its ``slot`` there (gapless from 0, in an order drawn from the
    ids, so that a shard reads shuffled) and ``grown_shard``, where it belongs once a shard is appended.

    A null text counts as empty. Rows that share an id, or have none, share a shard and have slots of their own. An
    empty table gives no row.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       jump_shard(F.col("doc_id"), shards).alias("shard"),
                       jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
                       uniform(F.col("doc_id"), F.lit("slot")).alias("draw"))
    return (numbered(stored(rows), "shard", ["draw", "doc_id", "text_crc32"])
            .select("doc_id", "size", "text_crc32", "shard", F.col("position").alias("slot"), "grown_shard"))


def sharding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every stored document in eight shards, and its shard of nine."""
    rows = shard_documents(read_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
