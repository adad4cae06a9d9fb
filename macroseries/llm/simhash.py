"""Near-duplicate detection by SimHash fingerprints.

Texts that share most of their word shingles get 64-bit fingerprints that differ in few bits.
Close pairs are found by the pigeonhole principle: of four blocks of 16 bits, two bits can
spoil at most two, so every close pair agrees in some pair of blocks. Fingerprints are joined on
those pairs of blocks and their distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from .columns import stored
from .components import connected_components

BLOCKS, BLOCK_BITS = 4, 16
CROWDED = 64


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of the text's word shingles (XXH64, seed 42), A to Z lower-cased."""
    from xxhash import xxh64_digest

    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = list(accumulate(len(w) + 1 for w in tokens))
    starts = [0, *ends[:-1]]
    size = min(shingle_words, len(tokens))
    total, n = np.zeros(64, np.int64), len(tokens) - size + 1
    for at in range(0, n, 1 << 16):
        upto = min(n, at + (1 << 16))
        digests = b"".join([xxh64_digest(joined[s:e - 1], 42)
                            for s, e in zip(starts[at:upto], ends[at + size - 1:upto + size - 1])])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, print)`` of every row of ``docs``."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")
    return docs.select("doc_id", of(F.col("text")).alias("print"))


def _blocks(prints: DataFrame) -> DataFrame:
    """Each fingerprint once for every pair of its blocks; ``key`` names the pair and its bits."""
    block = [F.shiftrightunsigned("print", BLOCK_BITS * i).bitwiseAND((1 << BLOCK_BITS) - 1) for i in range(BLOCKS)]
    keys = [F.shiftleft(F.lit(n).cast("long"), 2 * BLOCK_BITS).bitwiseOR(F.shiftleft(block[i], BLOCK_BITS))
            .bitwiseOR(block[j]) for n, (i, j) in enumerate(combinations(range(BLOCKS), 2))]
    return prints.select(F.explode(F.array(*keys)).alias("key"), "print")


def close_prints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the fingerprints connected by pairs at most ``max_bits``
    apart (0 to 2). ``prints`` holds each fingerprint once, as ``print``.

    Blocks with few fingerprints are joined pair by pair. Where a block is crowded, as with thousands
    of edited copies of one text, pairs would grow with the square. There each fingerprint visits the
    64 values one bit away instead: all visitors of one value are within two bits of each other, so
    linking them to the smallest visitor keeps every connection with one link per visitor.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    blocks = _blocks(prints)
    sizes = blocks.groupBy("key").agg(F.count("*").alias("n"))
    shared = sizes.where(F.col("n").between(2, CROWDED)).select("key", F.xxhash64("key").alias("k"))
    few = blocks.withColumn("k", F.xxhash64("key")).join(shared, ["key", "k"], "left_semi").select("key", "print")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = (few.withColumnRenamed("print", "a").join(few.withColumnRenamed("print", "b"), "key")
             .where((F.col("a") < F.col("b")) & (distance <= max_bits)).select("a", "b"))
    crowded = sizes.where(F.col("n") > CROWDED).select("key", F.xxhash64("key").alias("k"))
    many = (blocks.withColumn("k", F.xxhash64("key")).join(crowded, ["key", "k"], "left_semi")
            .select("print").distinct())
    flips = [F.col("print").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long")) for i in range(64)]
    if max_bits == 2:
        visits = many.select("print", F.explode(F.array("print", *flips)).alias("value"))
        hosts = visits.groupBy("value").agg(F.min("print").alias("least"), F.count("*").alias("n")).where("n > 1")
        stars = (visits.withColumn("k", F.xxhash64("value"))
                 .join(hosts.select("value", "least", F.xxhash64("value").alias("k")), ["value", "k"])
                 .where("print != least").select(F.col("least").alias("a"), F.col("print").alias("b")))
    else:
        near = many.select(F.explode(F.array(*flips)).alias("a"), F.col("print").alias("b")).where(F.lit(max_bits == 1))
        stars = near.join(many.select(F.col("print").alias("a")), "a", "left_semi").where("a < b")
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``; other columns are ignored) its ``fingerprint`` in hex and
    ``component_id``: the smallest id reachable over fingerprints at most ``max_bits`` apart.

    Texts shorter than a shingle count as one shingle; null and empty texts share fingerprint zero and
    are linked like any other. A row without id gets the smallest id of its component, if any. Repeated rows are
    near-duplicates of each other and each is returned; an empty table gives no row.
    """
    rows = stored(fingerprints(docs, shingle_words))
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("least")))
    parts = connected_components(close_prints(prints.select("print"), max_bits))
    named = (prints.join(parts.withColumnRenamed("vertex", "print"), "print", "left")
             .select("print", "least", F.coalesce("component", "print").alias("component")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.withColumn("k", F.xxhash64("component")).join(
        least.withColumn("k", F.xxhash64("component")), ["component", "k"]).select("print", "component_id")
    return (rows.withColumn("k", F.xxhash64("print")).join(named.withColumn("k", F.xxhash64("print")), ["print", "k"])
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def near_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
