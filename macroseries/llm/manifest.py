"""A Merkle manifest of a dataset: one digest that vouches for every row, and a short proof per row.

Rows are leaves of one tree per source, and the sources' roots are leaves of the tree over all. Every three
consecutive nodes are hashed to their parent. An aligned block of 243 nodes keeps each of its levels as one
string of hex digests: parents hash fixed-width substrings of it, and the substrings beside a node are its
siblings. The roots of the blocks are the nodes of the next round of blocks, until one is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..operators.numbering import numbered
from ..sources.tables import read_table
from .columns import stored

DIGEST = 64
FAN = 3
LEVELS = 5
BLOCK = FAN ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a row's fields, each with its length in bytes, so that no two rows read alike. Null is ``-``."""
    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(field, FIELDS)), 256)


def cut(level: Column, first: Column, count: Column | int) -> Column:
    """``count`` digests of a level, from number ``first`` on."""
    return F.substring(level, (first * DIGEST + 1).cast("int"), (F.lit(count) * DIGEST).cast("int"))


def parents(level: Column) -> Column:
    """The next level up: the last run may have fewer than three nodes."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (DIGEST * FAN)).cast("int"))
    return F.array_join(F.transform(runs, lambda k: F.sha2(cut(level, k * FAN, FAN), 256)), "")


def siblings(levels: Column, place: Column) -> Column:
    """What stands left and right of a node's line in its run, on every level but the top."""
    def beside(level: Column, height: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(FAN), height))
        first = at - at % FAN
        return F.struct(cut(level, first, at - first).alias("left"), cut(level, at + 1, first + FAN - 1 - at).alias("right"))
    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def blocks_of(nodes: DataFrame) -> DataFrame:
    """Nodes (``tree``, ``position``, ``group_size``, ``digest``, ``row``) gathered into blocks with all their levels.

    A block that is its tree's only one stops at a single digest; others all rise by the same five levels.
    """
    only = F.col("group_size") <= BLOCK

    def rise(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        return F.when(only & (F.length(top) == DIGEST), levels).otherwise(F.concat(levels, F.array(parents(top))))

    return (nodes.groupBy("tree", "group_size", F.floor(F.col("position") / BLOCK).alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct("position", "digest", "row"))).alias("nodes"))
            .withColumn("levels", F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)),
                                              F.array(F.array_join("nodes.digest", "")), rise))
            .select("tree", "group_size", "block", "levels", F.col("nodes.row").alias("rows")))


def climb(nodes: DataFrame) -> list[DataFrame]:
    """All rounds of blocks from the leaves up; the last has one block per tree."""
    rounds = []
    while True:
        rounds.append(stored(blocks_of(nodes), "blocks"))
        if rounds[-1].where(F.col("group_size") > BLOCK).isEmpty():
            return rounds
        nodes = rounds[-1].select("tree", F.col("block").alias("position"), F.ceil(F.col("group_size") / BLOCK).alias("group_size"),
                                  F.element_at("levels", -1).alias("digest"), F.lit(None).cast("int").alias("row"))


def descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Per leaf its ``row``, ``digest`` and what ``above`` (``tree``, ``block``, ``subroot``, ``root``, ``proof``) says of
    its tree, with the leaf's own siblings put before the ``proof``."""
    for blocks in reversed(rounds):
        found = (blocks.join(above, ["tree", "block"])
                 .select("*", F.posexplode("rows").alias("place", "row"))
                 .select("tree", (F.col("block") * BLOCK + F.col("place")).alias("block"), "row", "subroot", "root",
                         cut(F.get("levels", F.lit(0)), F.col("place"), 1).alias("digest"),
                         F.concat(siblings(F.col("levels"), F.col("place")), "proof").alias("proof")))
        above = found.drop("row", "digest")
    return found


def manifest(docs: DataFrame, **more: Column) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``source``, ``lang``, ``n_chars``, ``text``; other columns are ignored):
    ``doc_id``, its ``leaf`` digest, the ``subroot`` of its source, the ``root`` of all, and the ``proof``, a list of
    the digests ``left`` and ``right`` of its line from the leaf to the root. ``more`` names further columns to
    compute from ``docs``.

    Leaves are in order of id, sources in order of their bytes, null first. A repeated row is a leaf each time; rows
    that share an id are ordered by their digests. An empty table gives no row.
    """
    # The letter keeps a missing source apart from an empty one, and before it.
    leaves = docs.select(F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("tree"), "doc_id",
                         leaf_digest().alias("digest"), F.struct("doc_id", *(c.alias(n) for n, c in more.items())).alias("row"))
    leaves = climb(numbered(stored(leaves, "leaves"), "tree", ["doc_id", "digest"]).drop("doc_id"))
    subroots = leaves[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("row"), F.element_at("levels", -1).alias("digest"))
    sources = climb(numbered(stored(subroots, "subroots"), "tree", ["row"]))
    root = sources[-1].select("tree", "block", F.lit("").alias("subroot"), F.element_at("levels", -1).alias("root"),
                              F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
    above = stored(descend(sources, root).select(F.col("row").alias("tree"), F.lit(0).cast("long").alias("block"),
                                                 F.col("digest").alias("subroot"), "root", "proof"))
    return descend(leaves, above).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it equals the manifest's root only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, beside: F.sha2(F.concat(beside["left"], digest, beside["right"]), 256))


def manifest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all stored documents, and a check of it against copies in which every other document, by the
    checksum of its id, has lost its line breaks."""
    broken = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    arrived = F.when(broken, leaf_digest(text=F.replace("text", F.lit("\n"), F.lit(""))))
    rows = manifest(read_table(spark, tables_dir, "documents"), arrived=arrived)
    return (rows.withColumn("folded_root", folded(F.coalesce("arrived", "leaf"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root",
                    F.sha2(F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), ""), 256)
                    .alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
