"""Source divergence audit: how far each source's use of words is from that of the other sources in its language.

A source's price of a term depends only on the term's count there, its level. So two sources need not be compared
term by term: with one indicator column per (source, level) over the terms, the product of the columns' matrix with
its own transpose counts how many terms have level l in one source and m in the other. Each of these joint tables,
times the difference of the two levels' prices, is the sources' distance. The product is taken in blocks of terms
and sources, and the blocks' distances are added up in whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..sources.tables import read_table
from .columns import stored

SCALE = 1_000_000_000
BLOCK_TERMS, PRODUCT_TERMS, BLOCK_SOURCES = 1024, 512, 32
HELD_TERMS = 300_000
COUNTS = "lang string, source string, term string, n long, docs long"
PAIRS = "lang string, source string, item string, value long, seen long, gap long, vocabulary long"
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """Per ``lang``, ``source`` and ``term`` its occurrences ``n`` and the ``docs`` that have it; for every group also
    a row without term. Terms are runs of ASCII letters and all characters beyond ASCII; A to Z are lower-cased."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, have) in found.items():
                terms = pa.array([None, *n], pa.binary()).view(pa.string())
                names = [pa.array([x] * len(terms), pa.string()) for x in (lang, source)]
                yield pa.RecordBatch.from_arrays([*names, terms, pa.array([0, *n.values()], pa.int64()),
                                                  pa.array([0, *(have[t] for t in n)], pa.int64())], columns)
            found.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")), strict=True):
                n, have = found.setdefault((lang, source), (Counter(), Counter()))
                terms = text.translate(LETTERS).split()
                n.update(terms)
                have.update(set(terms))
            if sum(len(n) for n, _ in found.values()) > HELD_TERMS:
                yield from counted()
        yield from counted()

    columns = [c.split()[0] for c in COUNTS.split(", ")]
    read = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    return (docs.select(*read, F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(count, COUNTS)
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def price(n: Column, total: Column) -> Column:
    """The smoothed share of a term with ``n`` occurrences, in whole billionths and exact at any size."""
    share = (n + 5).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", share, total.cast("decimal(20,0)")) + 1


def joint_distances(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Distances between all sources of one block and all of another (or the same) over one block of terms.

    ``terms`` has a row per term and source that uses it (``term``, ``number`` of the source, ``price``), ``sources``
    a row per source (``number``, ``part`` 0 or 1, ``zero``, the price of a term that it never uses).
    """
    who = sources.sort_by("number").to_pylist()
    column = {s["number"]: k for k, s in enumerate(who)}
    zero = np.array([s["zero"] for s in who], np.int64)
    codes = terms["term"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    seen = int(codes.max()) + 1 if len(codes) else 0
    prices = np.repeat(zero[None], seen, 0)
    prices[codes, [column[n] for n in terms["number"].to_pylist()]] = terms["price"].to_numpy()
    prices = prices[np.argsort(prices.sum(1), kind="stable")]  # alike terms together have few levels
    sums = np.zeros((len(who), len(who)), np.int64)
    for at in range(0, seen, PRODUCT_TERMS):
        levels, marks = [], []
        for own in prices[at:at + PRODUCT_TERMS].T:
            level, which = np.unique(own, return_inverse=True)
            levels.append(level)
            marks.append(np.eye(len(level), dtype=np.float32)[which])
        starts = np.cumsum([0, *map(len, levels[:-1])])
        every, all_marks = np.concatenate(levels), np.concatenate(marks, 1)
        for k, (level, mark) in enumerate(zip(levels, marks, strict=True)):
            joint = (mark.T @ all_marks).astype(np.int64)  # sums of at most 512 ones are exact
            sums[k] += np.add.reduceat((joint * np.abs(level[:, None] - every)).sum(0), starts)
    # Two different blocks leave the pairs within each to its meeting with itself.
    across = len({s["part"] for s in who}) > 1
    found = [(s["lang"], s["source"], t["source"], int(sums[i, j]), seen, abs(s["zero"] - t["zero"]), s["vocabulary"])
             for i, s in enumerate(who) for j, t in enumerate(who)
             if i != j and not (across and s["part"] == t["part"])]
    names = [c.split() for c in PAIRS.split(", ")]
    return pa.Table.from_arrays([pa.array(x, pa.string() if kind == "string" else pa.int64())
                                 for x, (_, kind) in zip(zip(*found) if found else [[]] * len(names), names, strict=True)],
                                [name for name, _ in names])


def distances(priced: DataFrame, groups: DataFrame) -> DataFrame:
    """``value`` for every source and each other source (``item``) of its language: the price differences of all terms."""
    blocks = F.ceil(F.greatest("vocabulary", F.lit(1)) / BLOCK_TERMS)
    own = F.floor(F.col("number") / BLOCK_SOURCES)
    last = F.floor((F.col("sources") - 1) / BLOCK_SOURCES)
    # Every block of sources meets itself and all others; part tells the two of a meeting apart.
    met = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda b: F.struct(
        F.least(b, own).alias("a"), F.greatest(b, own).alias("b"), (b < own).cast("int").alias("part")))
    groups = groups.withColumn("met", F.explode(met)).select("*", "met.*")
    spread = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    terms = (priced.withColumn("block", F.pmod(F.xxhash64("term"), blocks)).withColumn("met", F.explode(met))
             .select("lang", "block", "met.a", "met.b", "term", "number", "price"))
    keys = ["lang", "block", "a", "b"]
    # Both sides come from the same groups; toDF makes their columns different ones for Spark.
    fields = [*keys, "number", "part", "zero", "source", "vocabulary"]
    sums = (terms.groupBy(*keys).cogroup(spread.select(*fields).toDF(*fields).groupBy(*keys))
            .applyInArrow(joint_distances, PAIRS))
    # Terms that neither source's block uses differ by the prices of level zero.
    return (sums.groupBy("lang", "source", "item")
            .agg((F.sum("value") + (F.max("vocabulary") - F.sum("seen")) * F.max("gap")).alias("value")))


def audit(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the sources of every language in ``docs`` (``text``, ``lang``, ``source``; other columns are ignored).

    A language keeps the terms that at least ``min_docs`` of its documents have. Rows of ``part`` ``pair`` rank the other
    sources by distance, rows of ``part`` ``term`` the ``top`` terms that a source uses more than its language does, by
    ``value``. Nulls count as empty, so rows without source form one. A repeated row counts each time. A language
    without kept terms has distances of 0, one with a single source has none. An empty table gives no row.

    The distances are as many as the pairs of sources in a language, so merge small sources before the audit.
    """
    counts = stored(term_counts(docs), "terms")
    terms = counts.where("term IS NOT NULL")
    kept = terms.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n_lang")).where(F.col("docs") >= min_docs)
    kept = stored(terms.select("lang", "source", "term", "n").join(kept.drop("docs"), ["lang", "term"]), "terms")
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("own"))
    langs = (kept.groupBy("lang", "term").agg(F.first("n_lang").alias("n_lang"))
             .groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("n_lang").alias("whole")))
    by_lang = Window.partitionBy("lang")
    groups = (counts.where("term IS NULL").select("lang", "source").join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
              .na.fill(0, ["own", "vocabulary", "whole"])
              .withColumn("number", F.row_number().over(by_lang.orderBy("source")).cast("long") - 1)
              .withColumn("sources", F.count("*").over(by_lang))
              .withColumn("total", F.col("own") + 5 * F.col("vocabulary"))
              .withColumn("zero", F.when(F.col("vocabulary") > 0, price(F.lit(0), F.col("total"))).otherwise(0)))
    groups = stored(groups, "groups")
    priced = (kept.join(groups, ["lang", "source"]).withColumn("price", price(F.col("n"), F.col("total")))
              .withColumn("usual", price(F.col("n_lang"), F.col("whole") + 5 * F.col("vocabulary"))))
    of_group = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = distances(priced, groups).withColumn("rank", F.row_number().over(of_group))
    own = (priced.where("price > usual").select("lang", "source", F.col("term").alias("item"), (F.col("price") - F.col("usual")).alias("value"))
           .withColumn("rank", F.row_number().over(of_group)).where(F.col("rank") <= top))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).select(*columns)
            .union(own.withColumn("part", F.lit("term")).select(*columns)))


def divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all stored documents."""
    return audit(read_table(spark, tables_dir, "documents"))
