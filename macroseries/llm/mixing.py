"""Mixing sources to target weights.

Each source gets a budget of words. Budgets above a source's size take whole epochs of it
first; the rest is a weighted sample without replacement after Efraimidis and Spirakis:
every document draws an exponential key, divided by its quality weight, and documents are
taken in the order of their keys until the budget is spent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..sources.tables import read_table
from .columns import let, stored, uniform, words

BIN_ROWS = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """``target`` words of every row of ``sizes`` (``source``, ``source_size``; one row per source).

    The weights are dealt to the sources by code point, null last, repeating. Together the targets make
    ``share`` times all words, but none exceeds ``max_epochs`` times its source: what is cut off there goes
    to the other sources by weight. With the sources ordered by how soon they fill up, one pass of
    running sums finds the level at which the rest is dealt.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.select("source", "source_size", F.row_number().over(every).alias("place")).withColumn(
        "weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") - 1) % len(weights)))
    cap = F.col("source_size") * float(max_epochs)
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(whole) * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # The first source that the level does not fill fixes it for all sources after it.
    return (ranked.withColumn("cap", cap).withColumn("level", level)
            .withColumn("open", F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level")))
            .withColumn("final", F.first("open", ignorenulls=True).over(
                fill.rowsBetween(Window.unboundedPreceding, 0)))
            .select("source", "source_size", "weight",
                    F.least("cap", F.coalesce(F.col("final") * F.col("weight"), F.col("cap"))).alias("target")))


def richness(tokens: Column) -> Column:
    """Different words over the root of all words: low for texts that repeat themselves."""
    return F.greatest(F.lit(0.1), F.size(F.array_distinct(tokens)) / F.sqrt(F.greatest(F.size(tokens), F.lit(1))))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2,
        seed: int = 11) -> DataFrame:
    """What the mix takes of every row of ``docs`` (``doc_id``, ``text``, ``source``; other columns are ignored):
    ``size`` in words, ``source_size`` and ``target`` of its source, ``copies`` and ``taken`` words.

    Null and empty texts have size 0 and take nothing. A null source is a source of its own. Keys depend on
    id and seed only, so reruns agree; equal keys are ordered by size. An empty table gives an empty result.
    """
    rows = (docs.select("doc_id", "source", let(words(F.col("text")), lambda w: F.struct(
                F.size(w).cast("long").alias("size"), richness(w).alias("quality"))).alias("t"))
            .select("doc_id", "source", "t.size", (-F.log(uniform(F.col("doc_id"), F.lit(seed))) / F.col("t.quality"))
                    .alias("key")))
    rows = stored(rows)
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"),
                                       F.avg("key").alias("scale"))
    plan = (source_targets(sizes, weights, share, max_epochs).alias("p")
            .join(sizes.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source")))
            .select("p.source", "p.source_size", "target", "scale", F.ceil(F.col("n") / BIN_ROWS).alias("bins"),
                    F.floor(F.col("target") / F.greatest("p.source_size", F.lit(1))).alias("epochs"))
            .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")))
    plan = stored(plan)
    return take(rows, plan)


def take(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Spend every source's budget in key order.

    Keys fall into bins of some thousand rows. Sums per bin show in which one a budget ends; only the rows
    of that bin are put in order, so no source is ever sorted whole.
    """
    # A key's distribution function spreads keys evenly over the bins, roughly.
    spread = 1 - F.exp(-F.col("key") / F.greatest("scale", F.lit(1e-12)))
    binned = (rows.alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
              .select("doc_id", "r.source", "size", "key", "source_size", "target", "epochs", "budget",
                      F.floor(spread * F.col("bins")).alias("bin")))
    bins = binned.groupBy("source", "bin", "budget").agg(F.sum("size").alias("bin_size"))
    run = Window.partitionBy("source").orderBy("bin")
    ends = (bins.withColumn("before", F.sum("bin_size").over(run) - F.col("bin_size"))
            .where((F.col("before") <= F.col("budget")) & (F.col("before") + F.col("bin_size") > F.col("budget"))))
    ends = stored(ends.select("source", F.col("bin").alias("last"), "before"))
    placed = (binned.alias("b").join(ends.alias("e"), F.col("b.source").eqNullSafe(F.col("e.source")), "left")
              .select("b.*", "last", "before"))
    order = Window.partitionBy("source").orderBy("key", "doc_id", "size")
    # The last document is taken when more than half of it fits.
    cut = (placed.where("bin = last")
           .withColumn("upto", F.col("before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("extra", (F.col("upto") - F.col("size") / 2 <= F.col("budget")).cast("long")))
    rest = placed.where("last IS NULL OR bin != last").withColumn(
        "extra", (F.col("last").isNull() & (F.col("budget") > 0) | (F.col("bin") < F.col("last"))).cast("long"))
    columns = ["doc_id", "size", "source_size", "target", "epochs", "extra"]
    return (cut.select(*columns).union(rest.select(*columns))
            .withColumn("copies", F.when(F.col("size") > 0, F.col("epochs") + F.coalesce("extra", F.lit(0)))
                        .otherwise(F.lit(0)).cast("long"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the standard mix takes of every stored document."""
    return mix(read_table(spark, tables_dir, "documents"))
