"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .columns import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Each link ``(u, v)`` with ``m``, the smallest of u and all its neighbours.

    The second join key makes Spark shuffle the minima anew, so that it can split the links of a
    vertex with very many neighbours over several tasks.
    """
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"),
                                                                F.xxhash64("u").alias("k"))
    return links.withColumn("k", F.xxhash64("u")).join(least, ["u", "k"]).select("u", "v", "m")


def connected_components(links: DataFrame) -> DataFrame:
    """``(vertex, component)`` of every vertex in ``links`` (two columns of comparable ids, either
    direction, repeats allowed); ``component`` is the smallest vertex reachable.

    Alternates two steps until nothing changes: every vertex hands its larger neighbours to the
    smallest one (large star), then its smaller neighbours (small star). Long chains shrink in a
    logarithmic number of rounds, and each round is written down.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _nearest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _nearest(large)
        edges = stored(small.where("v != m").select("v", "m").union(small.select("u", "m")).toDF("u", "v")
                       .where("u != v").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    return (edges.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
            .union(edges.select("v", "v")).distinct())
