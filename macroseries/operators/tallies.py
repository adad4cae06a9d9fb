"""How many rows each series of a raw table has and up to which period, carried along from change to change.

A table's status then comes from a few columns per series, however many rows the table has.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tally(rows: DataFrame, series: Sequence[str]) -> DataFrame:
    """Row count and latest period per ``series``; a null is a value like any other."""
    return rows.groupBy(*series).agg(F.count("*").alias("row_count"), F.max("period_date").alias("latest_period"))


def only_series(rows: DataFrame, wanted: DataFrame, series: Sequence[str]) -> DataFrame:
    """The rows whose ``series`` is in ``wanted``."""
    names = wanted.select(*[F.col(c).alias(f"_w_{c}") for c in series])
    same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(names[f"_w_{c}"]) for c in series])
    return rows.join(names, same, "left_semi")


def carried_on(known: DataFrame, old: DataFrame, new: DataFrame, series: Sequence[str]) -> DataFrame:
    """The tallies of every series that a change touches, from the ``known`` ones, the ``old`` rows that it replaces
    and the ``new`` ones it brings.

    ``recount`` marks series that lost rows of their latest period and gained none as late: whether other rows of that
    period are left, only the table can tell. A series whose last row goes stays, with a count of 0.
    """
    none = F.lit(None).cast("date")
    steps = new.select(*series, F.lit(1).alias("n"), F.col("period_date").alias("came"), none.alias("went")).union(
        old.select(*series, F.lit(-1), none, F.col("period_date")))
    moves = steps.groupBy(*series).agg(F.sum("n").alias("n"), F.max("came").alias("came"), F.max("went").alias("went"))
    held = only_series(known, moves, series).select(*series, F.col("row_count").alias("n"), none.alias("came"),
                                                    none.alias("went"), F.col("latest_period").alias("held"))
    both = moves.withColumn("held", none).unionByName(held).groupBy(*series).agg(
        F.sum("n").alias("row_count"), *[F.max(c).alias(c) for c in ("came", "went", "held")])
    lost = (F.col("went") >= F.col("held")) & (F.col("came").isNull() | (F.col("came") < F.col("went")))
    return both.select(*series, "row_count", F.greatest("came", "held").alias("latest_period"),
                       (F.coalesce(lost, F.lit(False)) & (F.col("row_count") > 0)).alias("recount"))
