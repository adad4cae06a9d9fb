"""Numbering the rows of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroseries.sources.tables import stored


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``position``, the row's place in its ``group`` by ``order`` (gapless from 0, nulls first), and
    ``group_size``. ``group`` has no nulls. Rows equal in ``order`` come in any order. ``rows`` is read more than once,
    so it should be a written table.

    No group is ever sorted whole: rows are dealt into sorted ranges, which may hold a part of a group or many
    groups, and a range's rows go on counting where the ranges before it end.
    """
    keys = [group, *order, "_tie"]
    ranges = stored(rows.withColumn("_tie", F.monotonically_increasing_id())
                    .repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie")
                    .withColumn("_at", F.monotonically_increasing_id()), "ranges")
    # The id's upper bits count partitions and the lower 33 the rows in them.
    ranges = ranges.withColumn("_range", F.shiftright("_at", 33))
    parts = ranges.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    parts = (parts.withColumn("_before", F.sum("_rows").over(before) - F.col("_rows"))
             .withColumn("group_size", F.sum("_rows").over(whole)))
    return (ranges.join(parts, [group, "_range"])
            .withColumn("position", F.col("_before") + F.col("_at") - F.col("_first"))
            .select(*rows.columns, "position", "group_size"))
