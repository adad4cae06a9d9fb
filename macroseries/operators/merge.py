"""Keyed merge (upsert) of a batch of records into stored rows.

The stored rows are full-outer-joined to the batch on the key, and each column is chosen by
whether the key was stored, delivered or both. A matched row takes the delivered values of the
update columns (even nulls) and keeps everything else, including its id. New rows have no id yet;
they get one when they are stored.

The batch is first reduced to one row per key with a plain aggregation
(``max_by`` over the delivery order); partial aggregation runs before the shuffle,
so a heavily revised key or entity does not gather its revisions in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(batch: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple (later wins)."""
    payload = [c for c in batch.columns if c not in key]
    rank = F.struct(*[F.col(c) for c in order])
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), rank)
    return batch.groupBy(*key).agg(best.alias("_w")).select(*key, *[F.col(f"_w.{c}").alias(c) for c in payload])


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str], updates: Sequence[str],
           columns: Sequence[str]) -> DataFrame:
    """Merge ``batch`` (one row per key, stored columns except ``id``) into ``target``.

    Returns the merged rows with ``columns`` in order, plus a boolean ``_touched``
    marking rows the batch inserted or overwrote.
    """
    t = target.select(*key, *[F.col(c).alias(f"t_{c}") for c in columns if c not in key]).withColumn("_t", F.lit(True))
    b_cols = [c for c in batch.columns if c not in key]
    b = batch.select(*key, *[F.col(c).alias(f"b_{c}") for c in b_cols]).withColumn("_b", F.lit(True))
    both = t.join(b, list(key), "full")
    stored = F.coalesce(F.col("_t"), F.lit(False))
    delivered = F.coalesce(F.col("_b"), F.lit(False))
    out = []
    for c in columns:
        if c in key:
            out.append(F.col(c))
        elif c == "id":
            out.append(F.col("t_id").alias("id"))
        elif c in updates:
            out.append(F.when(delivered, F.col(f"b_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            b_val = F.col(f"b_{c}") if c in b_cols else F.lit(None)
            out.append(F.when(stored, F.col(f"t_{c}")).otherwise(b_val).alias(c))
    return both.select(*out, delivered.alias("_touched"))
