"""Applying delivery files to the raw tables as they arrive, with Structured Streaming.

A file stream of delivery files feeds ``foreachBatch``. Each micro-batch is validated
and reduced to its latest revision per key, and the rows it changes are written to the raw
table as a layer of their own. So a micro-batch costs what it holds, however large the
table is. Rejected rows are quarantined with their reasons. Progress lives in the stream checkpoint, so a stopped
stream resumes where it stopped.

Revisions can arrive out of order, so the table keeps each touched key's winning
revision (delivery time, batch, line) and a later micro-batch only replaces a row
with a newer revision. That makes applying a micro-batch idempotent: replaying it, or
starting anew with an empty checkpoint, changes nothing and loses nothing. There is no
watermark; a revision of any age applies.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.operators.merge import latest_per_key
from macroseries.operators.validate import (
    DELIVERY_ORDER,
    conformed_indicators,
    conformed_remittances,
    with_indicator_checks,
    with_remittance_checks,
)
from macroseries.schemas import (
    INDICATOR_KEY,
    INDICATOR_UPDATES,
    RAW_INDICATOR_COLUMNS,
    REMITTANCE_KEY,
    REMITTANCE_UPDATES,
    RAW_REMITTANCE_COLUMNS,
    column_names,
)
from macroseries.sources.layers import LayeredTable
from macroseries.sources.tables import stored

REVISION = "_revision"


@dataclass(frozen=True)
class DeliveryKind:
    """How one delivery table maps onto its raw table."""

    key: tuple
    updates: tuple
    columns: list
    checks: object
    conform: object


INDICATORS = DeliveryKind(INDICATOR_KEY, INDICATOR_UPDATES, column_names(RAW_INDICATOR_COLUMNS),
                          with_indicator_checks, conformed_indicators)
REMITTANCES = DeliveryKind(REMITTANCE_KEY, REMITTANCE_UPDATES, column_names(RAW_REMITTANCE_COLUMNS),
                           with_remittance_checks, conformed_remittances)


def _revision(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in DELIVERY_ORDER])


def with_revision(raw: DataFrame) -> DataFrame:
    """A raw table as the stream's starting state: no row has a delivered revision yet."""
    rev_type = "struct<delivered_at:timestamp,batch_id:bigint,line_no:int>"
    return raw.withColumn(REVISION, F.lit(None).cast(rev_type))


def apply_batch(state: DataFrame, winners: DataFrame, kind: DeliveryKind) -> DataFrame:
    """The rows that a micro-batch changes, in their new state (raw columns plus the key's revision).

    ``winners`` has the batch's latest revision per key, ``state`` the stored rows of those keys. A stored row is
    replaced only by a newer revision than its own, and stamped with its delivery time. New rows have no id yet.
    """
    b_cols = [c for c in winners.columns if c not in kind.key]
    b = winners.select(*kind.key, *[F.col(c).alias(f"b_{c}") for c in b_cols])
    t = state.select(*kind.key, *[F.col(c).alias(f"t_{c}") for c in state.columns if c not in kind.key]).withColumn(
        "_t", F.lit(True)
    )
    newer = b.join(t, list(kind.key), "left").where(
        F.col(f"t_{REVISION}").isNull() | (_revision("b_") > F.col(f"t_{REVISION}")))
    out = []
    for c in kind.columns:
        if c in kind.key:
            out.append(F.col(c))
        elif c == "id":
            out.append(F.col("t_id").alias("id"))
        elif c == "loaded_at":
            out.append(F.col("b_delivered_at").alias(c))
        elif c in kind.updates:
            out.append(F.col(f"b_{c}").alias(c))
        else:
            out.append(F.when(F.col("_t"), F.col(f"t_{c}")).otherwise(F.col(f"b_{c}")).alias(c))
    return newer.select(*out, _revision("b_").alias(REVISION))


def stream_deliveries(spark: SparkSession, landing: str, initial_raw: DataFrame, table_root: str,
                      checkpoint: str, kind: DeliveryKind, files_per_batch: int | None = None) -> DataFrame:
    """Run the delivery stream over every file in ``landing`` until it is consumed; return
    the final raw table.

    ``initial_raw`` is the table that the layers under ``table_root`` lie on. Re-running with the same checkpoint resumes after the last committed
    micro-batch. A micro-batch takes all files that are there, or ``files_per_batch``. Rejected rows
    go to ``<table_root>/rejected/<stream>/batch=<id>`` with their ``errors``; a replay overwrites its own.
    """
    schema = spark.read.parquet(landing).schema
    table = LayeredTable(spark, table_root, kind.key, lambda: with_revision(initial_raw.select(*kind.columns)))

    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = stored(kind.checks(batch), "checked")
        (checked.where(F.size("errors") > 0).select(*batch.columns, "errors").dropDuplicates(["delivery_id"])
         .write.mode("overwrite").parquet(f"{table_root}/rejected/{stream}/batch={batch_id}"))
        winners = stored(latest_per_key(kind.conform(checked).drop("delivery_id"), kind.key, DELIVERY_ORDER), "winners")
        table.append(apply_batch(table.read(only=winners), winners, kind))

    stream = f"{zlib.crc32(checkpoint.encode()):08x}"
    limits = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    query = (
        spark.readStream.schema(schema)
        .options(**limits)
        .parquet(landing)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    table.remove_outdated()
    return table.read().select(*kind.columns)
