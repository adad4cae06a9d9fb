"""Jobs over the history that deliveries leave: what was known when, and what stands without a faulty batch."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.operators.merge import latest_per_key, upsert
from macroseries.operators.staging import staged_country
from macroseries.operators.validate import (
    DELIVERY_ORDER,
    conformed_indicators,
    conformed_remittances,
    with_indicator_checks,
    with_remittance_checks,
)
from macroseries.plans import marts, status
from macroseries.plans.deliveries import (
    INDICATOR_DELIVERIES,
    REMITTANCE_DELIVERIES,
    UPSERTED_RAW_INDICATORS_SQL,
    latest_arrival,
    latest_indicator_records,
    upsert_indicator_deliveries,
)
from macroseries.schemas import RAW_INDICATORS, RAW_REMITTANCES, RAW_TABLES, column_names
from macroseries.sources.layers import GONE
from macroseries.sources.store import TableStore
from macroseries.sources.tables import new_run_folder, read_table, stored, write_table


def withdraw(store: TableStore, checked: DataFrame, batches: DataFrame, applied: int, load_time) -> DataFrame:
    """Take ``batches`` (``batch_id``) back from the stored indicators, as if they had never been delivered.

    ``checked`` are all checked deliveries that the store's layers from number ``applied`` on hold. Every key that a
    withdrawn row has takes its latest other delivery, else the row from before all deliveries, else it disappears.
    Only those keys are written. Returns the keys whose value changes or that disappear, with both values.
    """
    raw, table = RAW_TABLES[RAW_INDICATORS], store.raw_tables[RAW_INDICATORS]
    key = list(raw.key)
    withdrawn = conformed_indicators(checked.join(batches, "batch_id", "left_semi")).select(*key).distinct()
    withdrawn = stored(withdrawn, "withdrawn")
    others = latest_indicator_records(checked.join(batches, "batch_id", "left_anti"), load_time).join(withdrawn, key, "left_semi")
    now = stored(table.read(only=withdrawn), "now")
    then = upsert(table.read(only=withdrawn, before=applied), others, key, raw.updates, column_names(raw.columns))
    # A row that the deliveries brought keeps the id it has.
    ids = now.groupBy(*key).agg(F.min("id").alias("now_id"))
    then = then.join(ids, key, "left").withColumn("id", F.coalesce("id", "now_id")).withColumn(GONE, F.lit(False))
    then = stored(then.select(*now.columns, GONE), "then")
    gone = now.join(then.select(*key), key, "left_anti").withColumn(GONE, F.lit(True))
    table.append(then.unionByName(gone), replaced=now)

    old = now.select(*key, F.col("value").alias("old_value"))
    new = then.select(*key, F.col("value").alias("new_value"), F.lit(True).alias("stays"))
    return (old.join(new, key, "left").withColumn("removed", F.col("stays").isNull()).drop("stays")
            .where(F.col("removed") | ~F.col("old_value").eqNullSafe(F.col("new_value"))))


def withdraw_batches(spark: SparkSession, tables_dir: str, batch_ids: Sequence[int] | None = None,
                     store: TableStore | None = None) -> DataFrame:
    """Apply all indicator deliveries, then take back the batches ``batch_ids``, by default all with a row delivered in
    2024. One row per key that changes its value or disappears."""
    folder = new_run_folder(spark, "withdraw_batches")
    store = store or TableStore(spark, folder, tables_dir)
    deliveries = read_table(spark, tables_dir, INDICATOR_DELIVERIES)
    load_time, applied = latest_arrival(deliveries, "delivered_at"), store.raw_tables[RAW_INDICATORS].next_number()
    upsert_indicator_deliveries(spark, tables_dir, load_time, store)
    if batch_ids is None:
        batches = deliveries.where(F.year("delivered_at") == 2024).select("batch_id").distinct()
    else:
        batches = spark.createDataFrame([(b,) for b in batch_ids], "batch_id bigint")
    checked = stored(with_indicator_checks(deliveries), "checked")
    return write_table(withdraw(store, checked, stored(batches, "batches"), applied, load_time), f"{folder}/changed")


def series_updates(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Apply all indicator deliveries and return the series that this moved on: rows and latest period before and after,
    from the store's tallies. A renamed series counts as two, the old name and the new one; null where there was or is none.
    """
    folder = new_run_folder(spark, "series_updates")
    store, series = store or TableStore(spark, folder, tables_dir), list(RAW_TABLES[RAW_INDICATORS].series)
    store.take_in_seed()
    parts = [status.raw_tallies(spark, store, RAW_INDICATORS).withColumn("moment", F.lit("before"))]
    upsert_indicator_deliveries(spark, tables_dir, store=store)
    parts.append(status.raw_tallies(spark, store, RAW_INDICATORS).withColumn("moment", F.lit("after")))

    def at(column: str, moment: str):
        return F.max(F.when(F.col("moment") == moment, F.col(column)))

    both = parts[0].union(parts[1]).groupBy(*series).agg(
        at("row_count", "before").alias("rows_before"), at("row_count", "after").alias("rows_after"),
        at("latest_period", "before").alias("latest_before"), at("latest_period", "after").alias("latest_after"))
    moved = ~F.col("rows_before").eqNullSafe(F.col("rows_after")) | ~F.col("latest_before").eqNullSafe(F.col("latest_after"))
    return write_table(both.where(moved), f"{folder}/updates")


def vintage_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The annual dashboard as the deliveries up to the end of each calendar year give it, with its ``vintage``.

    Marts never mix entities. So each entity in each vintage counts as an entity of its own, and all dashboards are
    built at once.
    """
    folder = new_run_folder(spark, "vintage_dashboard")
    feeds = []
    for name, checks, conform, raw_name in (
            (INDICATOR_DELIVERIES, with_indicator_checks, conformed_indicators, RAW_INDICATORS),
            (REMITTANCE_DELIVERIES, with_remittance_checks, conformed_remittances, RAW_REMITTANCES)):
        feeds.append((write_table(checks(read_table(spark, tables_dir, name)), f"{folder}/{name}"), conform, RAW_TABLES[raw_name]))
    delivered = reduce(DataFrame.union, (checked.select(F.year("delivered_at").alias("y")) for checked, _, _ in feeds))
    years = F.array(*(F.lit(r.y) for r in delivered.distinct().collect())).cast("array<int>")  # calendar years, so few

    raws = []
    for checked, conform, raw in feeds:
        known = conform(checked).drop("delivery_id").withColumn(
            "vintage", F.explode(F.filter(years, lambda y: y >= F.year("delivered_at"))))
        latest = latest_per_key(known, [*raw.key, "vintage"], DELIVERY_ORDER)
        entity = F.concat(F.col("vintage").cast("string"), F.lit("|"), staged_country(F.col("country_code")))
        latest = latest.withColumns({"id": F.lit(None).cast("bigint"), "loaded_at": F.col("delivered_at"), "country_code": entity})
        raws.append(latest.select(*column_names(raw.columns)))
    dashboard = marts.build_marts(*raws, f"{folder}/marts").economic_dashboard
    return dashboard.select(F.substring_index("country_code", "|", 1).cast("int").alias("vintage"),
                            F.regexp_replace("country_code", r"^\d+\|", "").alias("country_code"), *dashboard.columns[1:])


# ---- reference SQL ----

SERIES_UPDATES_SQL = f"""WITH upserted AS ({UPSERTED_RAW_INDICATORS_SQL}),
b AS (SELECT country_code, series_code, series_name, count(*) AS n, max(period_date) AS latest FROM raw_indicators GROUP BY ALL),
a AS (SELECT country_code, series_code, series_name, count(*) AS n, max(period_date) AS latest FROM upserted GROUP BY ALL)
SELECT coalesce(a.country_code, b.country_code) AS country_code, coalesce(a.series_code, b.series_code) AS series_code,
       coalesce(a.series_name, b.series_name) AS series_name,
       b.n AS rows_before, a.n AS rows_after, b.latest AS latest_before, a.latest AS latest_after
FROM a FULL JOIN b ON a.country_code IS NOT DISTINCT FROM b.country_code AND a.series_code IS NOT DISTINCT FROM b.series_code
                  AND a.series_name IS NOT DISTINCT FROM b.series_name
WHERE a.n IS DISTINCT FROM b.n OR a.latest IS DISTINCT FROM b.latest"""
