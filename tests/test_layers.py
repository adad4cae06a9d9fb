"""Layered raw tables and grouped marts: a change costs what it holds, and readers see one whole table."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from macroseries.plans import history, status
from macroseries.schemas import INDICATOR_KEY, RAW_INDICATOR_COLUMNS, RAW_INDICATORS
from macroseries.sources import layers
from macroseries.sources.layers import LayeredTable
from macroseries.sources.store import TableStore
from macroseries.sources.tables import new_run_folder, stored_bytes
from tests.support import assert_same_rows, rows_of_spark

WHEN = dt.datetime(2024, 1, 1)


def _rows(spark, values, first_id=1):
    """Made-up GDP rows of (country, year) and value; without ids if ``first_id`` is None."""
    data = [(None if first_id is None else first_id + k, "WORLD_BANK", "NY.GDP.MKTP.CD", "GDP", dt.date(year, 1, 1), "ANNUAL",
             None if value is None else Decimal(value), "USD", cc, None, WHEN) for k, ((cc, year), value) in enumerate(values.items())]
    return spark.createDataFrame(data, RAW_INDICATOR_COLUMNS)


def _values(df):
    return {(r.country_code, r.period_date.year): r.value and int(r.value) for r in df.collect()}


def _table(spark, rows):
    return LayeredTable(spark, new_run_folder(spark, "test_layers"), INDICATOR_KEY, lambda: rows)


@pytest.mark.parametrize("full_first", [False, True])
def test_changes_lie_over_the_table_and_fold_without_changing_it(spark, monkeypatch, full_first):
    monkeypatch.setattr(layers, "FOLD_AFTER", 3)
    want = {("AA", y): y for y in range(2000, 2010)}
    table = _table(spark, _rows(spark, want))
    if full_first:
        table.write(table.read())
    for step in range(7):
        change = {("AA", 2000 + step): None if step == 3 else step, ("BB", 2000 + step): step}
        known = {r.period_date.year: r.id for r in table.read().where("country_code = 'AA'").collect()}
        rows = _rows(spark, change, None).withColumn("id", F.when(F.col("country_code") == "AA", F.lit(known[2000 + step])))
        assert _values(table.append(rows)) == (want := want | change)
    assert len(table.live()[1]) == 3  # two folded layers of three changes each, and the last change
    gone = table.read().where("country_code = 'BB'").withColumn(layers.GONE, F.lit(True))
    want = {k: v for k, v in want.items() if k[0] != "BB"}
    assert _values(table.append(gone)) == want
    assert _values(table.read(only=_rows(spark, {("AA", 2001): 0, ("CC", 1): 0}))) == {("AA", 2001): 1}
    assert _values(table.read(before=table.live()[1][-1].number)).keys() > want.keys()
    assert _values(table.compact()) == want and table.live()[1] == []
    table.remove_outdated()
    assert _values(table.read()) == want and table.outdated() == []
    again = LayeredTable(spark, table.root, INDICATOR_KEY, table.seed)
    again.append(_rows(spark, {("DD", 1999): 5}, None))
    again.compact()
    again.remove_outdated()
    assert len(again.outdated()) == 1  # the full layer of the earlier writer stays for the store's owner to remove


def test_an_unfinished_layer_does_not_count(spark):
    table = _table(spark, _rows(spark, {("AA", 2000): 1}))
    table.append(_rows(spark, {("AA", 2001): 2}, None))
    layer = table.live()[1][-1]
    os.remove(f"{table.root}/{layer.folder}/_SUCCESS")
    assert _values(table.read()) == {("AA", 2000): 1}
    assert _values(table.append(_rows(spark, {("AA", 2002): 3}, None))) == {("AA", 2000): 1, ("AA", 2002): 3}


def test_new_rows_are_numbered_on_without_clashes(spark):
    """Ids come from counting, so no two keys can meet in one, whatever their hashes are."""
    table = _table(spark, _rows(spark, {("AA", 2000): 1}, first_id=41))
    many = {(f"{k:03d}", y): 1 for k in range(30) for y in range(1990, 2020)}
    table.append(_rows(spark, many, None).repartition(7))
    got = table.append(_rows(spark, {("ZZ", 2000): 1}, None))
    by_key = [r.id for r in got.orderBy("source", "series_code", "period_date", "country_code").where("country_code < 'A'").collect()]
    assert by_key == list(range(42, 42 + len(many)))
    assert got.where("country_code = 'ZZ'").first().id == 42 + len(many)


def test_folding_a_table_does_not_give_an_id_twice(spark):
    table = _table(spark, _rows(spark, {("AA", 2000): 1}))
    last = table.append(_rows(spark, {("AA", 2001): 2}, None)).where("id = 2")
    table.append(last.withColumn(layers.GONE, F.lit(True)))
    table.compact()
    assert {r.id for r in table.append(_rows(spark, {("AA", 2002): 3}, None)).collect()} == {1, 3}


def test_a_small_batch_writes_little_and_shuffles_no_large_table(spark):
    store = TableStore(spark, new_run_folder(spark, "test_layers"))
    store.write_raw(_rows(spark, {(f"{k:03d}", y): k * y for k in range(300) for y in range(1950, 2020)}), RAW_INDICATORS)
    where = f"{store.root}/{RAW_INDICATORS}"
    before = stored_bytes(spark, where)
    files = {f: os.path.getmtime(f"{d}/{f}") for d, _, names in os.walk(where) for f in names}
    store.upsert(RAW_INDICATORS, _rows(spark, {("001", 1950): 7, ("999", 1950): 8}).drop("id"))
    assert stored_bytes(spark, where) - before < before / 20
    now = {f: os.path.getmtime(f"{d}/{f}") for d, _, names in os.walk(where) for f in names}
    assert files.items() <= now.items()
    assert store.raw(RAW_INDICATORS).count() == 300 * 70 + 1


def test_only_marts_of_changed_groups_are_written(spark):
    store = TableStore(spark, new_run_folder(spark, "test_layers"))
    mart = spark.createDataFrame([(f"{k:02d}", k) for k in range(60)], "country_code string, v int")
    assert_same_rows(rows_of_spark(store.write_mart(mart, "m")), rows_of_spark(mart))
    group = mart.select(store.group_of(F.col("country_code"))).first()[0]
    files = set(store.mart("m").inputFiles())
    changed = mart.where(store.group_of(F.col("country_code")) == group).withColumn("v", F.col("v") + 100)
    got = store.write_mart(changed, "m", [group])
    assert len(files - set(got.inputFiles())) == 1 and len(got.inputFiles()) == len(files)
    rest = mart.where(store.group_of(F.col("country_code")) != group)
    assert_same_rows(rows_of_spark(got), rows_of_spark(rest.union(changed)))
    emptied = store.write_mart(mart.limit(0), "m", [group])
    assert_same_rows(rows_of_spark(emptied), rows_of_spark(rest))
    store.upkeep()
    assert_same_rows(rows_of_spark(store.mart("m")), rows_of_spark(rest))


def test_withdrawn_batches_leave_what_would_be_there_without_them(spark, small_tables, tmp_path):
    name = "indicator_deliveries.parquet"
    deliveries = spark.read.parquet(f"{small_tables}/{name}")
    batches = [r[0] for r in deliveries.where("year(delivered_at) = 2024").select("batch_id").distinct().collect()]
    deliveries.where(~F.col("batch_id").isin(batches)).write.parquet(f"{tmp_path}/{name}")
    os.symlink(f"{small_tables}/raw_indicators.parquet", f"{tmp_path}/raw_indicators.parquet")
    store, without, with_all = (TableStore(spark, new_run_folder(spark, "test_layers"), small_tables) for _ in range(3))
    changed = history.withdraw_batches(spark, small_tables, store=store)
    history.upsert_indicator_deliveries(spark, str(tmp_path), store=without)
    history.upsert_indicator_deliveries(spark, small_tables, store=with_all)
    columns = [c for c in store.raw(RAW_INDICATORS).columns if c not in ("id", "loaded_at")]
    assert_same_rows(rows_of_spark(store.raw(RAW_INDICATORS), columns), rows_of_spark(without.raw(RAW_INDICATORS), columns))
    ids = store.raw(RAW_INDICATORS).select("id")
    assert ids.distinct().count() == ids.count()
    old, new = ({tuple(r[c] for c in INDICATOR_KEY): r.value for r in s.raw(RAW_INDICATORS).collect()} for s in (with_all, without))
    want = {(*k, v, new.get(k), k not in new) for k, v in old.items() if k not in new or new[k] != v}
    assert {tuple(r[c] for c in (*INDICATOR_KEY, "old_value", "new_value", "removed")) for r in changed.collect()} == want


def test_a_query_for_one_entity_skips_the_other_groups_of_a_mart(spark):
    """Entities of a group lie together, and Parquet's dictionaries tell which row groups have none of the wanted one."""
    store = TableStore(spark, new_run_folder(spark, "test_layers"))
    mart = spark.range(6000).selectExpr("lpad(id % 60, 2, '0') AS country_code", "id AS v")
    stored = store.write_mart(mart, "m")
    group = stored.where("country_code = '07'").select(store.group_of(F.col("country_code"))).first()[0]
    in_group = mart.where(store.group_of(F.col("country_code")) == group).count()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        one = stored.where("country_code = '07'")
        plan = one._jdf.queryExecution().executedPlan()
        assert len(one._jdf.collectToPython()) and plan.collectLeaves().head().metrics().apply("numOutputRows").value() == in_group < 6000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
