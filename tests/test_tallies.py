"""Row counts and latest periods that a store carries along equal those counted from all of its rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from macroseries.operators.tallies import tally
from macroseries.plans import deliveries, history, status
from macroseries.schemas import INDICATOR_KEY, RAW_INDICATOR_COLUMNS, RAW_INDICATORS, RAW_TABLES
from macroseries.sources import layers
from macroseries.sources.layers import GONE, LayeredTable
from macroseries.sources.store import TableStore
from macroseries.sources.tables import new_run_folder
from tests.support import assert_same_rows, duck, rows_of_spark, rows_of_sql

SERIES = RAW_TABLES[RAW_INDICATORS].series


def _rows(spark, rows, gone=False):
    """Made-up rows of (country, year, series name)."""
    data = [(None, "WORLD_BANK", "GDP", name, dt.date(year, 1, 1), "ANNUAL", Decimal(1), "USD", cc, None,
             dt.datetime(2024, 1, 1)) for cc, year, name in rows]
    return spark.createDataFrame(data, RAW_INDICATOR_COLUMNS).withColumn(GONE, F.lit(gone))


@pytest.fixture
def table(spark):
    made = LayeredTable(spark, new_run_folder(spark, "test_tallies"), INDICATOR_KEY,
                        lambda: spark.createDataFrame([], RAW_INDICATOR_COLUMNS), SERIES)
    assert made.tallies() is None  # not known before the first full layer
    start = _rows(spark, [(cc, year, None if cc == "CC" else "old") for cc in ("AA", "BB", "CC") for year in range(2000, 2010)])
    made.write(start.drop(GONE).withColumn("id", F.monotonically_increasing_id()))
    return made


def _as_counted(table):
    got = table.tallies()
    assert_same_rows(rows_of_spark(got), rows_of_spark(tally(table.read(), SERIES)))
    return {(r.country_code, r.series_name): (r.row_count, r.latest_period.year) for r in got.collect()}


def test_tallies_follow_every_kind_of_change(spark, table, monkeypatch):
    monkeypatch.setattr(layers, "FOLD_AFTER", 3)
    assert _as_counted(table)[("CC", None)] == (10, 2009)
    table.append(_rows(spark, [("AA", 2009, "old"), ("AA", 2010, "old"), ("DD", 1990, "new")]))  # revised, later, a new series
    assert _as_counted(table)[("AA", "old")] == (11, 2010)
    table.append(_rows(spark, [("BB", 2009, "new"), ("BB", 2000, "new")]))  # the latest row gets another name
    found = _as_counted(table)
    assert found[("BB", "old")] == (8, 2008) and found[("BB", "new")] == (2, 2009)
    table.append(_rows(spark, [("AA", 2010, "old"), ("DD", 1990, "new"), ("CC", 2003, None)], gone=True))  # rows taken out
    found = _as_counted(table)
    assert found[("AA", "old")] == (10, 2009) and ("DD", "new") not in found and found[("CC", None)] == (9, 2009)
    assert len(table.live()[1]) == 1  # the three changes are folded by now
    table.remove_outdated()
    _as_counted(table)
    table.compact()
    table.remove_outdated()
    _as_counted(table)
    assert table.outdated() == []


def test_tallies_that_were_not_written_are_not_guessed(spark, table):
    table.append(_rows(spark, [("AA", 2020, "old")]))
    os.remove(f"{table.root}/{table.live()[1][-1].tallies}/_SUCCESS")  # as if the writer had broken off
    assert table.tallies() is None
    table.append(_rows(spark, [("AA", 2021, "old")]))
    assert table.tallies() is None
    table.compact()
    assert _as_counted(table)[("AA", "old")] == (12, 2021)


def test_status_of_a_store_reads_no_raw_rows(spark, small_tables):
    store = TableStore(spark, new_run_folder(spark, "test_tallies"), small_tables)
    store.take_in_seed()
    history.withdraw_batches(spark, small_tables, store=store)
    deliveries.upsert_remittance_deliveries(spark, small_tables, store=store)
    for job in (status.table_counts, status.indicator_freshness, status.remittance_freshness):
        kept = job(spark, store)
        assert kept.inputFiles() and all("/t=" in f for f in kept.inputFiles())
        for name, raw in ((n, store.raw(n)) for n in RAW_TABLES):
            raw.createOrReplaceTempView(f"all_{name}")
        sql = {status.table_counts: status.TABLE_COUNTS_SQL, status.indicator_freshness: status.INDICATOR_FRESHNESS_SQL,
               status.remittance_freshness: status.REMITTANCE_FRESHNESS_SQL}[job]
        counted = spark.sql(sql.replace("FROM raw_", "FROM all_raw_"))
        assert_same_rows(rows_of_spark(kept), rows_of_spark(counted, kept.columns))


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_series_updates_match_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = history.series_updates(spark, folder)
    assert_same_rows(rows_of_spark(got), rows_of_sql(duck(folder), history.SERIES_UPDATES_SQL, got.columns))
