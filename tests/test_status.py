"""Staging, series, status and quality jobs against their reference SQL, plus checks of the checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from macroseries.operators import quality
from macroseries.plans import marts, series, status
from macroseries.schemas import RAW_INDICATOR_COLUMNS
from macroseries.sources.store import TableStore
from macroseries.sources.tables import new_run_folder, read_table
from tests.support import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (series.stg_economic_indicators_view, series.STG_ECONOMIC_INDICATORS_SQL),
    (series.stg_ofw_remittances_view, series.STG_OFW_REMITTANCES_SQL),
    (series.classified_codes, series.CLASSIFIED_CODES_SQL),
    (series.selected_series, series.SELECTED_SERIES_SQL),
    (series.annual_totals, series.ANNUAL_TOTALS_SQL),
    (series.annual_averages, series.ANNUAL_AVERAGES_SQL),
    (series.series_growth, series.SERIES_GROWTH_SQL),
    (series.rolling_means, series.ROLLING_MEANS_SQL),
    (series.latest_values, series.LATEST_VALUES_SQL),
    (series.series_gaps, series.SERIES_GAPS_SQL),
    (status.table_counts, status.TABLE_COUNTS_SQL),
    (status.indicator_freshness, status.INDICATOR_FRESHNESS_SQL),
    (status.remittance_freshness, status.REMITTANCE_FRESHNESS_SQL),
    (status.raw_key_duplicates, status.RAW_KEY_DUPLICATES_SQL),
    (status.check_not_null, status.CHECK_NOT_NULL_SQL),
    (status.check_accepted_values, status.CHECK_ACCEPTED_VALUES_SQL),
    (status.quality_report, status.QUALITY_REPORT_SQL),
    (status.adhoc_sql, status.STATUS_QUERY),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, small_tables, job, sql):
    df = job(spark, small_tables)
    expected = rows_of_sql(duck(small_tables), sql, df.columns)
    assert_same_rows(rows_of_spark(df), expected)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_on_odd_tables(spark, odd_tables, job, sql):
    df = job(spark, odd_tables)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(odd_tables), sql, df.columns))


def test_quality_report_counts_planted_faults(spark):
    loaded = dt.datetime(2024, 1, 1)
    rows = [
        (1, "WORLD_BANK", "NY.GDP.MKTP.CD", "GDP", dt.date(2020, 1, 1), "ANNUAL", Decimal(1), "", "PH", None, loaded),
        (2, "WORLD_BANK", "ny.gdp.mktp.cd ", "GDP", dt.date(2020, 1, 1), "ANNUAL", Decimal(2), "", "PH", None, loaded),
        (3, None, "X", "X", dt.date(2020, 1, 1), "ANNUAL", Decimal(2), "", "PH", None, loaded),
    ]
    ind = spark.createDataFrame(rows, RAW_INDICATOR_COLUMNS)
    rem = spark.createDataFrame([], "id bigint, source string, period_date date, frequency string, remittance_usd decimal(20,2), "
                                "remittance_pct_gdp decimal(10,4), country_destination string, ofw_count int, notes string, "
                                "loaded_at timestamp, country_code string")
    from macroseries.plans import marts
    report = {(r.table_name, r.column_name, r.check_name): r.failures
              for r in status.quality_checks(ind, rem, marts.build_marts(ind, rem)).collect()}
    assert len(report) == 26
    assert report[("raw_indicators", "source", "not_null")] == 1
    assert report[("gdp_trend", "period_year", "unique")] == 1


def test_key_duplicates_render_nulls_as_empty(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", "x")], "k1 string, k2 string")
    got = [tuple(r) for r in quality.key_duplicates(df, "t", ("k1", "k2")).collect()]
    assert got == [("t", "a|", 2)]


def test_read_only_queries_only(spark):
    with pytest.raises(ValueError):
        status.run_read_only(spark, "DROP TABLE x")
    with pytest.raises(ValueError):
        status.run_read_only(spark, "SELECT 1; DROP TABLE x")
    assert status.run_read_only(spark, "SELECT 1 AS one").collect()[0].one == 1


def test_ensure_and_reset_leave_rows_then_drop(spark, small_tables):
    kept = {r.table_name: (r.created, r.rows) for r in status.ensured_tables(spark, small_tables).collect()}
    assert kept["raw_indicators"][0] is False and kept["raw_indicators"][1] > 0
    swapped = {r.table_name: (r.rows_before, r.rows_after) for r in status.reset_and_recreate(spark, small_tables).collect()}
    assert swapped["raw_remittances"][0] > 0 and swapped["raw_remittances"][1] == 0
    with pytest.raises(ValueError):
        status.reset_raw(spark)


def test_series_gaps_counts_missing_periods(spark):
    from macroseries.operators.timeseries import series_gaps
    rows = [("PH", "PSA", "CPI_ALL_ITEMS", "MONTHLY", dt.date(2023, m, 1), 2023, Decimal(1)) for m in (1, 2, 5, 6)]
    rows += [("PH", "WORLD_BANK", "NY.GDP.MKTP.CD", "ANNUAL", dt.date(y, 1, 1), y, Decimal(1)) for y in (2019, 2020)]
    staged = spark.createDataFrame(rows, "country_code string, source string, series_code string, frequency string, "
                                         "period_date date, period_year int, value decimal(20,6)")
    got = {r.series_code: (r.observed_periods, r.missing_periods, r.first_missing) for r in series_gaps(staged).collect()}
    assert got["CPI_ALL_ITEMS"] == (4, 2, dt.date(2023, 3, 1))
    assert got["NY.GDP.MKTP.CD"] == (2, 0, None)


def test_indicator_type_rules(spark):
    from pyspark.sql import functions as F

    from macroseries.operators.staging import indicator_type
    codes = ["SL.UEM.TOTL.ZS", "GDP_CPI", "BX.TRF.PWKR.DT.GD.ZS", "fp.cpi.totl.zg", "LFS_UNEMP_RATE", " ny.gdp.mktp.cd"]
    got = {r.c: r.t for r in spark.createDataFrame([(c,) for c in codes], "c string")
           .select("c", indicator_type(F.col("c")).alias("t")).collect()}
    assert got == {"SL.UEM.TOTL.ZS": "employment", "GDP_CPI": "gdp", "BX.TRF.PWKR.DT.GD.ZS": "other",
                   "fp.cpi.totl.zg": "cpi", "LFS_UNEMP_RATE": "employment", " ny.gdp.mktp.cd": "gdp"}


def test_percent_only_year_stays_and_fails_not_null(spark):
    from macroseries.plans import marts
    loaded = dt.datetime(2024, 1, 1)
    rem = spark.createDataFrame(
        [(1, "WORLD_BANK", dt.date(2022, 1, 1), "ANNUAL", None, Decimal("8.5"), "ALL", None, None, loaded, "PH"),
         (2, "WORLD_BANK", dt.date(2023, 1, 1), "ANNUAL", Decimal("100"), None, " ", None, None, loaded, "PH")],
        "id bigint, source string, period_date date, frequency string, remittance_usd decimal(20,2), "
        "remittance_pct_gdp decimal(10,4), country_destination string, ofw_count int, notes string, "
        "loaded_at timestamp, country_code string")
    ind = spark.createDataFrame([], RAW_INDICATOR_COLUMNS)
    built = marts.build_marts(ind, rem)
    assert built.remittance_trend.count() == 2
    report = {(r.table_name, r.column_name, r.check_name): r.failures
              for r in status.quality_checks(ind, rem, built).collect()}
    assert report[("remittance_trend", "remittance_usd", "not_null")] == 1


def test_repeated_keys_are_found_though_hashes_clash(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("b", None), ("b", None), ("c", 1)], "k1 string, k2 int")
    for hash_of in (F.xxhash64, lambda *key: F.lit(1)):
        got = quality.key_duplicates(df, "t", ("k1", "k2"), hash_of)
        assert sorted(map(tuple, got.collect())) == [("t", "a|1", 2), ("t", "b|", 3)]


def test_nulls_counted_while_writing_equal_a_count_afterwards(spark, small_tables):
    ind, rem = (read_table(spark, small_tables, name) for name in ("raw_indicators", "raw_remittances"))
    store = TableStore(spark, new_run_folder(spark, "test_status"))
    for built in (marts.build_marts(ind, rem, new_run_folder(spark, "test_status")), marts.build_marts(ind, rem, store=store)):
        assert set(built.nulls) == set(marts.MART_NAMES) and any(n for counts in built.nulls.values() for n in counts.values())
        for name, df in built.items():
            assert built.nulls[name] == {c: df.where(f"{c} IS NULL").count() for c in marts.REQUIRED[name]}
