"""The four marts against their reference SQL, plus worked examples of the formulas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from macroseries.operators.timeseries import side_by_side
from macroseries.plans import marts
from macroseries.schemas import RAW_INDICATOR_COLUMNS, RAW_REMITTANCE_COLUMNS
from tests.support import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (marts.gdp_trend_table, marts.GDP_TREND_SQL),
    (marts.cpi_trend_table, marts.CPI_TREND_SQL),
    (marts.remittance_trend_table, marts.REMITTANCE_TREND_SQL),
    (marts.economic_dashboard_table, marts.ECONOMIC_DASHBOARD_SQL),
    (marts.economic_dashboard_anchor_join_table, marts.ECONOMIC_DASHBOARD_ANCHOR_JOIN_SQL),
    (marts.refresh_marts_report, marts.REFRESH_MARTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_mart_matches_reference_sql(spark, small_tables, job, sql):
    df = job(spark, small_tables)
    expected = rows_of_sql(duck(small_tables), sql, df.columns)
    assert_same_rows(rows_of_spark(df), expected)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_mart_on_odd_tables(spark, odd_tables, job, sql):
    df = job(spark, odd_tables)
    expected = rows_of_sql(duck(odd_tables), sql, df.columns)
    assert_same_rows(rows_of_spark(df), expected)


def _indicators(spark, rows):
    loaded = dt.datetime(2024, 1, 1)
    data = [
        (i, src, code, code, d, freq, None if v is None else Decimal(v), "u", cc, None, loaded)
        for i, (src, code, d, freq, v, cc) in enumerate(rows)
    ]
    return spark.createDataFrame(data, RAW_INDICATOR_COLUMNS)


def _remittances(spark, rows):
    loaded = dt.datetime(2024, 1, 1)
    data = [
        (i, src, d, "ANNUAL", None if usd is None else Decimal(usd), None if pct is None else Decimal(pct),
         "ALL", None, None, loaded, cc)
        for i, (src, d, usd, pct, cc) in enumerate(rows)
    ]
    return spark.createDataFrame(data, RAW_REMITTANCE_COLUMNS)


GDP = {2019: "376823000000", 2020: "361489000000", 2021: "394086000000", 2022: "404282000000", 2023: "437146000000"}
REMIT = {2021: ("34882000000", "8.85"), 2022: ("36142000000", "8.94"), 2023: ("37200000000", "8.51")}


def test_worked_gdp_and_remittance_values(spark):
    ind = _indicators(spark, [("WORLD_BANK", "NY.GDP.MKTP.CD", dt.date(y, 1, 1), "ANNUAL", v, "PH") for y, v in GDP.items()])
    rem = _remittances(spark, [("WORLD_BANK", dt.date(y, 1, 1), u, p, "PH") for y, (u, p) in REMIT.items()])
    gdp = {r.period_year: r for r in marts.gdp_trend(ind).collect()}
    assert gdp[2019].gdp_yoy_pct_computed is None
    assert gdp[2020].gdp_yoy_change_usd == Decimal("-15334000000")
    assert [gdp[y].gdp_yoy_pct_computed for y in (2020, 2021, 2022, 2023)] == [-4.07, 9.02, 2.59, 8.13]
    assert gdp[2023].gdp_usd_bn == Decimal("437.146")
    rt = {r.period_year: r for r in marts.remittance_trend(rem).collect()}
    assert [rt[y].remittance_3yr_avg_bn for y in (2021, 2022, 2023)] == [Decimal("34.882"), Decimal("35.512"), Decimal("36.075")]
    assert [rt[y].remittance_yoy_pct for y in (2021, 2022, 2023)] == [None, 3.61, 2.93]
    dash = {r.period_year: r for r in marts.economic_dashboard(marts.gdp_trend(ind), marts.cpi_trend(ind), marts.remittance_trend(rem)).collect()}
    assert [dash[y].remit_to_gdp_pct_computed for y in (2021, 2022, 2023)] == [8.85, 8.94, 8.51]
    assert dash[2019].remit_to_gdp_pct_computed is None


def test_cpi_lag_counts_rows_and_skips_missing_index(spark):
    rows = [
        ("PSA", "CPI_ALL_ITEMS", dt.date(2023, 1, 1), "MONTHLY", "100", "PH"),
        ("PSA", "CPI_ALL_ITEMS", dt.date(2023, 2, 1), "MONTHLY", "102", "PH"),
        ("PSA", "CPI_ALL_ITEMS", dt.date(2023, 4, 1), "MONTHLY", "0", "PH"),
        ("PSA", "CPI_ALL_ITEMS", dt.date(2023, 5, 1), "MONTHLY", "104", "PH"),
        ("PSA", "CPI_ALL_ITEMS", dt.date(2023, 7, 1), "MONTHLY", "105.3", "PH"),
        ("PSA", "CPI_YOY_CHANGE", dt.date(2023, 1, 1), "MONTHLY", "4", "PH"),
        ("PSA", "CPI_YOY_CHANGE", dt.date(2023, 2, 1), "MONTHLY", "5", "PH"),
        ("PSA", "CPI_YOY_CHANGE", dt.date(2023, 3, 1), "MONTHLY", "9", "PH"),
    ]
    cpi = marts.cpi_trend(_indicators(spark, rows))
    got = {r.period_date.month: (r.prev_cpi_index, r.cpi_mom_change, r.cpi_mom_pct) for r in cpi.collect()}
    assert got[2] == (Decimal("100"), Decimal("2"), 2.0)
    assert got[3] == (Decimal("102"), None, None)
    assert got[4] == (None, None, None)
    assert got[5] == (Decimal("0"), Decimal("104"), None)
    assert got[7] == (Decimal("104"), Decimal("1.3"), 1.25)
    prices = marts.annual_prices(cpi).collect()[0]
    assert (prices.avg_cpi_index, prices.avg_inflation_pct) == (82.26, 4.5)


def test_growth_rounds_ties_away_from_zero(spark):
    rows = [
        ("WORLD_BANK", "NY.GDP.MKTP.CD", dt.date(2020, 1, 1), "ANNUAL", "200", "PH"),
        ("WORLD_BANK", "NY.GDP.MKTP.CD", dt.date(2021, 1, 1), "ANNUAL", "200.01", "PH"),
        ("WORLD_BANK", "NY.GDP.MKTP.CD", dt.date(2020, 1, 1), "ANNUAL", "200", "QQ"),
        ("WORLD_BANK", "NY.GDP.MKTP.CD", dt.date(2021, 1, 1), "ANNUAL", "199.99", "QQ"),
    ]
    got = {(r.country_code, r.period_year): r.gdp_yoy_pct_computed for r in marts.gdp_trend(_indicators(spark, rows)).collect()}
    assert got[("PH", 2021)] == 0.01
    assert got[("QQ", 2021)] == -0.01


def test_dashboard_year_without_gdp_is_one_row_unless_anchored(spark):
    ind = _indicators(spark, [
        ("WORLD_BANK", "NY.GDP.MKTP.CD", dt.date(2023, 1, 1), "ANNUAL", "1000000000", "PH"),
        ("PSA", "CPI_ALL_ITEMS", dt.date(2024, 1, 1), "MONTHLY", "100", "PH"),
    ])
    rem = _remittances(spark, [("WORLD_BANK", dt.date(2024, 1, 1), "5000000", None, "PH")])
    parts = (marts.gdp_trend(ind), marts.cpi_trend(ind), marts.remittance_trend(rem))
    plain = [r for r in marts.economic_dashboard(*parts).collect() if r.period_year == 2024]
    anchored = [r for r in marts.economic_dashboard_anchor_join(*parts).collect() if r.period_year == 2024]
    assert len(plain) == 1
    assert len(anchored) == 2


def test_entities_do_not_affect_each_other(spark):
    base = [("WORLD_BANK", "NY.GDP.MKTP.CD", dt.date(y, 1, 1), "ANNUAL", v, "PH") for y, v in GDP.items()]
    other = [("WORLD_BANK", "NY.GDP.MKTP.CD", dt.date(y, 1, 1), "ANNUAL", "5", " ") for y in (2018, 2020, 2022)]
    alone = rows_of_spark(marts.gdp_trend(_indicators(spark, base)))
    mixed = rows_of_spark(marts.gdp_trend(_indicators(spark, base + other)).where("country_code = 'PH'"))
    assert len(alone) == 5
    assert mixed != alone  # a blank country defaults to PH and joins its history
    separate = [("WORLD_BANK", "NY.GDP.MKTP.CD", dt.date(y, 1, 1), "ANNUAL", "5", "ZZ") for y in (2018, 2020, 2022)]
    assert rows_of_spark(marts.gdp_trend(_indicators(spark, base + separate)).where("country_code = 'PH'")) == alone


def test_repeated_and_undated_rows_match_as_in_a_join(spark):
    """Series are matched within an entity's period: repeated rows in every combination, rows without a date with none."""
    day = dt.date(2020, 1, 1)
    rows = [("level", day, 1), ("level", day, 2), ("growth", day, 3), ("growth", day, 4), ("level", None, 5), ("growth", None, 6),
            ("growth", dt.date(2021, 1, 1), 7), ("other", day, 8)]
    staged = spark.createDataFrame([("AA", "S", code, date, value) for code, date, value in rows],
                                   "country_code string, source string, series_code string, period_date date, value int")
    got = side_by_side(staged, "S", {"a": "level", "b": "growth"}, "period_date").select("period_date", "a.value", "b.value").collect()
    assert {tuple(r) for r in got} == {(day, 1, 3), (day, 1, 4), (day, 2, 3), (day, 2, 4), (None, 5, None), (None, None, 6),
                                       (dt.date(2021, 1, 1), None, 7)} and len(got) == 7
