"""Analyses against their reference SQL, and worked examples."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from macroseries.plans import analysis
from macroseries.schemas import RAW_REMITTANCE_COLUMNS
from tests.support import assert_same_rows, duck

CASES = [
    (analysis.monthly_remittance_trend_table, analysis.MONTHLY_REMITTANCE_TREND_SQL),
    (analysis.destination_shares, analysis.REMITTANCE_DESTINATIONS_SQL),
    (analysis.reconciled_figures, analysis.RECONCILE_SOURCES_SQL),
]


def _rounded(rows):
    """Floating sums differ in their last digits with the order of addition."""
    def plain(v):
        if isinstance(v, float):
            return round(v, 3) + 0.0
        return v.normalize() + 0 if isinstance(v, Decimal) else v
    return sorted((tuple(plain(v) for v in row) for row in rows), key=str)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_analysis_matches_reference_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    df = job(spark, folder)
    expected = duck(folder).execute(f"SELECT {', '.join(df.columns)} FROM ({sql})").fetchall()
    assert_same_rows(_rounded(df.collect()), _rounded(expected))


def _monthly(spark, amounts, country="AA"):
    """Made-up monthly totals, starting in January 2018."""
    rows = [(i, "BSP", dt.date(2018 + i // 12, i % 12 + 1, 1), "MONTHLY", Decimal(v), None, "ALL", None, None,
             dt.datetime(2024, 1, 1), country) for i, v in enumerate(amounts) if v is not None]
    return spark.createDataFrame(rows, RAW_REMITTANCE_COLUMNS)


def test_a_gap_leaves_only_figures_that_need_it_null(spark):
    amounts = [100 + i for i in range(36)]
    amounts[20] = None
    out = {r.period_date: r for r in analysis.monthly_remittance_trend(_monthly(spark, amounts)).collect()}
    assert len(out) == 35
    assert out[dt.date(2018, 7, 1)].trend_usd == 106.0
    assert out[dt.date(2019, 4, 1)].trend_usd is None
    assert out[dt.date(2019, 1, 1)].yoy_pct == 12.0
    assert out[dt.date(2020, 9, 1)].yoy_pct is None
    # Trends exist from July 2018 to February 2019 and from April to June 2020 only: not all twelve months.
    assert all(r.seasonal_usd is None and r.adjusted_usd is None for r in out.values())


def test_forecast_needs_three_years_and_beats_its_bound(spark, small_tables):
    assert analysis.forecast_remittances(_monthly(spark, range(100, 147))).count() == 0
    rows = analysis.forecast_remittances(_monthly(spark, range(100, 148))).collect()
    assert len(rows) == 48 and all(r.forecast_usd > 0 for r in rows)
    assert {r.origin for r in rows} == {dt.date(2021, 12, 1), dt.date(2020, 12, 1)}

    raw = spark.read.parquet(f"{small_tables}/raw_remittances.parquet")
    known = {(r.country_code, r.month): float(r.remittance_usd) for r in analysis.monthly_amounts(raw).collect()}
    last = {}
    for country, month in known:
        last[country] = max(month, last.get(country, 0))
    error = naive = 0.0
    for r in analysis.forecast_remittances(raw).collect():
        month = r.period_date.year * 12 + r.period_date.month - 1
        actual, before = known.get((r.country_code, month)), known.get((r.country_code, month - 12))
        if month <= last[r.country_code] and actual is not None and before is not None:
            error, naive = error + abs(actual - r.forecast_usd), naive + abs(actual - before)
    assert 0 < error <= 1.5 * naive


def test_forecast_does_not_look_past_its_origin(spark):
    amounts = [100 + i % 12 for i in range(60)]
    backtest = dt.date(2021, 12, 1)
    first = analysis.forecast_remittances(_monthly(spark, amounts)).where(f"origin = '{backtest}'")
    changed = analysis.forecast_remittances(_monthly(spark, amounts[:48] + [9999] * 12)).where(f"origin = '{backtest}'")
    assert sorted(first.collect()) == sorted(changed.collect()) and first.count() == 12


def test_correlations_over_years_with_both_measures(spark):
    names = analysis.CORRELATED_MEASURES
    ddl = "country_code string, " + ", ".join(f"{n} double" for n in names)
    rows = [("AA", 1.0, 2.0, 5.0, 1.0, None, None, None), ("AA", 2.0, 4.0, 5.0, 0.0, 3.0, None, None),
            ("AA", 3.0, 6.0, 5.0, None, None, None, None), ("BB", *[None] * 7)]
    out = {(r.country_code, r.measure_a, r.measure_b): (r.years, r.correlation)
           for r in analysis.measure_correlations(spark.createDataFrame(rows, ddl)).collect()}
    assert len(out) == 42
    assert out["AA", names[0], names[1]] == (3, pytest.approx(1.0))
    assert out["AA", names[0], names[2]] == (3, None)
    assert out["AA", names[0], names[3]] == (2, pytest.approx(-1.0))
    assert out["AA", names[0], names[4]] == (1, None)
    assert out["BB", names[0], names[1]] == (0, None)


def test_quarterly_cube_with_a_quarter_dimension(spark):
    """A made-up cube: a repeated quarter takes the last position, text and nulls are no values."""
    labels = {"a": "2023Q4", "b": " 2024q1 ", "c": "2024Q2", "d": "2024Q3", "e": "2023Q4", "f": "2024"}
    cube = {"dimension": {"id": ["Quarter", "Geo"], "size": [6, 2],
                          "Quarter": {"category": {"index": {k: i for i, k in enumerate(labels)}, "label": labels}},
                          "Geo": {"category": {"index": {"PH": 0, "X": 1}}}},
            "value": [9, 0, 5.5, 0, "7.1", 0, 4, 0, 6, 0, 1, 0]}
    when = dt.datetime(2024, 1, 1)
    rows = [(1, "AA", "LFS_UNEMP_RATE", "data", 200, json.dumps({"dataset": cube}), when),
            (2, "AA", "LFS_UNEMP_RATE", "data", 500, "{}", dt.datetime(2025, 1, 1)),
            (3, "AA", "OTHER", "data", 200, json.dumps(cube), when)]
    responses = spark.createDataFrame(rows, "response_id long, country_code string, series_code string, kind string, "
                                            "http_status int, body string, fetched_at timestamp")
    out = analysis.quarterly_unemployment_trend(responses).orderBy("period_date").collect()
    assert [(r.period_date, r.unemployment_pct, r.change_points) for r in out] == [
        (dt.date(2023, 10, 1), 6, None), (dt.date(2024, 1, 1), Decimal("5.5"), Decimal("-0.5")),
        (dt.date(2024, 7, 1), 4, Decimal("-1.5"))]
