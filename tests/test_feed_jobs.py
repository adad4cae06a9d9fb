"""Every job over the feeds on a few made-up responses, with all expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from macroseries.plans import ingest

AT = dt.datetime(2024, 1, 1)
GDP, USD, PCT = "NY.GDP.MKTP.CD", "BX.TRF.PWKR.CD.DT", "BX.TRF.PWKR.DT.GD.ZS"
PAGES = ("fetch_id long, country_code string, indicator_code string, page int, per_page int, fetched_at timestamp, "
         "http_status int, attempt int, body string, error string")
CUBES = ("response_id long, country_code string, table_path string, series_code string, kind string, fetched_at timestamp, "
         "http_status int, body string")
LINES = "line_id long, country_code string, file_name string, line_no int, line string, received_at timestamp"
CATALOGUE = ("series_code string, source string, series_name string, frequency string, unit string, target_column string, "
             "decimals int")


def day(year, month=1):
    return dt.date(year, month, 1)


def page(k, country, code, points, number=1, pages=1, days=0, status=200):
    body = json.dumps([{"page": number, "pages": pages}, [{"date": str(y), "value": v} for y, v in points]])
    return (k, country, code, number, 50, AT + dt.timedelta(days), status, 1, body if status == 200 else None, None)


def cube(labels, values):
    return json.dumps({"value": values, "dimension": {
        "id": ["Geolocation", "Time"], "size": [2, len(labels)], "Geolocation": {"category": {"index": {"00": 0, "01": 1}}},
        "Time": {"category": {"index": {str(k): k for k in range(len(labels))}, "label": {str(k): x for k, x in enumerate(labels)}}}}})


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feeds"))
    tables = {
        "series_catalogue": (CATALOGUE, [
            (GDP, "WORLD_BANK", "GDP", "ANNUAL", "USD", None, 0), (USD, "WORLD_BANK", "Remittances", "ANNUAL", "USD", None, 0),
            (PCT, "WORLD_BANK", "Share", "ANNUAL", "%", None, 2), ("CPI", "PSA", "Prices", "MONTHLY", "", None, 1)]),
        "indicator_pages": (PAGES, [
            page(1, "AA", GDP, [(2021, 7), (2020, None), (1999, 1)], pages=2), page(2, "AA", GDP, [(2019, 5.25)], 2, 2),
            page(3, "AA", GDP, [(2019, 6.5)], 2, 2, days=1), page(4, "BB", GDP, [(2021, 9)], pages=2),
            page(5, "AA", USD, [(2021, 1000.005), (2020, 900)]), page(6, "AA", PCT, [(2021, 2.5), (2018, 3)]),
            page(7, "BB", USD, [(2021, 4)]), page(8, "BB", PCT, [], status=503), page(9, "AA", "OTHER", [(2021, 1)])]),
        "cube_responses": (CUBES, [
            (1, "AA", "p", "CPI", "metadata", AT, 200, cube(["2024M01", "2024"], None)),
            (2, "AA", "p", "CPI", "data", AT, 503, None),
            (3, "AA", "p", "CPI", "data", AT, 200, cube(["2023M01"], [1, 2])),
            (4, "AA", "p", "CPI", "data", AT + dt.timedelta(1), 200, cube(["2024M01", "2024", "2024M02"], [11, 12, None, 1, 2, 3])),
            (5, "BB", "p", "CPI", "data", AT, 200, None)]),
        "remittance_csv_lines": (LINES, [
            (1, "AA", "old", 1, "Year,Month,Total", AT), (2, "AA", "old", 2, '2022,Jan,"1,000.5"', AT),
            (3, "AA", "old", 3, "2022,13,5", AT), (4, "AA", "old", 4, "1999,2,5", AT), (5, "AA", "old", 5, "2022,feb,..", AT),
            (6, "AA", "new", 1, "2022,1,2", AT + dt.timedelta(1))]),
        "indicator_deliveries": ("series_code string", [(" cpi ",), ("cpi2",), (None,)]),
    }
    for name, (ddl, rows) in tables.items():
        spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")
    return folder


WORLD, PRICES = ("WORLD_BANK", GDP, "GDP"), ("PSA", "CPI", "Prices")
EXPECTED = {
    "merge_remittance_measures": [("AA", 2018, None, D(3)), ("AA", 2020, D(900), None), ("AA", 2021, D("1000.01"), D("2.5")),
                                  ("BB", 2021, D(4), None)],
    "period_spine": [("AA", 2018), ("AA", 2020), ("AA", 2021), ("BB", 2021)],
    # Two fetches of a page count twice, and so do two labels of one month; BB misses a page.
    "union_sources": [(*WORLD, day(2019), "ANNUAL", D("5.25"), "USD", "AA"), (*WORLD, day(2019), "ANNUAL", D("6.5"), "USD", "AA"),
                      (*WORLD, day(2021), "ANNUAL", D(7), "USD", "AA"),
                      (*PRICES, day(2024), "MONTHLY", D(11), "", "AA"), (*PRICES, day(2024), "MONTHLY", D(12), "", "AA"),
                      (*PRICES, day(2024, 2), "MONTHLY", None, "", "AA")],
    "source_outcomes": [("PSA", "AA", "CPI", 3, False, 1), ("PSA", "BB", "CPI", 0, True, 0),
                        ("WORLD_BANK", "AA", GDP, 2, False, 0), ("WORLD_BANK", "AA", PCT, 2, False, 0),
                        ("WORLD_BANK", "AA", USD, 2, False, 0), ("WORLD_BANK", "BB", GDP, 0, True, 0),
                        ("WORLD_BANK", "BB", PCT, 0, True, 1), ("WORLD_BANK", "BB", USD, 0, True, 0)],
    "unknown_series_codes": [("indicator_deliveries", "CPI2", 1), ("indicator_pages", "OTHER", 1)],
    "planned_cube_requests": [(1, "AA", "CPI", 0, "Geolocation", ["00"], "json-stat"), (1, "AA", "CPI", 1, "Time", ["0", "1"], "json-stat")],
    "csv_file_outcomes": [("AA", "new", 1, 1, 0, day(2022), day(2022), AT + dt.timedelta(1)),
                          ("AA", "old", 5, 1, 4, day(2022), day(2022), AT)],
    "csv_line_months": [(1, None), (2, day(2022)), (3, None), (4, day(1999, 2)), (5, day(2022, 2)), (6, day(2022))],
    "csv_line_amounts": [(1, None), (2, D(1_000_500_000)), (3, D(5_000_000)), (4, D(5_000_000)), (5, None), (6, D(2_000_000))],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_reports_over_feeds(spark, feeds, job):
    def by_text(rows):  # decimals of equal value but different scale read differently
        return sorted(rows, key=lambda r: str([x.normalize() if isinstance(x, D) else x for x in r]))

    assert by_text(map(tuple, getattr(ingest, job)(spark, feeds).collect())) == by_text(EXPECTED[job])


def stored(df):
    return sorted((tuple(r[c] for c in df.columns if c not in ("id", "notes", "loaded_at")) for r in df.collect()), key=str)


def test_ingests_store_these_rows(spark, feeds):
    pages = ingest.indicator_pages_table(spark, feeds)
    assert stored(pages) == [(*WORLD, day(2019), "ANNUAL", D("6.5"), "USD", "AA"), (*WORLD, day(2021), "ANNUAL", D(7), "USD", "AA")]
    assert {r.id for r in pages.collect()} == {1, 2} and {r.loaded_at for r in pages.collect()} == {AT + dt.timedelta(1)}
    assert stored(ingest.cube_series_table(spark, feeds)) == [
        (*PRICES, day(2024), "MONTHLY", D(11), "", "AA"), (*PRICES, day(2024, 2), "MONTHLY", None, "", "AA")]
    assert stored(ingest.remittance_pages_table(spark, feeds)) == [
        ("WORLD_BANK", day(2018), "ANNUAL", None, D(3), "ALL", None, "AA"),
        ("WORLD_BANK", day(2020), "ANNUAL", D(900), None, "ALL", None, "AA"),
        ("WORLD_BANK", day(2021), "ANNUAL", D("1000.01"), D("2.5"), "ALL", None, "AA")]
    assert stored(ingest.remittance_csv_table(spark, feeds)) == [("BSP", day(2022), "MONTHLY", D(2_000_000), None, "ALL", None, "AA")]
