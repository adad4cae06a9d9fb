"""Collecting all feeds from stub services, then ingesting what was stored."""

from __future__ import annotations

import json

from macroseries.plans import ingest
from macroseries.plans.collect import collect_feeds
from macroseries.sources import fetch
from macroseries.sources.tables import new_run_folder, read_table


def test_feeds_are_collected_in_order_and_can_be_ingested(spark):
    def service(request, attempt):
        """Made-up answers: AAA has two pages and needs a second try, BBB is down, its cube has no index."""
        if request["request_kind"] == "page":
            if request["country_code"] == "BBB" or attempt == 1:
                return 503, None, "busy"
            year = 2022 - request["page"]
            point = {"indicator": {"id": "X.GDP"}, "countryiso3code": "AAA", "date": str(year), "value": year / 8}
            return 200, json.dumps([{"page": request["page"], "pages": 2, "per_page": 1, "total": 2}, [point]]), None
        if request["request_kind"] == "file":
            return 200, "Year,Month,Total\r\n2022,Jan,100.5", None
        return (200, "{}", None) if request["country_code"] == "AAA" else (204, None, None)

    catalogue = spark.createDataFrame(
        [("X.GDP", "WORLD_BANK", "Output", "ANNUAL", "USD", None, 2), ("CPI", "PSA", "Prices", "MONTHLY", "", None, 1)],
        "series_code string, source string, series_name string, frequency string, unit string, target_column string, "
        "decimals int")
    folder = new_run_folder(spark, "collect_test")
    got = collect_feeds(
        catalogue, spark.createDataFrame([("AAA",), ("BBB",)], "country_code string"),
        spark.createDataFrame([("AAA", "CPI", "a.px"), ("BBB", "CPI", "b.px")],
                              "country_code string, series_code string, table_path string"),
        spark.createDataFrame([("AAA", "a.csv")], "country_code string, file_name string"), folder,
        lambda requests: fetch.fetch(requests, service, min_wait=0, max_wait=0))

    assert {tuple(r) for r in got.collect()} == {
        ("WORLD_BANK", "AAA", "X.GDP", "page", 1, 2, True), ("WORLD_BANK", "AAA", "X.GDP", "page", 2, 2, True),
        ("WORLD_BANK", "BBB", "X.GDP", "page", 1, 3, False),
        ("PSA", "AAA", "CPI", "metadata", None, 1, True), ("PSA", "AAA", "CPI", "data", None, 1, True),
        ("PSA", "BBB", "CPI", "metadata", None, 3, False), ("BSP", "AAA", "a.csv", "file", None, 1, True)}
    lines = read_table(spark, folder, "remittance_csv_lines").orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in lines] == [(1, "Year,Month,Total"), (2, "2022,Jan,100.5")]
    points = ingest.decoded_indicator_pages(spark, folder).collect()
    assert {(r.country_code, r.period_date.year, float(r.value)) for r in points} == {("AAA", 2021, 252.625), ("AAA", 2020, 252.5)}
