"""Feed decoders against straightforward Python decoders of the same stored responses."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from macroseries.functions.parse import MONTH_NAMES
from macroseries.plans import ingest as I
from tests.support import assert_same_rows, rows_of_spark

PERIOD_FORMS = [
    (re.compile(r"^(\d{4})$"), lambda m: dt.date(int(m[1]), 1, 1)),
    (re.compile(r"^(\d{4})Q([1-4])$"), lambda m: dt.date(int(m[1]), (int(m[2]) - 1) * 3 + 1, 1)),
    (re.compile(r"^(\d{4})-(0[1-9]|1[0-2])$"), lambda m: dt.date(int(m[1]), int(m[2]), 1)),
    (re.compile(r"^(\d{4})M(0[1-9]|1[0-2])$"), lambda m: dt.date(int(m[1]), int(m[2]), 1)),
    (re.compile(r"^(\d{4})-(\d{2})-(\d{2})$"), lambda m: dt.date(int(m[1]), int(m[2]), int(m[3]))),
]


def py_period(text):
    if text is None:
        return None
    s = text.strip().upper()
    for pattern, make in PERIOD_FORMS:
        m = pattern.match(s)
        if m:
            try:
                return make(m)
            except ValueError:
                return None
    return None


def q(x, places):
    return Decimal(str(x) if not isinstance(x, str) else x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def table(tables_dir, name):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')").fetchdf()


def usable_page(row):
    if row.http_status != 200 or row.body is None:
        return None
    try:
        doc = json.loads(row.body, parse_float=Decimal)
    except ValueError:
        return None
    if not isinstance(doc, list) or len(doc) < 2 or not isinstance(doc[0], dict):
        return None
    if doc[1] is not None and not isinstance(doc[1], list):
        return None
    return doc


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_decode_indicator_pages_matches_python(spark, request, which):
    small_tables = request.getfixturevalue(which)
    expected = []
    for row in table(small_tables, "indicator_pages").itertuples():
        doc = usable_page(row)
        if doc is None:
            continue
        for pos, p in enumerate(doc[1] or []):
            date, value = p.get("date"), p.get("value")
            if value is None or not isinstance(date, str) or not re.fullmatch(r"\d{4}", date) or int(date) < 2000:
                continue
            v = q(value, 6)
            if abs(v) >= Decimal(10) ** 14:
                continue
            expected.append((row.fetch_id, pos, "WORLD_BANK", row.country_code, row.indicator_code,
                             dt.date(int(date), 1, 1), "ANNUAL", v.normalize()))
    got = rows_of_spark(I.decoded_indicator_pages(spark, small_tables))
    assert_same_rows(got, sorted(expected, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)))


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_expand_pages_matches_python(spark, request, which):
    small_tables = request.getfixturevalue(which)
    latest = {}
    for row in table(small_tables, "indicator_pages").itertuples():
        doc = usable_page(row)
        if doc is None or row.page != 1:
            continue
        key = (row.country_code, row.indicator_code)
        if key not in latest or row.fetched_at > latest[key][0]:
            latest[key] = (row.fetched_at, doc[0].get("pages"), doc[0].get("per_page"))
    expected = sorted((k[0], k[1], p, v[2]) for k, v in latest.items() if v[1] and v[1] >= 2 for p in range(2, v[1] + 1))
    got = sorted(tuple(r) for r in I.expand_page_requests(spark, small_tables).collect())
    assert got == expected


def _cube_rows(row):
    doc = json.loads(row.body, parse_float=Decimal)
    if isinstance(doc.get("dataset"), dict):
        doc = doc["dataset"]
    dims = doc["dimension"]
    ids = dims["id"]
    names = [i for i, name in enumerate(ids) if re.search("time|year|month|period", name.lower())]
    if not names:
        return []
    t = names[0]
    sizes = dims.get("size")
    stride = 1
    for i in range(t + 1, len(ids)):
        stride *= sizes[i]
    cat = dims[ids[t]]["category"]
    index = cat.get("index") or {k: i for i, k in enumerate(cat.get("label", {}))}
    labels = cat.get("label", {})
    values = doc.get("value", [])
    out = []
    for code, coord in index.items():
        pos = coord * stride
        if pos >= len(values):
            continue
        label = labels.get(code, code)
        period = py_period(label)
        if period is None:
            continue
        v = values[pos]
        value = q(v, 6).normalize() if isinstance(v, (int, Decimal)) and not isinstance(v, bool) else None
        out.append((row.response_id, row.country_code, row.series_code, label, period, value))
    return out


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_decode_jsonstat_matches_python(spark, request, which):
    small_tables = request.getfixturevalue(which)
    expected = []
    for row in table(small_tables, "cube_responses").itertuples():
        if row.kind != "data" or row.http_status != 200 or row.body is None:
            continue
        try:
            json.loads(row.body)
        except ValueError:
            continue
        expected += _cube_rows(row)
    got = rows_of_spark(I.decoded_cubes(spark, small_tables))
    assert_same_rows(got, sorted(expected, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)))


def _fields(line):
    line = line.lstrip("﻿")
    return [f.replace('"', "") for f in re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*$)', line)]


def _csv_row(line, start_year):
    f = _fields(line)
    period = usd = None
    if len(f) >= 2:
        y, m = f[0].strip(), f[1].strip().lower()
        month = int(m) if re.fullmatch(r"\d+", m) else MONTH_NAMES.get(m)
        if re.fullmatch(r"[+-]?\d+", y) and month and 1 <= month <= 12 and 1 <= int(y) <= 9999:
            period = dt.date(int(y), month, 1)
    if len(f) >= 3:
        t = re.sub(r"[, ]", "", f[2])
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
            usd = q(Decimal(t) * 1000000, 2)
    keep = len(f) >= 3 and period is not None and period.year >= start_year and usd is not None
    return period, usd, keep


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_read_monthly_csv_matches_python(spark, request, which):
    small_tables = request.getfixturevalue(which)
    expected = []
    for row in table(small_tables, "remittance_csv_lines").itertuples():
        period, usd, keep = _csv_row(row.line, 2000)
        if keep:
            expected.append((row.line_id, row.country_code, row.file_name, row.line_no, period, usd.normalize()))
    got = rows_of_spark(I.monthly_csv_rows(spark, small_tables))
    assert_same_rows(got, sorted(expected, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)))


def test_fetch_retries_then_keeps_the_answer(spark):
    from macroseries.sources import fetch as fetch_ops

    calls = {"n": 0}

    def flaky(request, attempt):
        # Made-up answers: the first two attempts fail, the third succeeds.
        return (503, None, "busy") if attempt < 3 else (200, '[{"page":1,"pages":1},[]]', None)

    reqs = spark.createDataFrame([("page", "PH", "NY.GDP.MKTP.CD", 1, "http://example.invalid")],
                                 "request_kind string, country_code string, series_code string, page int, url string")
    got = fetch_ops.fetch(reqs, flaky, min_wait=0, max_wait=0).collect()[0]
    assert (got.http_status, got.attempts) == (200, 3)

    def down(request, attempt):
        calls["n"] += 1
        return None, None, "timed out"

    got = fetch_ops.fetch(reqs, down, min_wait=0, max_wait=0).collect()[0]
    assert (got.http_status, got.attempts, got.error) == (None, 3, "timed out")


PAGE_COLUMNS = ("fetch_id long, country_code string, indicator_code string, page int, per_page int, "
                "fetched_at timestamp, http_status int, attempt int, body string, error string")


def _page(fid, cc, code, page, pages, points, status=200, at=1):
    meta = {"page": page, "pages": pages, "per_page": 2, "total": 4}
    body = json.dumps([meta, points]) if points != "envelope" else json.dumps([{"message": [{"id": "120"}]}])
    return (fid, cc, code, page, 2, dt.datetime(2024, 1, at), status, 1, body if status == 200 else None,
            None if status == 200 else "failed")


def test_cube_data_request_asks_for_the_national_slice(spark):
    from macroseries.sources import fetch as fetch_ops

    # A made-up metadata response: two geography codes, one commodity, two months.
    body = json.dumps({"dataset": {"dimension": {
        "id": ["Geolocation", "Commodity", "Time"], "size": [2, 1, 2],
        "Geolocation": {"category": {"index": {"0": 0, "1": 1}}},
        "Commodity": {"category": {"index": {"A": 0}}},
        "Time": {"category": {"index": {"2024M01": 0, "2024M02": 1}}}}}})
    meta = spark.createDataFrame(
        [("cube_metadata", "PH", "CPI_ALL_ITEMS", "DB/X.px", "u", None, 200, body, None, 1, dt.datetime(2024, 1, 1))],
        "request_kind string, country_code string, series_code string, table_path string, url string, payload string, "
        "http_status int, body string, error string, attempts int, fetched_at timestamp")
    req = fetch_ops.cube_data_requests(meta).collect()[0]
    payload = json.loads(req.payload)
    assert payload["response"] == {"format": "json-stat"}
    assert [(q["code"], q["selection"]["values"]) for q in payload["query"]] == [
        ("Geolocation", ["0"]), ("Commodity", ["A"]), ("Time", ["2024M01", "2024M02"])]


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_unknown_codes_match_reference_sql(spark, request, which):
    from tests.support import duck, rows_of_sql

    tables = request.getfixturevalue(which)
    df = I.unknown_series_codes(spark, tables)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(tables), I.UNKNOWN_SERIES_CODES_SQL, df.columns))
