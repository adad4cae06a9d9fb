"""Edge cases of parsing, planning, fetching and table upkeep, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
import http.client
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from macroseries.functions.parse import csv_fields, parse_number
from macroseries.plans import ingest, status
from macroseries.sources import fetch


def test_csv_fields_are_read_from_the_left(spark):
    # Made-up lines with quotes that are never closed or stand inside a field.
    lines = {'2022,jan,100,"provisional': ["2022", "jan", "100", "provisional"],
             '2022,jan,"1,200",a"b,c': ["2022", "jan", "1,200", "ab,c"],
             ",,": ["", "", ""], "": [""], '"a,b"': ["a,b"]}
    got = spark.createDataFrame([(k,) for k in lines], "line string").select("line", csv_fields(F.col("line")).alias("f"))
    assert {r.line: r.f for r in got.collect()} == lines


def test_zero_with_any_exponent_is_zero(spark):
    value, overflow = parse_number(F.col("t"), 20, 6)
    rows = spark.createDataFrame([("0e40",), ("-0.00E99",), ("1e40",), ("1e-40",)], "t string").select(
        "t", value.alias("v"), overflow.alias("o"))
    got = {r.t: (r.v, r.o) for r in rows.collect()}
    assert got == {"0e40": (Decimal(0), False), "-0.00E99": (Decimal(0), False), "1e40": (None, True),
                   "1e-40": (Decimal(0), False)}


def test_every_error_is_retried(spark):
    def transport(request, attempt):
        return (404, None, "gone") if attempt < 3 else (200, "ok", None)
    requests = spark.range(45).select(F.col("id").cast("string").alias("url"))
    got = fetch.fetch(requests, transport, min_wait=0, max_wait=0).collect()
    assert len(got) == 45 and {(r.http_status, r.body, r.attempts) for r in got} == {(200, "ok", 3)}


def test_a_truncated_response_is_an_error_not_a_crash(monkeypatch):
    def broken(*args, **kwargs):
        raise http.client.IncompleteRead(b"half")
    monkeypatch.setattr(fetch.urllib.request, "urlopen", broken)
    code, body, error = fetch.http_transport()({"url": "http://example.com/"}, 1)
    assert code is None and body is None and error


def test_one_row_per_key_when_two_labels_name_a_period(spark, small_tables):
    code = ingest._catalogue(spark, small_tables, "PSA").first().series_code
    day = dt.date(2024, 1, 1)
    decoded = spark.createDataFrame([(1, "PH", code, "2024", day, Decimal(7)), (1, "PH", code, "2024M01", day, Decimal(8))],
                                    "response_id long, country_code string, series_code string, time_label string, "
                                    "period_date date, value decimal(20,6)")
    assert [r.value for r in ingest.cube_records(spark, small_tables, decoded).collect()] == [Decimal(8)]


def test_upkeep_jobs_leave_the_raw_database_alone(spark, small_tables):
    spark.sql("CREATE DATABASE IF NOT EXISTS raw")
    spark.sql("CREATE TABLE raw.mine USING parquet AS SELECT 1 AS x")
    try:
        status.ensured_tables(spark, small_tables).collect()
        swapped = status.reset_and_recreate(spark, small_tables).collect()
        assert all(r.rows_before > 0 and r.rows_after == 0 for r in swapped)
        assert spark.table("raw.mine").count() == 1
    finally:
        spark.sql("DROP TABLE raw.mine")


@pytest.mark.parametrize("query", [
    "EXECUTE IMMEDIATE 'DROP TABLE held'", "SELECT reflect('java.lang.System', 'getProperty', 'user.dir')",
    "SELECT 1 WHERE 'x' IN (SELECT java_method('java.util.UUID', 'randomUUID'))",
    "WITH a AS (SELECT 1 AS x, (SELECT max(try_reflect('java.lang.System', 'gc'))) AS y) SELECT x FROM a",
    "SELECT x FROM VALUES (1) AS t(x) ORDER BY sum(x) OVER (ORDER BY reflect('java.lang.System', 'gc'))",
    "SELECT x FROM VALUES (1) AS t(x) WINDOW w AS (ORDER BY reflect('java.lang.System', 'gc'))",
    "SELECT transform(array(1), x -> reflect('java.lang.System', 'gc'))",
    "SELECT TRANSFORM(x) USING 'cat' FROM VALUES (1) AS t(x)", "SELECT * FROM parquet.`/tmp/any`",
    "SELECT mine(1)", "BEGIN DROP TABLE held; END"])
def test_queries_that_reach_outside_are_refused_at_any_depth(spark, query):
    spark.udf.register("mine", lambda x: x)
    with pytest.raises(ValueError):
        status.run_read_only(spark, query)


def test_what_analysts_write_is_accepted(spark):
    spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "k string, v int").createOrReplaceTempView("held")
    got = status.run_read_only(spark, """
        WITH s AS (SELECT k, sum(v) AS total, count(*) AS n FROM held WHERE v > :least GROUP BY k HAVING count(*) > 0)
        SELECT s.k, round(total / n, 1) AS mean, CASE WHEN n > 1 THEN 'many' ELSE 'one' END AS size,
               row_number() OVER (PARTITION BY n ORDER BY total DESC) AS place, (SELECT max(v) FROM held) AS top
        FROM s LEFT JOIN (SELECT DISTINCT k FROM held UNION SELECT 'c') d ON d.k = s.k
        WHERE s.k IN (SELECT k FROM held) AND EXISTS (SELECT 1 FROM held) ORDER BY 1 LIMIT 5""", {"least": 0})
    assert [tuple(r) for r in got.collect()] == [("a", 1.5, "many", 1, 5), ("b", 5.0, "one", 1, 5)]


@pytest.mark.parametrize("query", ["WITH a AS (SELECT 1 AS x) INSERT INTO held SELECT * FROM a", "DROP TABLE held",
                                   "SET spark.x=1", "CREATE TABLE other USING parquet AS SELECT 1 AS x"])
def test_statements_that_write_are_refused(spark, query):
    with pytest.raises(ValueError):
        status.run_read_only(spark, query)


def test_a_semicolon_inside_text_is_no_second_statement(spark):
    assert status.run_read_only(spark, "SELECT 'a;b' AS x").first().x == "a;b"
