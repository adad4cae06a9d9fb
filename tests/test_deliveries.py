"""Delivery parsing, validation and merging against reference SQL, plus edge cases."""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from macroseries.functions.parse import parse_number, parse_period
from macroseries.functions.text import normalize_code, strip_whitespace
from macroseries.operators.merge import latest_per_key, upsert
from macroseries.operators.validate import with_indicator_checks, with_remittance_checks
from macroseries.plans import deliveries as D
from macroseries.schemas import INDICATOR_KEY, INDICATOR_UPDATES, RAW_INDICATOR_COLUMNS, column_names
from tests.support import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (D.normalized_codes, D.NORMALIZED_CODES_SQL),
    (D.parsed_values, D.PARSED_VALUES_SQL),
    (D.parsed_periods, D.PARSED_PERIODS_SQL),
    (D.validated_indicators, D.VALIDATED_INDICATORS_SQL),
    (D.validated_remittances, D.VALIDATED_REMITTANCES_SQL),
    (D.indicator_versions, D.INDICATOR_VERSIONS_SQL),
    (D.conformed_indicator_records, D.CONFORMED_INDICATOR_RECORDS_SQL),
    (D.rejection_summary, D.REJECTION_SUMMARY_SQL),
    (D.revision_history, D.REVISION_HISTORY_SQL),
    (D.upserted_raw_indicators, D.UPSERTED_RAW_INDICATORS_SQL),
    (D.upserted_raw_remittances, D.UPSERTED_RAW_REMITTANCES_SQL),
    (D.release_lag, D.RELEASE_LAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_delivery_job_matches_reference_sql(spark, small_tables, job, sql):
    df = job(spark, small_tables)
    expected = rows_of_sql(duck(small_tables), sql, df.columns)
    assert_same_rows(rows_of_spark(df), expected)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_delivery_job_on_odd_tables(spark, odd_tables, job, sql):
    df = job(spark, odd_tables)
    expected = rows_of_sql(duck(odd_tables), sql, df.columns)
    assert_same_rows(rows_of_spark(df), expected)


def test_period_forms(spark):
    texts = ["2022", "2023Q2", "2023q2", " 2023Q2 ", "2023-06", "2023-06-01", "2024M01", " 2023q4 ",
             "2023Q5", "2023-13", "2020/01", "abcd", "", None, "2023-02-30", "2024m12"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_period(F.col("t")).alias("d"))
    got = {r.t: r.d for r in df.collect()}
    assert got["2022"] == dt.date(2022, 1, 1)
    assert got["2023Q2"] == got["2023q2"] == got[" 2023Q2 "] == dt.date(2023, 4, 1)
    assert got["2023-06"] == got["2023-06-01"] == dt.date(2023, 6, 1)
    assert got["2024M01"] == dt.date(2024, 1, 1)
    assert got[" 2023q4 "] == dt.date(2023, 10, 1)
    assert got["2024m12"] == dt.date(2024, 12, 1)
    for bad in ("2023Q5", "2023-13", "2020/01", "abcd", "", None, "2023-02-30"):
        assert got[bad] is None, bad


def test_number_text(spark):
    texts = ["12345.67", "..", "", None, "NaN", "Infinity", "1_000", "1,000", "1e20", "n/a", "-", " 5 ",
             "1.0000005", "-1.0000005", "99999999999999.9999995", "1e-7"]
    value, overflow = parse_number(F.col("t"), 20, 6)
    got = {r.t: (r.v, r.o) for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select("t", value.alias("v"), overflow.alias("o")).collect()}
    assert got["12345.67"] == (Decimal("12345.670000"), False)
    for junk in ("..", "", None, "NaN", "Infinity", "1_000", "1,000", "n/a", "-"):
        assert got[junk] == (None, False), junk
    assert got["1e20"] == (None, True)
    assert got[" 5 "] == (Decimal("5"), False)
    assert got["1.0000005"][0] == Decimal("1.000001")
    assert got["-1.0000005"][0] == Decimal("-1.000001")
    assert got["99999999999999.9999995"] == (None, True)
    assert got["1e-7"] == (Decimal("0"), False)


def test_white_space_of_every_kind_is_stripped_and_nothing_else(spark):
    letters = [chr(n) for n in range(1, 0x10000) if not 0xD800 <= n < 0xE000]
    df = spark.createDataFrame([(c, f"{c}{c}x{c}x{c}") for c in letters], "c string, t string")
    got = {r.c for r in df.where(strip_whitespace(F.col("t")) != F.col("t")).collect()}
    assert got == {c for c in letters if c in "\t\n\x0b\f\r\x85" or unicodedata.category(c).startswith("Z")}
    mixed = spark.createDataFrame([(" \t\u3000a b\n \u2028",), ("\xa0 \n",), (None,)], "t string")
    assert [r[0] for r in mixed.select(strip_whitespace(F.col("t"))).collect()] == ["a b", "", None]


@pytest.mark.parametrize("checks,columns", [
    (with_indicator_checks, "source, series_code, series_name, period, frequency, value, country_code"),
    (with_remittance_checks, "source, period, frequency, remittance_usd, remittance_pct_gdp, ofw_count, country_code"),
])
def test_checks_parse_each_period_once(spark, checks, columns):
    names = columns.split(", ")
    df = spark.createDataFrame([("2022",) * len(names)], ", ".join(f"{c} string" for c in names))
    plan = checks(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("gettimestamp(") == 1


def test_code_normalisation_is_idempotent(spark):
    # Codes padded with tabs, no-break spaces and line breaks, made up for the test.
    texts = ["  ny.gdp.mktp.cd\t", " CPI_ALL_ITEMS\n", " x y　", "   ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(normalize_code(F.col("t")).alias("c"))
    twice = once.select(normalize_code(F.col("c")).alias("c"))
    assert [r.c for r in once.collect()] == ["NY.GDP.MKTP.CD", "CPI_ALL_ITEMS", "X Y", "", None]
    assert once.collect() == twice.collect()


def _raw(spark, rows):
    loaded = dt.datetime(2020, 1, 1)
    return spark.createDataFrame(
        [(i, "WORLD_BANK", "NY.GDP.MKTP.CD", "GDP", d, f, v, "usd", "PH", None, loaded) for i, d, f, v in rows],
        RAW_INDICATOR_COLUMNS,
    )


def test_upsert_keeps_frequency_and_id_and_overwrites_with_null(spark):
    raw = _raw(spark, [(7, dt.date(2020, 1, 1), "ANNUAL", Decimal(5))])
    batch = spark.createDataFrame(
        [("WORLD_BANK", "NY.GDP.MKTP.CD", "GDP", dt.date(2020, 1, 1), "MONTHLY", None, "", "PH", None,
          dt.datetime(2024, 1, 1))],
        "source string, series_code string, series_name string, period_date date, frequency string, "
        "value decimal(20,6), unit string, country_code string, notes string, loaded_at timestamp",
    )
    out = upsert(raw, batch, INDICATOR_KEY, INDICATOR_UPDATES, column_names(RAW_INDICATOR_COLUMNS)).collect()
    assert len(out) == 1
    assert (out[0].id, out[0].frequency, out[0].value, out[0].loaded_at) == (7, "ANNUAL", None, dt.datetime(2024, 1, 1))


def test_latest_revision_wins_and_upsert_is_idempotent(spark):
    rows = [
        ("WORLD_BANK", "NY.GDP.MKTP.CD", "GDP", dt.date(2020, 1, 1), "ANNUAL", Decimal(1), "", "PH", None,
         dt.datetime(2024, 1, 1), 1, 0),
        ("WORLD_BANK", "NY.GDP.MKTP.CD", "GDP", dt.date(2020, 1, 1), "ANNUAL", Decimal(2), "", "PH", None,
         dt.datetime(2024, 1, 1), 1, 1),
        ("WORLD_BANK", "NY.GDP.MKTP.CD", "GDP", dt.date(2020, 1, 1), "ANNUAL", Decimal(3), "", "PH", None,
         dt.datetime(2023, 1, 1), 9, 9),
    ]
    batch = spark.createDataFrame(
        rows,
        "source string, series_code string, series_name string, period_date date, frequency string, "
        "value decimal(20,6), unit string, country_code string, notes string, delivered_at timestamp, "
        "batch_id long, line_no int",
    )
    winners = latest_per_key(batch, INDICATOR_KEY, ("delivered_at", "batch_id", "line_no"))
    assert [r.value for r in winners.collect()] == [Decimal(2)]
    winners = winners.withColumnRenamed("delivered_at", "loaded_at").drop("batch_id", "line_no")
    cols = column_names(RAW_INDICATOR_COLUMNS)
    once = upsert(_raw(spark, []), winners, INDICATOR_KEY, INDICATOR_UPDATES, cols).drop("_touched")
    twice = upsert(once, winners, INDICATOR_KEY, INDICATOR_UPDATES, cols).drop("_touched")
    assert rows_of_spark(once) == rows_of_spark(twice)


def test_valid_and_rejected_rows_partition_the_input(spark, small_tables):
    report = D.validated_indicators(spark, small_tables)
    total = spark.read.parquet(f"{small_tables}/indicator_deliveries.parquet").select("delivery_id").distinct().count()
    assert report.count() == total
    assert report.where("valid").count() + report.where("not valid").count() == total
    assert report.where("valid <> (size(errors) = 0)").count() == 0
