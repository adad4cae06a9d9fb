"""Plan properties: no window gathers all entities in one partition, no Python runs in the
data path of the marts and series jobs, and results do not depend on partitioning."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from macroseries.operators.merge import upsert
from macroseries.operators.validate import with_indicator_checks
from macroseries.plans import deliveries, marts, series
from macroseries.schemas import INDICATOR_KEY, INDICATOR_UPDATES, RAW_INDICATOR_COLUMNS, column_names
from macroseries.sources.tables import read_table
from tests.support import rows_of_spark


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _jobs(spark, tables):
    ind = read_table(spark, tables, "raw_indicators")
    rem = read_table(spark, tables, "raw_remittances")
    return {
        "gdp_trend": marts.gdp_trend(ind),
        "cpi_trend": marts.cpi_trend(ind),
        "remittance_trend": marts.remittance_trend(rem),
        "economic_dashboard": marts.economic_dashboard(marts.gdp_trend(ind), marts.cpi_trend(ind), marts.remittance_trend(rem)),
        "series_growth": series.series_growth(spark, tables),
        "rolling_average": series.rolling_means(spark, tables),
        "latest_values": series.latest_values(spark, tables),
        "annual_average": series.annual_averages(spark, tables),
        "merge_deliveries": upsert(
            ind, deliveries.latest_indicator_records(
                with_indicator_checks(read_table(spark, tables, "indicator_deliveries")), dt.datetime(2025, 1, 1)),
            INDICATOR_KEY, INDICATOR_UPDATES, column_names(RAW_INDICATOR_COLUMNS)),
    }


@pytest.mark.parametrize("name", ["gdp_trend", "cpi_trend", "remittance_trend", "economic_dashboard", "series_growth",
                                  "rolling_average", "latest_values", "annual_average", "merge_deliveries"])
def test_no_single_partition_and_no_python(spark, small_tables, name):
    text = plan_text(_jobs(spark, small_tables)[name])
    assert "SinglePartition" not in text
    assert "EvalPython" not in text and "PythonUDF" not in text
    if name != "merge_deliveries":  # validation filters parsed text, which no scan can push
        assert "PushedFilters: [" in text


def test_trends_read_each_source_once(spark, small_tables):
    jobs = _jobs(spark, small_tables)
    assert jobs["gdp_trend"].count() and plan_text(jobs["gdp_trend"]).count("Scan parquet") == 2  # in the tree, then in the details
    assert jobs["cpi_trend"].count() and plan_text(jobs["cpi_trend"]).count("Scan parquet") == 4


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            jobs = _jobs(spark, small_tables)
            results.append({k: rows_of_spark(jobs[k]) for k in ("gdp_trend", "cpi_trend", "economic_dashboard",
                                                                 "rolling_average", "merge_deliveries")})
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
