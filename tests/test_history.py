"""Vintages of the dashboard, worked out by hand."""

from __future__ import annotations

import datetime as dt

from macroseries.plans import history
from tests.test_store import DELIVERY

GDP = "NY.GDP.MKTP.CD"


def test_a_vintage_knows_only_what_had_been_delivered(spark, tmp_path):
    # Made-up deliveries: a figure revised a year later, a late one, and one for an entity without code.
    rows = [(1, 1, 0, dt.datetime(2020, 12, 31, 23, 59), "WORLD_BANK", GDP, "GDP", "2019", "ANNUAL", "1e9", "USD", "AA", None),
            (2, 2, 0, dt.datetime(2021, 1, 1), "WORLD_BANK", GDP, "GDP", "2019", "ANNUAL", "3e9", "USD", "AA", None),
            (3, 3, 0, dt.datetime(2023, 5, 1), "WORLD_BANK", GDP, "GDP", "2020", "ANNUAL", "5e9", "USD", " ", None)]
    spark.createDataFrame(rows, DELIVERY).write.parquet(f"{tmp_path}/indicator_deliveries.parquet")
    spark.createDataFrame([], "delivery_id long, batch_id long, line_no int, delivered_at timestamp, source string, period string, "
                          "frequency string, remittance_usd string, remittance_pct_gdp string, country_destination string, "
                          "ofw_count string, notes string, country_code string").write.parquet(f"{tmp_path}/remittance_deliveries.parquet")
    got = {(r.vintage, r.country_code, r.period_year): int(r.gdp_usd_bn)
           for r in history.vintage_dashboard(spark, str(tmp_path)).collect()}
    assert got == {(2020, "AA", 2019): 1, (2021, "AA", 2019): 3, (2023, "AA", 2019): 3, (2023, "PH", 2020): 5}
