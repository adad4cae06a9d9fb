"""Jobs over one lasting store: what one run writes is what the next one reads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from macroseries.plans import deliveries
from macroseries.schemas import RAW_INDICATORS
from macroseries.sources.store import TableStore
from macroseries.sources.tables import new_run_folder

GDP = "NY.GDP.MKTP.CD"
DELIVERY = ("delivery_id long, batch_id long, line_no int, delivered_at timestamp, source string, series_code string, "
            "series_name string, period string, frequency string, value string, unit string, country_code string, notes string")


def _deliver(spark, folder, rows):
    """Made-up GDP deliveries of (year, value), and no remittance deliveries."""
    data = [(i, 1, i, dt.datetime(2024, 5, 1), "WORLD_BANK", GDP, "GDP", str(year), "ANNUAL", value, "USD", "AA", None)
            for i, (year, value) in enumerate(rows)]
    spark.createDataFrame(data, DELIVERY).write.parquet(f"{folder}/indicator_deliveries.parquet")


def test_two_upserts_accumulate(spark, tmp_path):
    store = TableStore(spark, new_run_folder(spark, "test_store"), str(tmp_path / "none"))
    for name, rows in (("first", [(2020, "1e9"), (2021, "2e9")]), ("second", [(2021, "3e9"), (2022, "4e9")])):
        _deliver(spark, tmp_path / name, rows)
        deliveries.upsert_indicator_deliveries(spark, str(tmp_path / name), store=store)
    rows = store.raw(RAW_INDICATORS).orderBy("period_date").collect()
    assert [(r.period_date.year, int(r.value)) for r in rows] == [(2020, 10**9), (2021, 3 * 10**9), (2022, 4 * 10**9)]
