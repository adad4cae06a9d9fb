"""Table schemas, keys and the fixed vocabularies of the data model."""

from __future__ import annotations

from typing import NamedTuple

# Allowed record sources and frequencies.
SOURCES = ("PSA", "BSP", "WORLD_BANK")
FREQUENCIES = ("MONTHLY", "QUARTERLY", "ANNUAL")
INDICATOR_TYPES = ("gdp", "cpi", "employment", "other")

# Default entity and destination when a record leaves them blank.
DEFAULT_COUNTRY = "PH"
ALL_DESTINATIONS = "ALL"

# Paged remittance measures: dollars and percent of GDP.
REMITTANCE_USD_CODE = "BX.TRF.PWKR.CD.DT"
REMITTANCE_PCT_CODE = "BX.TRF.PWKR.DT.GD.ZS"
REMITTANCE_CODES = (REMITTANCE_USD_CODE, REMITTANCE_PCT_CODE)

# Series that feed the trend tables, by source.
GDP_LEVEL_CODE = "NY.GDP.MKTP.CD"
GDP_GROWTH_CODE = "NY.GDP.MKTP.KD.ZG"
GDP_PER_CAPITA_CODE = "NY.GDP.PCAP.CD"
WB_INFLATION_CODE = "FP.CPI.TOTL.ZG"
UNEMPLOYMENT_CODE = "SL.UEM.TOTL.ZS"
CPI_INDEX_CODE = "CPI_ALL_ITEMS"
CPI_INFLATION_CODE = "CPI_YOY_CHANGE"

RAW_INDICATORS = "raw_indicators"
RAW_REMITTANCES = "raw_remittances"

RAW_INDICATOR_COLUMNS = (
    "id bigint, source string, series_code string, series_name string, period_date date, "
    "frequency string, value decimal(20,6), unit string, country_code string, notes string, "
    "loaded_at timestamp"
)
RAW_REMITTANCE_COLUMNS = (
    "id bigint, source string, period_date date, frequency string, remittance_usd decimal(20,2), "
    "remittance_pct_gdp decimal(10,4), country_destination string, ofw_count int, notes string, "
    "loaded_at timestamp, country_code string"
)

INDICATOR_KEY = ("source", "series_code", "period_date", "country_code")
REMITTANCE_KEY = ("source", "period_date", "country_destination", "country_code")

# Columns a matched upsert overwrites; every other stored column is kept.
INDICATOR_UPDATES = ("series_name", "value", "unit", "notes", "loaded_at")
REMITTANCE_UPDATES = ("remittance_usd", "remittance_pct_gdp", "ofw_count", "notes", "loaded_at")


class RawTable(NamedTuple):
    """Columns of a raw table, its unique key, the columns that a matched upsert overwrites, and those that name a
    series in status reports."""

    columns: str
    key: tuple[str, ...]
    updates: tuple[str, ...]
    series: tuple[str, ...]


RAW_TABLES = {
    RAW_INDICATORS: RawTable(RAW_INDICATOR_COLUMNS, INDICATOR_KEY, INDICATOR_UPDATES,
                             ("country_code", "series_code", "series_name")),
    RAW_REMITTANCES: RawTable(RAW_REMITTANCE_COLUMNS, REMITTANCE_KEY, REMITTANCE_UPDATES,
                              ("country_code", "source", "frequency")),
}


def column_names(ddl: str) -> list[str]:
    """Column names of a ``name type, ...`` schema string."""
    return [name for name, _ in _split_ddl(ddl)]


def _split_ddl(ddl: str) -> list[tuple[str, str]]:
    # Split on commas outside parentheses, so decimal(20,6) stays whole.
    out, depth, cur = [], 0, ""
    for ch in ddl:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    pairs = []
    for item in out:
        name, typ = item.strip().split(" ", 1)
        pairs.append((name, typ.strip()))
    return pairs


def columns_of(ddl: str) -> list[tuple[str, str]]:
    """``(name, type)`` pairs of a schema string."""
    return _split_ddl(ddl)
