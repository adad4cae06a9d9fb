"""Staging views over the raw tables.

Staging drops rows without a measure, cleans text with the space-only trim of the
stored tables, defaults the entity and destination, and adds calendar parts. It
is a narrow projection and filter: no shuffle, and the value filter reaches the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroseries.functions.numeric import to_billions
from macroseries.functions.text import blank_to
from macroseries.schemas import (
    ALL_DESTINATIONS,
    DEFAULT_COUNTRY,
    GDP_GROWTH_CODE,
    GDP_LEVEL_CODE,
    GDP_PER_CAPITA_CODE,
    UNEMPLOYMENT_CODE,
    WB_INFLATION_CODE,
)

# Indicator-type rules, first match wins, case ignored: (type, substring, exact codes).
INDICATOR_TYPE_RULES = (
    ("gdp", "GDP", (GDP_LEVEL_CODE, GDP_GROWTH_CODE, GDP_PER_CAPITA_CODE)),
    ("cpi", "CPI", (WB_INFLATION_CODE,)),
    ("employment", "UNEM", (UNEMPLOYMENT_CODE,)),
)


def indicator_type(code: Column) -> Column:
    """Classify a stored series code as gdp, cpi, employment or other."""
    upper = F.upper(code)
    expr = None
    for name, fragment, exact in INDICATOR_TYPE_RULES:
        test = upper.contains(fragment) | upper.isin(*exact)
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr.otherwise(F.lit("other"))


def staged_country(col: Column) -> Column:
    return blank_to(col, DEFAULT_COUNTRY)


def stg_economic_indicators(raw: DataFrame) -> DataFrame:
    """Indicator rows with a value, cleaned, with date parts and an indicator type."""
    return raw.where(F.col("value").isNotNull()).select(
        "id",
        "source",
        F.upper(F.trim("series_code")).alias("series_code"),
        F.trim("series_name").alias("series_name"),
        "period_date",
        "frequency",
        "value",
        blank_to(F.col("unit"), None).alias("unit"),
        staged_country(F.col("country_code")).alias("country_code"),
        "notes",
        "loaded_at",
        F.year("period_date").alias("period_year"),
        F.month("period_date").alias("period_month"),
        F.quarter("period_date").alias("period_quarter"),
        indicator_type(F.col("series_code")).alias("indicator_type"),
    )


def stg_ofw_remittances(raw: DataFrame) -> DataFrame:
    """Remittance rows with either measure, destination and entity defaulted,
    with date parts, dollars in billions and a month label."""
    return raw.where(F.col("remittance_usd").isNotNull() | F.col("remittance_pct_gdp").isNotNull()).select(
        "id",
        "source",
        "period_date",
        "frequency",
        "remittance_usd",
        "remittance_pct_gdp",
        blank_to(F.col("country_destination"), ALL_DESTINATIONS).alias("country_destination"),
        "ofw_count",
        "notes",
        "loaded_at",
        staged_country(F.col("country_code")).alias("country_code"),
        F.year("period_date").alias("period_year"),
        F.month("period_date").alias("period_month"),
        F.quarter("period_date").alias("period_quarter"),
        to_billions(F.col("remittance_usd")).alias("remittance_usd_bn"),
        F.date_format("period_date", "yyyy-MM").alias("period_label"),
    )


def staged_series(raw: DataFrame) -> DataFrame:
    """The slim form of staged indicators the time-series operators read."""
    return raw.where(F.col("value").isNotNull()).select(
        staged_country(F.col("country_code")).alias("country_code"),
        "source",
        F.upper(F.trim("series_code")).alias("series_code"),
        "frequency",
        "period_date",
        F.year("period_date").alias("period_year"),
        "value",
    )


def classify_indicators(raw: DataFrame) -> DataFrame:
    """Every distinct stored series code with its indicator type and raw row count."""
    return (
        raw.groupBy("series_code")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("series_code", indicator_type(F.col("series_code")).alias("indicator_type"), "rows")
    )
