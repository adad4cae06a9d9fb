"""Record rules for delivered indicator and remittance rows.

Deliveries arrive as text. Each row gets an ``errors`` array naming every failed rule,
in a fixed order; a row is valid when the array is empty. Valid rows are then
conformed to the stored schema. All of it is column expressions, so validation
runs inside whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroseries.functions.parse import INTEGER_PATTERN, is_number, is_overflow, parse_number, parse_period
from macroseries.functions.text import normalize_code, strip_whitespace
from macroseries.schemas import ALL_DESTINATIONS, DEFAULT_COUNTRY, FREQUENCIES, SOURCES

DELIVERY_ORDER = ("delivered_at", "batch_id", "line_no")


def _rule(failed: Column, name: str) -> Column:
    return F.when(F.coalesce(failed, F.lit(True)), F.lit(name))


def _errors(*rules: Column) -> Column:
    return F.array_compact(F.array(*rules))


def _in(col: Column, values) -> Column:
    return F.coalesce(col.isin(*values), F.lit(False))


def distinct_deliveries(deliveries: DataFrame) -> DataFrame:
    """Collapse exact repeated rows: rows sharing a delivery_id are copies."""
    return deliveries.dropDuplicates(["delivery_id"])


def with_indicator_checks(deliveries: DataFrame) -> DataFrame:
    """Add the parsed fields and the ``errors`` array to indicator deliveries."""
    # The rules read the parsed fields, so that each text is parsed once.
    parsed = deliveries.select(
        "*",
        normalize_code(F.col("series_code")).alias("_code"),
        parse_period(F.col("period")).alias("_period_date"),
        parse_number(F.col("value"), 20, 6)[0].alias("_value"),
        F.coalesce(F.col("country_code"), F.lit(DEFAULT_COUNTRY)).alias("_country"),
    )
    errors = _errors(
        _rule(~_in(F.col("source"), SOURCES), "source"),
        _rule(F.col("series_code").isNull(), "series_code"),
        _rule(F.col("series_name").isNull(), "series_name"),
        _rule(F.col("_period_date").isNull(), "period"),
        _rule(~_in(F.col("frequency"), FREQUENCIES), "frequency"),
        F.when(is_overflow(F.col("value"), F.col("_value")), F.lit("value")),
        _rule(F.length("_country") > 3, "country_code"),
    )
    return parsed.select("*", errors.alias("errors"))


def conformed_indicators(checked: DataFrame) -> DataFrame:
    """Valid indicator deliveries in the stored column order, with defaults applied."""
    return checked.where(F.size("errors") == 0).select(
        "delivery_id",
        "source",
        F.col("_code").alias("series_code"),
        "series_name",
        F.col("_period_date").alias("period_date"),
        "frequency",
        F.col("_value").alias("value"),
        F.coalesce(F.col("unit"), F.lit("")).alias("unit"),
        F.col("_country").alias("country_code"),
        "notes",
        *DELIVERY_ORDER,
    )


def with_remittance_checks(deliveries: DataFrame) -> DataFrame:
    """Add the parsed fields and the ``errors`` array to remittance deliveries."""
    count_text = strip_whitespace(F.col("ofw_count"))
    parsed = deliveries.select(
        "*",
        parse_period(F.col("period")).alias("_period_date"),
        parse_number(F.col("remittance_usd"), 20, 2)[0].alias("_usd"),
        parse_number(F.col("remittance_pct_gdp"), 10, 4)[0].alias("_pct"),
        F.when(count_text.rlike(INTEGER_PATTERN), count_text.try_cast("int")).alias("_count"),
        F.coalesce(F.col("country_code"), F.lit(DEFAULT_COUNTRY)).alias("_country"),
    )
    errors = _errors(
        _rule(~_in(F.col("source"), SOURCES), "source"),
        _rule(F.col("_period_date").isNull(), "period"),
        _rule(~_in(F.col("frequency"), FREQUENCIES), "frequency"),
        F.when(is_overflow(F.col("remittance_usd"), F.col("_usd")), F.lit("remittance_usd")),
        F.when(is_overflow(F.col("remittance_pct_gdp"), F.col("_pct")), F.lit("remittance_pct_gdp")),
        F.when(~is_number(F.col("remittance_usd")) & ~is_number(F.col("remittance_pct_gdp")), F.lit("measures")),
        F.when(F.col("ofw_count").isNotNull() & F.col("_count").isNull(), F.lit("ofw_count")),
        _rule(F.length("_country") > 3, "country_code"),
    )
    return parsed.select("*", errors.alias("errors"))


def conformed_remittances(checked: DataFrame) -> DataFrame:
    """Valid remittance deliveries in the stored column order, with defaults applied."""
    return checked.where(F.size("errors") == 0).select(
        "delivery_id",
        "source",
        F.col("_period_date").alias("period_date"),
        "frequency",
        F.col("_usd").alias("remittance_usd"),
        F.col("_pct").alias("remittance_pct_gdp"),
        F.coalesce(F.col("country_destination"), F.lit(ALL_DESTINATIONS)).alias("country_destination"),
        F.col("_count").alias("ofw_count"),
        "notes",
        F.col("_country").alias("country_code"),
        *DELIVERY_ORDER,
    )


def validation_report(checked: DataFrame) -> DataFrame:
    """``(delivery_id, valid, errors)`` for each checked delivery."""
    return checked.select("delivery_id", (F.size("errors") == 0).alias("valid"), "errors")
