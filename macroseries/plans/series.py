"""Jobs over the staged series: staging views, series selection, growth, rolling means and heads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroseries.functions.exact_sql import as_decimal, billions_sql, mean_sql, percent_sql, round_div, unscaled
from macroseries.operators import staging, timeseries
from macroseries.schemas import RAW_INDICATORS, RAW_REMITTANCES
from macroseries.sources.tables import read_table


def stg_economic_indicators_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish and return the staging view of indicators."""
    df = staging.stg_economic_indicators(read_table(spark, tables_dir, RAW_INDICATORS))
    df.createOrReplaceTempView("stg_economic_indicators")
    return df


def stg_ofw_remittances_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish and return the staging view of remittances."""
    df = staging.stg_ofw_remittances(read_table(spark, tables_dir, RAW_REMITTANCES))
    df.createOrReplaceTempView("stg_ofw_remittances")
    return df


def classified_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored series code with its indicator type and row count."""
    return staging.classify_indicators(read_table(spark, tables_dir, RAW_INDICATORS))


def _staged(spark, tables_dir):
    return staging.staged_series(read_table(spark, tables_dir, RAW_INDICATORS))


def selected_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows of each catalogued series that feeds a mart column, named by that column."""
    return timeseries.select_series(_staged(spark, tables_dir), read_table(spark, tables_dir, "series_catalogue"))


def annual_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual aggregate remittance rows of every source."""
    return timeseries.select_annual_totals_from_raw(read_table(spark, tables_dir, RAW_REMITTANCES))


def annual_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly means of every monthly and quarterly series per entity."""
    return timeseries.annual_average(_staged(spark, tables_dir))


def series_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-over-row change and percent growth of every staged series."""
    return timeseries.series_growth(_staged(spark, tables_dir))


def rolling_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing three-row mean of every staged series."""
    return timeseries.rolling_average(_staged(spark, tables_dir))


def latest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest staged observation of every series and the one before it."""
    return timeseries.latest_values(_staged(spark, tables_dir))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods missing inside each staged series' observed span, per entity and series."""
    return timeseries.series_gaps(_staged(spark, tables_dir))


# ---- reference SQL ---------------------------------------------------------------------------

_COUNTRY = "CASE WHEN trim(country_code) = '' OR country_code IS NULL THEN 'PH' ELSE trim(country_code) END"
_TYPE = """CASE WHEN upper(series_code) LIKE '%GDP%' OR upper(series_code) IN ('NY.GDP.MKTP.CD', 'NY.GDP.MKTP.KD.ZG', 'NY.GDP.PCAP.CD') THEN 'gdp'
     WHEN upper(series_code) LIKE '%CPI%' OR upper(series_code) = 'FP.CPI.TOTL.ZG' THEN 'cpi'
     WHEN upper(series_code) LIKE '%UNEM%' OR upper(series_code) = 'SL.UEM.TOTL.ZS' THEN 'employment'
     ELSE 'other' END"""
_STAGED = f"""staged AS (
  SELECT {_COUNTRY} AS country_code, source, upper(trim(series_code)) AS series_code, frequency, period_date,
         CAST(year(period_date) AS INTEGER) AS period_year, value
  FROM raw_indicators WHERE value IS NOT NULL)"""

STG_ECONOMIC_INDICATORS_SQL = f"""SELECT id, source, upper(trim(series_code)) AS series_code, trim(series_name) AS series_name,
  period_date, frequency, value, CASE WHEN trim(unit) = '' THEN NULL ELSE trim(unit) END AS unit,
  {_COUNTRY} AS country_code, notes, loaded_at, CAST(year(period_date) AS INTEGER) AS period_year,
  CAST(month(period_date) AS INTEGER) AS period_month, CAST(quarter(period_date) AS INTEGER) AS period_quarter,
  {_TYPE} AS indicator_type
FROM raw_indicators WHERE value IS NOT NULL"""

STG_OFW_REMITTANCES_SQL = f"""SELECT id, source, period_date, frequency, remittance_usd, remittance_pct_gdp,
  CASE WHEN trim(country_destination) = '' OR country_destination IS NULL THEN 'ALL' ELSE trim(country_destination) END
    AS country_destination,
  ofw_count, notes, loaded_at, {_COUNTRY} AS country_code, CAST(year(period_date) AS INTEGER) AS period_year,
  CAST(month(period_date) AS INTEGER) AS period_month, CAST(quarter(period_date) AS INTEGER) AS period_quarter,
  {billions_sql('remittance_usd', 2)} AS remittance_usd_bn, strftime(period_date, '%Y-%m') AS period_label
FROM raw_remittances WHERE remittance_usd IS NOT NULL OR remittance_pct_gdp IS NOT NULL"""

CLASSIFIED_CODES_SQL = f"""SELECT series_code, {_TYPE} AS indicator_type, count(*) AS rows
FROM raw_indicators GROUP BY series_code"""

SELECTED_SERIES_SQL = f"""WITH {_STAGED}
SELECT c.target_column, s.country_code, s.period_date, s.period_year, s.value
FROM staged s JOIN series_catalogue c ON s.source = c.source AND s.series_code = c.series_code
WHERE c.target_column IS NOT NULL"""

ANNUAL_TOTALS_SQL = f"""WITH r AS ({STG_OFW_REMITTANCES_SQL})
SELECT country_code, period_year, period_date, source, remittance_usd, remittance_usd_bn, remittance_pct_gdp, ofw_count
FROM r WHERE country_destination = 'ALL' AND frequency = 'ANNUAL'"""

ANNUAL_AVERAGES_SQL = f"""WITH {_STAGED}
SELECT country_code, source, series_code, period_year, count(*) AS periods,
       {as_decimal(mean_sql(f"sum({unscaled('value', 6)})", 'count(*)', 6, 2), 2)} AS mean_value
FROM staged WHERE frequency IN ('MONTHLY', 'QUARTERLY')
GROUP BY country_code, source, series_code, period_year"""

SERIES_GROWTH_SQL = f"""WITH {_STAGED},
g AS (SELECT *, lag(value) OVER (PARTITION BY country_code, source, series_code ORDER BY period_date, value) AS prev_value
      FROM staged)
SELECT country_code, source, series_code, period_date, value, prev_value,
       CAST(value - prev_value AS DECIMAL(21,6)) AS change,
       {percent_sql('value - prev_value', 'prev_value', 6)} AS growth_pct
FROM g"""

ROLLING_MEANS_SQL = f"""WITH {_STAGED},
g AS (SELECT *, sum({unscaled('value', 6)}) OVER w AS s3, count(value) OVER w AS n3 FROM staged
      WINDOW w AS (PARTITION BY country_code, source, series_code ORDER BY period_date, value
                   ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT country_code, source, series_code, period_date, value,
       {as_decimal(round_div('s3', 'n3'), 6)} AS rolling_mean_3
FROM g"""

LATEST_VALUES_SQL = f"""WITH {_STAGED},
r AS (SELECT *, row_number() OVER (PARTITION BY country_code, source, series_code ORDER BY period_date DESC, value DESC) AS rn,
             count(*) OVER (PARTITION BY country_code, source, series_code) AS rows
      FROM staged)
SELECT a.country_code, a.source, a.series_code, a.period_date AS latest_period, a.value AS latest_value,
       b.period_date AS prev_period, b.value AS prev_value, CAST(a.value - b.value AS DECIMAL(21,6)) AS change, a.rows
FROM r a LEFT JOIN r b ON a.country_code = b.country_code AND a.source = b.source AND a.series_code = b.series_code
                       AND b.rn = 2
WHERE a.rn = 1"""

SERIES_GAPS_SQL = f"""WITH {_STAGED},
aligned AS (
  SELECT country_code, source, series_code, frequency,
         CAST(date_trunc(CASE frequency WHEN 'ANNUAL' THEN 'year' WHEN 'QUARTERLY' THEN 'quarter' ELSE 'month' END,
                         period_date) AS DATE) AS period,
         CASE frequency WHEN 'ANNUAL' THEN 12 WHEN 'QUARTERLY' THEN 3 ELSE 1 END AS step
  FROM staged WHERE frequency IN ('MONTHLY', 'QUARTERLY', 'ANNUAL')),
observed AS (SELECT DISTINCT country_code, source, series_code, frequency, period FROM aligned),
spans AS (SELECT country_code, source, series_code, frequency, min(period) AS first_period, max(period) AS last_period,
                 min(step) AS step FROM aligned GROUP BY ALL),
expected AS (
  SELECT country_code, source, series_code, frequency,
         CAST(unnest(generate_series(CAST(first_period AS TIMESTAMP), CAST(last_period AS TIMESTAMP),
                                     to_months(step))) AS DATE) AS period
  FROM spans),
missing AS (
  SELECT e.country_code, e.source, e.series_code, e.frequency, count(*) AS missing_periods, min(e.period) AS first_missing
  FROM expected e ANTI JOIN observed o USING (country_code, source, series_code, frequency, period) GROUP BY ALL),
counts AS (SELECT country_code, source, series_code, frequency, count(*) AS observed_periods FROM observed GROUP BY ALL)
SELECT s.country_code, s.source, s.series_code, s.frequency, s.first_period, s.last_period, c.observed_periods,
       coalesce(m.missing_periods, 0) AS missing_periods, m.first_missing
FROM spans s JOIN counts c USING (country_code, source, series_code, frequency)
LEFT JOIN missing m USING (country_code, source, series_code, frequency)"""
