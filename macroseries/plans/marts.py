"""The four trend tables and the jobs that rebuild them.

Every mart is keyed by entity and period. Joins match on ``(country_code, period)``
and every window is partitioned by ``country_code``, so entities never affect each
other and the work spreads across the cluster by entity. Per entity a mart holds
one row per year or month, so no window partition grows with the data volume.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.functions.exact_sql import as_decimal, as_double, billions_sql, mean_sql, percent_sql, round_div, unscaled
from macroseries.functions.numeric import percent_change, percent_share, to_billions
from macroseries.operators.quality import watch_nulls
from macroseries.operators.staging import staged_series, stg_economic_indicators, stg_ofw_remittances
from macroseries.operators.timeseries import select_annual_totals, side_by_side
from macroseries.schemas import (
    CPI_INDEX_CODE,
    CPI_INFLATION_CODE,
    GDP_GROWTH_CODE,
    GDP_LEVEL_CODE,
    GDP_PER_CAPITA_CODE,
    RAW_INDICATORS,
    RAW_REMITTANCES,
    RAW_TABLES,
    WB_INFLATION_CODE,
)
from macroseries.sources.store import TableStore
from macroseries.sources.tables import new_run_folder, read_table, write_table

log = logging.getLogger(__name__)

ENTITY = "country_code"
# Columns that may not be null, by mart.
REQUIRED = {
    "gdp_trend": ("period_year", "gdp_usd_bn"),
    "cpi_trend": ("period_date", "period_year"),
    "remittance_trend": ("period_year", "remittance_usd"),
    "economic_dashboard": ("period_year",),
}
MART_NAMES = ("gdp_trend", "cpi_trend", "remittance_trend", "economic_dashboard")

DASHBOARD_COLUMNS = (
    "country_code", "period_year", "gdp_usd_bn", "gdp_growth_pct", "gdp_per_capita_usd", "avg_cpi_index",
    "avg_inflation_pct", "remittance_usd_bn", "remittance_pct_gdp", "remittance_yoy_pct",
    "remit_to_gdp_pct_computed",
)


def _staged_source(raw_indicators: DataFrame, source: str) -> DataFrame:
    # The source filter is on a stored column, so it reaches the Parquet scan.
    return staged_series(raw_indicators.where(F.col("source") == source))


def gdp_trend(raw_indicators: DataFrame) -> DataFrame:
    """Annual GDP level per entity with published growth, per-capita value and computed change."""
    codes = {"level": GDP_LEVEL_CODE, "growth": GDP_GROWTH_CODE, "per_capita": GDP_PER_CAPITA_CODE}
    wide = side_by_side(_staged_source(raw_indicators, "WORLD_BANK"), "WORLD_BANK", codes, "period_year")
    wide = wide.where(F.col("level").isNotNull()).select(
        ENTITY, "period_year", "level.period_date", F.col("level.value").alias("gdp_usd"),
        F.col("growth.value").alias("gdp_growth_pct"), F.col("per_capita.value").alias("gdp_per_capita_usd"))
    by_year = Window.partitionBy(ENTITY).orderBy("period_year", "period_date", "gdp_growth_pct", "gdp_per_capita_usd")
    with_prev = wide.withColumn("prev_gdp_usd", F.lag("gdp_usd").over(by_year))
    change = F.col("gdp_usd") - F.col("prev_gdp_usd")
    return with_prev.select(
        ENTITY,
        F.col("period_year").cast("int").alias("period_year"),
        "period_date",
        "gdp_usd",
        to_billions(F.col("gdp_usd")).alias("gdp_usd_bn"),
        "gdp_growth_pct",
        "gdp_per_capita_usd",
        "prev_gdp_usd",
        change.cast("decimal(21,6)").alias("gdp_yoy_change_usd"),
        percent_change(change, F.col("prev_gdp_usd")).alias("gdp_yoy_pct_computed"),
    )


def cpi_trend(raw_indicators: DataFrame) -> DataFrame:
    """Monthly price index and inflation per entity, with the year's annual inflation and
    month-on-month change of the index."""
    codes = {"index": CPI_INDEX_CODE, "inflation": CPI_INFLATION_CODE}
    monthly = side_by_side(_staged_source(raw_indicators, "PSA"), "PSA", codes, "period_date").select(
        ENTITY, "period_date", F.year("period_date").alias("period_year"), F.col("index.value").alias("cpi_index"),
        F.col("inflation.value").alias("inflation_pct"))
    annual = _staged_source(raw_indicators, "WORLD_BANK").where(F.col("series_code") == WB_INFLATION_CODE)
    annual = annual.select(ENTITY, "period_year", F.col("value").alias("inflation_pct_wb"))
    wide = monthly.join(annual, [ENTITY, "period_year"], "left")
    by_month = Window.partitionBy(ENTITY).orderBy("period_date", "cpi_index", "inflation_pct", "inflation_pct_wb")
    with_prev = wide.withColumn("prev_cpi_index", F.lag("cpi_index").over(by_month))
    change = F.col("cpi_index") - F.col("prev_cpi_index")
    return with_prev.select(
        ENTITY,
        "period_date",
        F.col("period_year").cast("int").alias("period_year"),
        F.month("period_date").alias("period_month"),
        "cpi_index",
        "inflation_pct",
        "inflation_pct_wb",
        F.date_format("period_date", "yyyy-MM").alias("period_label"),
        "prev_cpi_index",
        change.cast("decimal(21,6)").alias("cpi_mom_change"),
        percent_change(change, F.col("prev_cpi_index")).alias("cpi_mom_pct"),
    )


def remittance_trend(raw_remittances: DataFrame) -> DataFrame:
    """Annual remittance totals per entity with growth and a three-row trailing mean.

    Rows are ordered by year, then source, so two annual sources in one year are two rows.
    """
    annual = select_annual_totals(stg_ofw_remittances(raw_remittances)).withColumn(
        "period_label", F.date_format("period_date", "yyyy-MM")
    )
    by_year = Window.partitionBy(ENTITY).orderBy("period_year", "source", "period_date", "remittance_usd")
    trailing = by_year.rowsBetween(-2, 0)
    with_prev = annual.select(
        "*",
        F.lag("remittance_usd").over(by_year).alias("prev_remittance_usd"),
        to_billions(F.avg("remittance_usd").over(trailing)).alias("remittance_3yr_avg_bn"),
    )
    change = F.col("remittance_usd") - F.col("prev_remittance_usd")
    return with_prev.select(
        ENTITY,
        F.col("period_year").cast("int").alias("period_year"),
        "period_date",
        "source",
        "remittance_usd",
        "remittance_usd_bn",
        "remittance_pct_gdp",
        "ofw_count",
        "period_label",
        "prev_remittance_usd",
        "remittance_3yr_avg_bn",
        change.cast("decimal(21,2)").alias("remittance_yoy_change_usd"),
        percent_change(change, F.col("prev_remittance_usd")).alias("remittance_yoy_pct"),
    )


def annual_prices(cpi: DataFrame) -> DataFrame:
    """Yearly means over months that have an index; inflation averages its non-null months."""
    return (
        cpi.where(F.col("cpi_index").isNotNull())
        .groupBy(ENTITY, "period_year")
        .agg(
            F.round(F.avg("cpi_index"), 2).cast("double").alias("avg_cpi_index"),
            F.round(F.avg("inflation_pct"), 2).cast("double").alias("avg_inflation_pct"),
        )
    )


def _dashboard_parts(gdp: DataFrame, cpi: DataFrame, remittances: DataFrame):
    g = gdp.select(ENTITY, "period_year", "gdp_usd_bn", "gdp_growth_pct", "gdp_per_capita_usd")
    p = annual_prices(cpi)
    r = remittances.select(ENTITY, "period_year", "remittance_usd_bn", "remittance_pct_gdp", "remittance_yoy_pct")
    return g, p, r


def _with_share(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "remit_to_gdp_pct_computed", percent_share(F.col("remittance_usd_bn"), F.col("gdp_usd_bn"))
    ).select(*DASHBOARD_COLUMNS)


def economic_dashboard(gdp: DataFrame, cpi: DataFrame, remittances: DataFrame) -> DataFrame:
    """One wide row per entity and year present in any part, matched on the coalesced year."""
    g, p, r = _dashboard_parts(gdp, cpi, remittances)
    wide = g.join(p, [ENTITY, "period_year"], "full").join(r, [ENTITY, "period_year"], "full")
    return _with_share(wide)


def economic_dashboard_anchor_join(gdp: DataFrame, cpi: DataFrame, remittances: DataFrame) -> DataFrame:
    """The wide table with both outer joins matched on the GDP year only.

    A year with prices and remittances but no GDP then splits into two rows, one per part.
    """
    g, p, r = _dashboard_parts(gdp, cpi, remittances)
    g = g.select(F.col(ENTITY).alias("g_cc"), F.col("period_year").alias("g_year"), *g.columns[2:])
    p = p.select(F.col(ENTITY).alias("p_cc"), F.col("period_year").alias("p_year"), *p.columns[2:])
    r = r.select(F.col(ENTITY).alias("r_cc"), F.col("period_year").alias("r_year"), *r.columns[2:])
    first = g.join(p, (F.col("g_cc") == F.col("p_cc")) & (F.col("g_year") == F.col("p_year")), "full")
    first = first.withColumn("gp_cc", F.coalesce("g_cc", "p_cc"))
    both = first.join(r, (F.col("gp_cc") == F.col("r_cc")) & (F.col("g_year") == F.col("r_year")), "full")
    out = both.withColumn(ENTITY, F.coalesce("gp_cc", "r_cc")).withColumn(
        "period_year", F.coalesce("g_year", "p_year", "r_year")
    )
    return _with_share(out.where(F.col("period_year").isNotNull()))


@dataclass
class Marts:
    """The four mart tables of one refresh, and the nulls of their required columns where this run has written them."""

    gdp_trend: DataFrame
    cpi_trend: DataFrame
    remittance_trend: DataFrame
    economic_dashboard: DataFrame
    nulls: dict[str, dict[str, int]] = field(default_factory=dict)

    def items(self):
        return [(name, getattr(self, name)) for name in MART_NAMES]


def publish_staging(raw_indicators: DataFrame, raw_remittances: DataFrame) -> None:
    """Publish the two staging views in the session catalog."""
    stg_economic_indicators(raw_indicators).createOrReplaceTempView("stg_economic_indicators")
    stg_ofw_remittances(raw_remittances).createOrReplaceTempView("stg_ofw_remittances")


def build_marts(raw_indicators: DataFrame, raw_remittances: DataFrame, folder: str | None = None,
                store: TableStore | None = None) -> Marts:
    """Build the four marts; with ``folder`` or ``store``, write each there and continue from what was written.

    The dashboard is built from the three written trend tables, after them.
    """
    nulls = {}

    def kept(mart: DataFrame, name: str) -> DataFrame:
        if store is None and folder is None:
            return mart
        watch, seen = watch_nulls(REQUIRED[name])
        mart = store.write_mart(mart, name, watch=watch) if store is not None else write_table(watch(mart), f"{folder}/{name}")
        nulls[name] = seen.get
        return mart

    gdp = kept(gdp_trend(raw_indicators), "gdp_trend")
    cpi = kept(cpi_trend(raw_indicators), "cpi_trend")
    rem = kept(remittance_trend(raw_remittances), "remittance_trend")
    marts = Marts(gdp, cpi, rem, kept(economic_dashboard(gdp, cpi, rem), "economic_dashboard"), nulls)
    for name, df in marts.items():
        df.createOrReplaceTempView(name)
    return marts


def marts_of(spark: SparkSession, tables: str | TableStore, folder: str | None = None) -> Marts:
    """The marts of ``tables``: as stored in a ``TableStore``, or built from the raw tables in a folder and, with
    ``folder``, written there. A store without marts gives a warning and empty ones."""
    if not isinstance(tables, TableStore):
        return build_marts(*_raw(spark, tables), folder)
    found = {name: tables.mart(name) for name in MART_NAMES}
    if any(mart is None for mart in found.values()):
        log.warning("the store %s has no marts yet; refresh them first", tables.root)
        empty = [spark.createDataFrame([], RAW_TABLES[name].columns) for name in (RAW_INDICATORS, RAW_REMITTANCES)]
        return Marts(**dict(build_marts(*empty).items()))
    return Marts(**found)


def refresh_marts(spark: SparkSession, raw_indicators: DataFrame, raw_remittances: DataFrame,
                  folder: str | None = None, store: TableStore | None = None) -> tuple[Marts, DataFrame]:
    """Publish staging, rebuild and write the four marts, and report rows written per mart."""
    publish_staging(raw_indicators, raw_remittances)
    marts = build_marts(raw_indicators, raw_remittances, folder or new_run_folder(spark, "marts"), store)
    counts = [(name, df.count()) for name, df in marts.items()]
    report = spark.createDataFrame(counts, "mart string, rows bigint")
    return marts, report


# ---- jobs over a folder of stored tables -------------------------------------------------


def _raw(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, RAW_INDICATORS), read_table(spark, tables_dir, RAW_REMITTANCES)


def gdp_trend_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the GDP trend table from the stored raw indicators and return it."""
    raw_ind, _ = _raw(spark, tables_dir)
    return write_table(gdp_trend(raw_ind), f"{new_run_folder(spark, 'gdp_trend')}/gdp_trend")


def cpi_trend_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the price trend table from the stored raw indicators and return it."""
    raw_ind, _ = _raw(spark, tables_dir)
    return write_table(cpi_trend(raw_ind), f"{new_run_folder(spark, 'cpi_trend')}/cpi_trend")


def remittance_trend_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the remittance trend table from the stored raw remittances and return it."""
    _, raw_rem = _raw(spark, tables_dir)
    return write_table(remittance_trend(raw_rem), f"{new_run_folder(spark, 'remittance_trend')}/remittance_trend")


def economic_dashboard_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three trend tables, then the wide dashboard table from them, and return it."""
    raw_ind, raw_rem = _raw(spark, tables_dir)
    return build_marts(raw_ind, raw_rem, new_run_folder(spark, "economic_dashboard")).economic_dashboard


def economic_dashboard_anchor_join_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard table with outer joins anchored on the GDP year."""
    raw_ind, raw_rem = _raw(spark, tables_dir)
    return economic_dashboard_anchor_join(gdp_trend(raw_ind), cpi_trend(raw_ind), remittance_trend(raw_rem))


def refresh_marts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild staging and all four marts from the stored raw tables; rows written per mart."""
    raw_ind, raw_rem = _raw(spark, tables_dir)
    return refresh_marts(spark, raw_ind, raw_rem)[1]


# ---- reference SQL: what each mart returns, in portable SQL over the raw tables -------------

_STAGED_SERIES_SQL = """
  SELECT CASE WHEN trim(country_code) = '' OR country_code IS NULL THEN 'PH' ELSE trim(country_code) END AS country_code,
         source, upper(trim(series_code)) AS series_code, period_date,
         CAST(year(period_date) AS INTEGER) AS period_year, value
  FROM raw_indicators WHERE value IS NOT NULL"""

_GDP_TREND_BODY = f"""
staged AS ({_STAGED_SERIES_SQL}),
lvl AS (SELECT country_code, period_year, period_date, value AS gdp_usd FROM staged
        WHERE source = 'WORLD_BANK' AND series_code = 'NY.GDP.MKTP.CD'),
gr AS (SELECT country_code, period_year, value AS gdp_growth_pct FROM staged
       WHERE source = 'WORLD_BANK' AND series_code = 'NY.GDP.MKTP.KD.ZG'),
pc AS (SELECT country_code, period_year, value AS gdp_per_capita_usd FROM staged
       WHERE source = 'WORLD_BANK' AND series_code = 'NY.GDP.PCAP.CD'),
gdp_wide AS (SELECT * FROM lvl LEFT JOIN gr USING (country_code, period_year) LEFT JOIN pc USING (country_code, period_year)),
gdp_lag AS (SELECT *, lag(gdp_usd) OVER (PARTITION BY country_code ORDER BY period_year, period_date,
                 gdp_growth_pct NULLS FIRST, gdp_per_capita_usd NULLS FIRST) AS prev_gdp_usd FROM gdp_wide),
gdp_trend AS (
  SELECT country_code, period_year, period_date, gdp_usd,
         {billions_sql('gdp_usd', 6)} AS gdp_usd_bn,
         gdp_growth_pct, gdp_per_capita_usd, prev_gdp_usd,
         CAST(gdp_usd - prev_gdp_usd AS DECIMAL(21,6)) AS gdp_yoy_change_usd,
         {percent_sql('gdp_usd - prev_gdp_usd', 'prev_gdp_usd', 6)} AS gdp_yoy_pct_computed
  FROM gdp_lag)"""

_CPI_TREND_BODY = f"""
cpi_staged AS ({_STAGED_SERIES_SQL}),
idx AS (SELECT country_code, period_date, value AS cpi_index FROM cpi_staged
        WHERE source = 'PSA' AND series_code = 'CPI_ALL_ITEMS'),
infl AS (SELECT country_code, period_date, value AS inflation_pct FROM cpi_staged
         WHERE source = 'PSA' AND series_code = 'CPI_YOY_CHANGE'),
wb AS (SELECT country_code, period_year, value AS inflation_pct_wb FROM cpi_staged
       WHERE source = 'WORLD_BANK' AND series_code = 'FP.CPI.TOTL.ZG'),
monthly AS (SELECT *, CAST(year(period_date) AS INTEGER) AS period_year FROM idx FULL JOIN infl USING (country_code, period_date)),
cpi_wide AS (SELECT * FROM monthly LEFT JOIN wb USING (country_code, period_year)),
cpi_lag AS (SELECT *, lag(cpi_index) OVER (PARTITION BY country_code ORDER BY period_date, cpi_index NULLS FIRST,
                 inflation_pct NULLS FIRST, inflation_pct_wb NULLS FIRST) AS prev_cpi_index FROM cpi_wide),
cpi_trend AS (
  SELECT country_code, period_date, period_year, CAST(month(period_date) AS INTEGER) AS period_month,
         cpi_index, inflation_pct, inflation_pct_wb, strftime(period_date, '%Y-%m') AS period_label,
         prev_cpi_index, CAST(cpi_index - prev_cpi_index AS DECIMAL(21,6)) AS cpi_mom_change,
         {percent_sql('cpi_index - prev_cpi_index', 'prev_cpi_index', 6)} AS cpi_mom_pct
  FROM cpi_lag)"""

_REMITTANCE_TREND_BODY = f"""
rem_staged AS (
  SELECT CASE WHEN trim(country_code) = '' OR country_code IS NULL THEN 'PH' ELSE trim(country_code) END AS country_code,
         CASE WHEN trim(country_destination) = '' OR country_destination IS NULL THEN 'ALL'
              ELSE trim(country_destination) END AS country_destination,
         source, frequency, period_date, CAST(year(period_date) AS INTEGER) AS period_year,
         remittance_usd, remittance_pct_gdp, ofw_count
  FROM raw_remittances WHERE remittance_usd IS NOT NULL OR remittance_pct_gdp IS NOT NULL),
annual AS (SELECT * FROM rem_staged WHERE country_destination = 'ALL' AND frequency = 'ANNUAL'),
rem_w AS (
  SELECT *,
    lag(remittance_usd) OVER w AS prev_remittance_usd,
    sum({unscaled('remittance_usd', 2)}) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS usd_cents_3,
    count(remittance_usd) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS usd_n_3
  FROM annual
  WINDOW w AS (PARTITION BY country_code ORDER BY period_year, source, period_date, remittance_usd NULLS FIRST)),
remittance_trend AS (
  SELECT country_code, period_year, period_date, source, remittance_usd,
         {billions_sql('remittance_usd', 2)} AS remittance_usd_bn,
         remittance_pct_gdp, ofw_count, strftime(period_date, '%Y-%m') AS period_label, prev_remittance_usd,
         {as_decimal(round_div('usd_cents_3', 'usd_n_3 * 100000000'), 3)} AS remittance_3yr_avg_bn,
         CAST(remittance_usd - prev_remittance_usd AS DECIMAL(21,2)) AS remittance_yoy_change_usd,
         {percent_sql('remittance_usd - prev_remittance_usd', 'prev_remittance_usd', 2)} AS remittance_yoy_pct
  FROM rem_w)"""

_DASHBOARD_BODY = f"""
{_GDP_TREND_BODY},
{_CPI_TREND_BODY},
{_REMITTANCE_TREND_BODY},
prices AS (
  SELECT country_code, period_year,
         {as_double(mean_sql(f"sum({unscaled('cpi_index', 6)})", 'count(cpi_index)', 6, 2), 2)} AS avg_cpi_index,
         {as_double(mean_sql(f"sum({unscaled('inflation_pct', 6)})", 'count(inflation_pct)', 6, 2), 2)} AS avg_inflation_pct
  FROM cpi_trend WHERE cpi_index IS NOT NULL GROUP BY country_code, period_year),
g AS (SELECT country_code, period_year, gdp_usd_bn, gdp_growth_pct, gdp_per_capita_usd FROM gdp_trend),
r AS (SELECT country_code, period_year, remittance_usd_bn, remittance_pct_gdp, remittance_yoy_pct FROM remittance_trend)"""

_SHARE_SQL = percent_sql("remittance_usd_bn", "gdp_usd_bn", 3)
_DASHBOARD_SELECT = f"""country_code, period_year, gdp_usd_bn, gdp_growth_pct, gdp_per_capita_usd, avg_cpi_index,
       avg_inflation_pct, remittance_usd_bn, remittance_pct_gdp, remittance_yoy_pct,
       {_SHARE_SQL} AS remit_to_gdp_pct_computed"""

GDP_TREND_SQL = f"WITH {_GDP_TREND_BODY}\nSELECT * FROM gdp_trend"
CPI_TREND_SQL = f"WITH {_CPI_TREND_BODY}\nSELECT * FROM cpi_trend"
REMITTANCE_TREND_SQL = f"WITH {_REMITTANCE_TREND_BODY}\nSELECT * FROM remittance_trend"
ECONOMIC_DASHBOARD_SQL = f"""WITH {_DASHBOARD_BODY},
dash AS (SELECT * FROM g FULL JOIN prices USING (country_code, period_year) FULL JOIN r USING (country_code, period_year))
SELECT {_DASHBOARD_SELECT} FROM dash"""
ECONOMIC_DASHBOARD_ANCHOR_JOIN_SQL = f"""WITH {_DASHBOARD_BODY},
gp AS (SELECT coalesce(g.country_code, prices.country_code) AS gp_cc, g.period_year AS g_year,
              prices.period_year AS p_year, g.gdp_usd_bn, g.gdp_growth_pct, g.gdp_per_capita_usd,
              prices.avg_cpi_index, prices.avg_inflation_pct
       FROM g FULL JOIN prices ON g.country_code = prices.country_code AND g.period_year = prices.period_year),
dash AS (SELECT coalesce(gp.gp_cc, r.country_code) AS country_code,
                coalesce(gp.g_year, gp.p_year, r.period_year) AS period_year,
                gdp_usd_bn, gdp_growth_pct, gdp_per_capita_usd, avg_cpi_index, avg_inflation_pct,
                remittance_usd_bn, remittance_pct_gdp, remittance_yoy_pct
         FROM gp FULL JOIN r ON gp.gp_cc = r.country_code AND gp.g_year = r.period_year)
SELECT {_DASHBOARD_SELECT} FROM dash WHERE period_year IS NOT NULL"""
REFRESH_MARTS_SQL = f"""WITH {_DASHBOARD_BODY},
dash AS (SELECT * FROM g FULL JOIN prices USING (country_code, period_year) FULL JOIN r USING (country_code, period_year))
SELECT 'gdp_trend' AS mart, count(*) AS rows FROM gdp_trend
UNION ALL SELECT 'cpi_trend', count(*) FROM cpi_trend
UNION ALL SELECT 'remittance_trend', count(*) FROM remittance_trend
UNION ALL SELECT 'economic_dashboard', count(*) FROM dash"""
