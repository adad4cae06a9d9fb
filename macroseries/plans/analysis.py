"""Analyses on top of the staged series and the marts: monthly remittances and their forecast,
destinations, quarterly unemployment, reconciled sources and correlations.

Every step first reduces a series to one row per period, so the windows that follow hold one
entity's periods and do not grow with the number of stored rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.functions.exact_sql import as_decimal, percent_sql, round_div, unscaled
from macroseries.functions.numeric import exact_percent, percent_change
from macroseries.operators.staging import stg_economic_indicators, stg_ofw_remittances
from macroseries.plans.marts import economic_dashboard_table
from macroseries.plans.series import STG_ECONOMIC_INDICATORS_SQL, STG_OFW_REMITTANCES_SQL
from macroseries.schemas import (
    ALL_DESTINATIONS,
    CPI_INFLATION_CODE,
    RAW_INDICATORS,
    RAW_REMITTANCES,
    UNEMPLOYMENT_CODE,
    WB_INFLATION_CODE,
)
from macroseries.sources.cubes import latest_usable_data, quarterly_values
from macroseries.sources.tables import new_run_folder, read_table, write_table

QUARTERLY_UNEMPLOYMENT_CODE = "LFS_UNEMP_RATE"

CORRELATED_MEASURES = (
    "gdp_usd_bn", "gdp_growth_pct", "gdp_per_capita_usd", "avg_inflation_pct", "remittance_usd_bn",
    "remittance_pct_gdp", "remittance_yoy_pct",
)

FORECAST_MONTHS = 36
BACKTEST_MONTHS = 12
FEWEST_MONTHS = 36


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _month_date(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def _monthly_rows(raw_remittances: DataFrame) -> DataFrame:
    """Staged monthly rows of the central bank that have an amount."""
    stored = raw_remittances.where((F.col("source") == "BSP") & (F.col("frequency") == "MONTHLY")
                                   & F.col("remittance_usd").isNotNull())
    return stg_ofw_remittances(stored)


def monthly_amounts(raw_remittances: DataFrame) -> DataFrame:
    """One remittance total per entity and calendar month (``month`` counts months); of several
    rows the latest loaded counts, then the highest id."""
    return (_monthly_rows(raw_remittances).where(F.col("country_destination") == ALL_DESTINATIONS)
            .groupBy("country_code", _month_number(F.col("period_date")).alias("month"))
            .agg(F.max_by("remittance_usd", F.struct("loaded_at", "id")).alias("remittance_usd")))


def monthly_remittance_trend(raw_remittances: DataFrame) -> DataFrame:
    """Monthly remittances with growth on the year, centred 12-month trend and seasonal adjustment.

    Months are matched by calendar, so a gap leaves the figures that need it null.
    """
    by_month = Window.partitionBy("country_code").orderBy("month")

    def at(offset):
        return F.max("remittance_usd").over(by_month.rangeBetween(offset, offset))

    around = by_month.rangeBetween(-6, 6)
    inner = F.sum("remittance_usd").over(by_month.rangeBetween(-5, 5))
    monthly = monthly_amounts(raw_remittances).select(
        "*", at(-12).alias("year_before"),
        # 24 times the trend, which is exact in decimals.
        F.when(F.count("remittance_usd").over(around) == 13, inner * 2 + at(-6) + at(6)).alias("trend_24"),
    )
    trend = F.col("trend_24").cast("double") / 24
    offset = F.sum(F.col("remittance_usd") * 24 - F.col("trend_24")).cast("double") / (24 * F.count("trend_24"))
    per_entity = Window.partitionBy("country_code")
    seasonal = (
        monthly.where(F.col("trend_24").isNotNull())
        .groupBy("country_code", (F.col("month") % 12).alias("season")).agg(offset.alias("offset"))
        .select("country_code", "season", (F.col("offset") - F.avg("offset").over(per_entity)).alias("seasonal_usd"),
                F.count("offset").over(per_entity).alias("seasons"))
        .where(F.col("seasons") == 12)
    )
    return (
        monthly.withColumn("season", F.col("month") % 12).join(seasonal, ["country_code", "season"], "left")
        .select(
            "country_code", _month_date(F.col("month")).alias("period_date"), "remittance_usd",
            percent_change(F.col("remittance_usd") - F.col("year_before"), F.col("year_before")).alias("yoy_pct"),
            trend.alias("trend_usd"), "seasonal_usd",
            (F.col("remittance_usd").cast("double") - F.col("seasonal_usd")).alias("adjusted_usd"),
        )
    )


def forecast_remittances(raw_remittances: DataFrame) -> DataFrame:
    """Monthly remittances forecast from two origins: the last month of each entity, three years
    ahead, and the month a year before it, one year ahead, as a backtest.

    A forecast repeats the latest amount of its calendar month known at the origin, moved on by half
    the growth between the last two years of observations. Entities with fewer than 36 months
    up to the earlier origin have no forecast.
    """
    monthly = monthly_amounts(raw_remittances)
    last = F.max("month").over(Window.partitionBy("country_code"))
    origins = F.array(
        F.struct(F.col("last").alias("origin"), F.lit(FORECAST_MONTHS).alias("horizon")),
        F.struct((F.col("last") - BACKTEST_MONTHS).alias("origin"), F.lit(BACKTEST_MONTHS).alias("horizon")),
    )
    known = (monthly.withColumn("last", last).withColumn("o", F.explode(origins))
             .select("country_code", "o.origin", "o.horizon", "last", "month", "remittance_usd")
             .where(F.col("month") <= F.col("origin")))
    age = F.col("origin") - F.col("month")
    amount = F.col("remittance_usd").cast("double")
    # One small map per entity and origin: the latest amount of each of the twelve calendar months.
    per_season = known.groupBy("country_code", "origin", "horizon", (F.col("month") % 12).alias("season")).agg(
        F.max("month").alias("month"), F.max_by(amount, "month").alias("amount"),
        F.sum(F.when(age < 12, F.col("remittance_usd"))).alias("recent"), F.count(F.when(age < 12, 1)).alias("n_recent"),
        F.sum(F.when((age >= 12) & (age < 24), F.col("remittance_usd"))).alias("before"),
        F.count(F.when((age >= 12) & (age < 24), 1)).alias("n_before"),
        F.count(F.when(F.col("month") <= F.col("last") - BACKTEST_MONTHS, 1)).alias("months"),
    )
    models = per_season.groupBy("country_code", "origin", "horizon").agg(
        F.map_from_entries(F.collect_list(F.struct("season", F.struct("month", "amount")))).alias("seasons"),
        F.max_by("amount", "month").alias("latest"),
        F.try_divide(F.sum("recent"), F.sum("n_recent")).cast("double").alias("recent"),
        F.try_divide(F.sum("before"), F.sum("n_before")).cast("double").alias("before"),
        F.sum("months").alias("months"),
    ).where(F.col("months") >= FEWEST_MONTHS)
    growth = F.coalesce((F.col("recent") - F.col("before")) / 2, F.lit(0.0))
    ahead = models.select("*", F.explode(F.sequence(F.lit(1), F.col("horizon"))).alias("step")).withColumn(
        "month", F.col("origin") + F.col("step")).withColumn("base", F.col("seasons")[F.col("month") % 12])
    years = (F.col("month") - F.coalesce(F.col("base.month"), F.col("origin"))) / 12
    forecast = F.coalesce(F.col("base.amount"), F.col("latest")) + growth * years
    return ahead.select("country_code", _month_date(F.col("origin")).alias("origin"),
                        _month_date(F.col("month")).alias("period_date"),
                        F.greatest(forecast, F.lit(0.0)).alias("forecast_usd"))


def remittance_destinations(raw_remittances: DataFrame) -> DataFrame:
    """Yearly remittances per destination of each entity, with share of the year and growth."""
    yearly = (
        _monthly_rows(raw_remittances).where(F.col("country_destination") != ALL_DESTINATIONS)
        .groupBy("country_code", "period_year", "country_destination", "period_month")
        .agg(F.sum("remittance_usd").alias("usd"))
        .groupBy("country_code", "period_year", "country_destination")
        .agg(F.count("period_month").alias("months"), F.sum("usd").cast("decimal(30,2)").alias("remittance_usd"))
    )
    usd = F.col("remittance_usd")
    of_year = F.sum("remittance_usd").over(Window.partitionBy("country_code", "period_year"))
    year_before = F.max("remittance_usd").over(
        Window.partitionBy("country_code", "country_destination").orderBy("period_year").rangeBetween(-1, -1))
    return yearly.withColumn("of_year", of_year).withColumn("year_before", year_before).select(
        "country_code", "period_year", "country_destination", "months", "remittance_usd",
        exact_percent(usd, F.col("of_year")).alias("share_pct"),
        exact_percent(usd - F.col("year_before"), F.col("year_before")).alias("yoy_pct"),
    )


def reconcile_sources(raw_indicators: DataFrame, raw_remittances: DataFrame) -> DataFrame:
    """Published annual figures against the same figures built from complete years of national data:
    remittances as sums of months, inflation as means of months, unemployment as means of quarters."""
    def side(staged, measure, source, period, value="value"):
        return staged.where(F.col("source") == source).select(
            "country_code", F.lit(measure).alias("measure"), "period_year", period.alias("period"),
            F.col(value).cast("decimal(24,6)").alias("value"), "loaded_at", "id")

    whole_year, month, quarter = F.lit(0), F.col("period_month"), F.col("period_quarter")
    indicators = stg_economic_indicators(raw_indicators)
    totals = stg_ofw_remittances(raw_remittances.where(F.col("remittance_usd").isNotNull())).where(
        F.col("country_destination") == ALL_DESTINATIONS)

    def series(code):
        return indicators.where(F.col("series_code") == code)

    parts = [
        side(totals.where("frequency = 'ANNUAL'"), "remittances", "WORLD_BANK", whole_year, "remittance_usd"),
        side(totals.where("frequency = 'MONTHLY'"), "remittances", "BSP", month, "remittance_usd"),
        side(series(WB_INFLATION_CODE), "inflation", "WORLD_BANK", whole_year),
        side(series(CPI_INFLATION_CODE), "inflation", "PSA", month),
        side(series(UNEMPLOYMENT_CODE), "unemployment", "WORLD_BANK", whole_year),
        side(series(QUARTERLY_UNEMPLOYMENT_CODE), "unemployment", "PSA", quarter),
    ]
    figures = parts[0]
    for part in parts[1:]:
        figures = figures.unionByName(part)
    per_period = figures.groupBy("country_code", "measure", "period_year", "period").agg(
        F.max_by("value", F.struct("loaded_at", "id")).alias("value"))
    national = F.when(F.col("period") > 0, F.col("value"))
    years = per_period.groupBy("country_code", "measure", "period_year").agg(
        F.max(F.when(F.col("period") == 0, F.col("value"))).alias("annual_value"),
        F.count(national).alias("periods"), F.sum(national).alias("total"))
    needed = F.when(F.col("measure") == "unemployment", 4).otherwise(12)
    mean = F.round(F.col("total") / F.col("periods").cast("decimal(2,0)"), 6)
    combined = F.when(F.col("measure") == "remittances", F.col("total")).otherwise(mean).cast("decimal(24,6)")
    complete = years.where(F.col("annual_value").isNotNull() & (F.col("periods") == needed))
    return complete.select("country_code", "measure", "period_year", "annual_value", combined.alias("combined_value")
                           ).withColumn("difference", F.col("combined_value") - F.col("annual_value"))


def measure_correlations(dashboard: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of headline measures per entity, over the years that have both.

    Null with fewer than two such years, or when a measure does not vary in them.
    """
    pairs = F.array(*[
        F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"),
                 F.when(F.col(b).isNotNull(), F.col(a).cast("double")).alias("a"),
                 F.when(F.col(a).isNotNull(), F.col(b).cast("double")).alias("b"))
        for a, b in combinations(CORRELATED_MEASURES, 2)
    ])
    long = dashboard.select("country_code", F.explode(pairs).alias("p")).select("country_code", "p.*")
    stats = long.groupBy("country_code", "measure_a", "measure_b").agg(
        F.count("a").alias("years"), F.covar_pop("a", "b").alias("together"),
        F.stddev_pop("a").alias("spread_a"), F.stddev_pop("b").alias("spread_b"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("varies"),
    )
    ratio = F.try_divide(F.col("together"), F.col("spread_a") * F.col("spread_b"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))
    return stats.select("country_code", "measure_a", "measure_b", "years",
                        F.when(F.col("varies") & ratio.isNotNull(), bounded).alias("correlation"))


def quarterly_unemployment_trend(responses: DataFrame) -> DataFrame:
    """Quarterly unemployment of each entity's latest cube, with the change from its previous quarter."""
    cubes = latest_usable_data(responses.where(F.col("series_code") == QUARTERLY_UNEMPLOYMENT_CODE))
    before = F.lag("value").over(Window.partitionBy("country_code").orderBy("period_date"))
    return quarterly_values(cubes).withColumn("before", before).select(
        "country_code", "period_date", F.year("period_date").alias("period_year"),
        F.quarter("period_date").alias("period_quarter"), F.col("value").alias("unemployment_pct"),
        F.col("before").alias("prev_unemployment_pct"), (F.col("value") - F.col("before")).alias("change_points"))


# ---- jobs over a folder of stored tables -------------------------------------------------


def _published(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    written = write_table(table, f"{new_run_folder(spark, name)}/{name}")
    written.createOrReplaceTempView(name)
    return written


def monthly_remittance_trend_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the monthly remittance trend from the stored raw remittances and return it."""
    raw = read_table(spark, tables_dir, RAW_REMITTANCES)
    return _published(spark, monthly_remittance_trend(raw), "monthly_remittance_trend")


def quarterly_unemployment_trend_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarterly unemployment trend from the stored cubes and return it."""
    responses = read_table(spark, tables_dir, "cube_responses")
    return _published(spark, quarterly_unemployment_trend(responses), "quarterly_unemployment_trend")


def remittance_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast and backtest of each entity's monthly remittances."""
    return forecast_remittances(read_table(spark, tables_dir, RAW_REMITTANCES))


def destination_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly amount, share and growth per destination of each entity."""
    return remittance_destinations(read_table(spark, tables_dir, RAW_REMITTANCES))


def reconciled_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published annual figures beside those built from national data."""
    return reconcile_sources(read_table(spark, tables_dir, RAW_INDICATORS), read_table(spark, tables_dir, RAW_REMITTANCES))


def indicator_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlations between the headline measures of each entity's dashboard."""
    return measure_correlations(economic_dashboard_table(spark, tables_dir))


# ---- reference SQL ---------------------------------------------------------------------------

_MONTHS = f"""staged AS ({STG_OFW_REMITTANCES_SQL}),
months AS (
  SELECT country_code, period_year * 12 + period_month - 1 AS m, arg_max(remittance_usd, (loaded_at, id)) AS usd
  FROM staged WHERE source = 'BSP' AND frequency = 'MONTHLY' AND country_destination = 'ALL' AND remittance_usd IS NOT NULL
  GROUP BY ALL)"""

MONTHLY_REMITTANCE_TREND_SQL = f"""WITH {_MONTHS},
trends AS (
  SELECT a.country_code, a.m,
         sum(CASE WHEN abs(b.m - a.m) = 6 THEN b.usd ELSE 2 * b.usd END)::DOUBLE / 24 AS trend_usd
  FROM months a JOIN months b ON a.country_code = b.country_code AND b.m BETWEEN a.m - 6 AND a.m + 6
  GROUP BY ALL HAVING count(*) = 13),
offsets AS (SELECT country_code, m % 12 AS season, avg(usd::DOUBLE - trend_usd) AS off
            FROM months JOIN trends USING (country_code, m) GROUP BY ALL),
levels AS (SELECT country_code, avg(off) AS level FROM offsets GROUP BY ALL HAVING count(*) = 12)
SELECT a.country_code, make_date((a.m // 12)::INT, (a.m % 12 + 1)::INT, 1) AS period_date, a.usd AS remittance_usd,
       {percent_sql('a.usd - y.usd', 'y.usd', 2)} AS yoy_pct, t.trend_usd,
       o.off - l.level AS seasonal_usd, a.usd::DOUBLE - (o.off - l.level) AS adjusted_usd
FROM months a LEFT JOIN months y ON y.country_code = a.country_code AND y.m = a.m - 12
LEFT JOIN trends t ON t.country_code = a.country_code AND t.m = a.m
LEFT JOIN levels l ON l.country_code = a.country_code
LEFT JOIN offsets o ON o.country_code = a.country_code AND o.season = a.m % 12"""

REMITTANCE_DESTINATIONS_SQL = f"""WITH staged AS ({STG_OFW_REMITTANCES_SQL}),
years AS (
  SELECT country_code, period_year, country_destination, count(DISTINCT period_month) AS months,
         CAST(sum(remittance_usd) AS DECIMAL(30,2)) AS usd
  FROM staged WHERE source = 'BSP' AND frequency = 'MONTHLY' AND country_destination <> 'ALL' AND remittance_usd IS NOT NULL
  GROUP BY ALL),
totals AS (SELECT country_code, period_year, sum(usd) AS total FROM years GROUP BY ALL)
SELECT a.country_code, a.period_year, a.country_destination, a.months, a.usd AS remittance_usd,
       {percent_sql('a.usd', 't.total', 2)} AS share_pct, {percent_sql('a.usd - b.usd', 'b.usd', 2)} AS yoy_pct
FROM years a JOIN totals t USING (country_code, period_year)
LEFT JOIN years b ON b.country_code = a.country_code AND b.country_destination = a.country_destination
                 AND b.period_year = a.period_year - 1"""

RECONCILE_SOURCES_SQL = f"""WITH ind AS ({STG_ECONOMIC_INDICATORS_SQL}), rem AS ({STG_OFW_REMITTANCES_SQL}),
figures AS (
  SELECT country_code, period_year, CASE WHEN series_code LIKE '%CPI%' THEN 'inflation' ELSE 'unemployment' END AS measure,
         CASE WHEN source = 'WORLD_BANK' THEN 0 WHEN series_code LIKE 'CPI%' THEN period_month ELSE period_quarter END AS p,
         CAST(value AS DECIMAL(24,6)) AS v, loaded_at, id
  FROM ind WHERE (source, series_code) IN (('WORLD_BANK', 'FP.CPI.TOTL.ZG'), ('PSA', 'CPI_YOY_CHANGE'),
                                           ('WORLD_BANK', 'SL.UEM.TOTL.ZS'), ('PSA', 'LFS_UNEMP_RATE'))
  UNION ALL
  SELECT country_code, period_year, 'remittances', CASE WHEN source = 'BSP' THEN period_month ELSE 0 END,
         CAST(remittance_usd AS DECIMAL(24,6)), loaded_at, id
  FROM rem WHERE country_destination = 'ALL' AND remittance_usd IS NOT NULL
             AND (source, frequency) IN (('WORLD_BANK', 'ANNUAL'), ('BSP', 'MONTHLY'))),
periods AS (SELECT country_code, measure, period_year, p, arg_max(v, (loaded_at, id)) AS v FROM figures GROUP BY ALL),
years AS (SELECT country_code, measure, period_year, max(v) FILTER (p = 0) AS annual_value,
                 count(*) FILTER (p > 0) AS n, sum(v) FILTER (p > 0) AS total FROM periods GROUP BY ALL),
built AS (SELECT *, {as_decimal(round_div(unscaled('total', 6), "CASE measure WHEN 'remittances' THEN 1 ELSE n END"), 6, 24)}
                 AS combined_value
          FROM years WHERE annual_value IS NOT NULL AND n = CASE measure WHEN 'unemployment' THEN 4 ELSE 12 END)
SELECT country_code, measure, period_year, annual_value, combined_value, combined_value - annual_value AS difference
FROM built"""
