"""Batch jobs over delivered records: parse, validate, report, and merge into the raw tables.

A delivery file carries records as text. The jobs here collapse exact repeated rows,
validate every row, quarantine rejected rows with their reasons, keep the latest
revision of each key (by delivery time, then batch, then line) and merge the winners
into the stored table. A re-run over the same inputs writes the same table.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.functions.exact_sql import (
    as_double,
    is_number_sql,
    number_sql,
    period_sql,
    round_div,
    strip_sql,
)
from macroseries.functions.parse import parse_number, parse_period
from macroseries.functions.text import normalize_code
from macroseries.operators.merge import latest_per_key
from macroseries.operators.staging import staged_country
from macroseries.operators.validate import (
    DELIVERY_ORDER,
    conformed_indicators,
    conformed_remittances,
    distinct_deliveries,
    validation_report,
    with_indicator_checks,
    with_remittance_checks,
)
from macroseries.schemas import (
    INDICATOR_KEY,
    RAW_INDICATORS,
    RAW_REMITTANCES,
    REMITTANCE_KEY,
)
from macroseries.sources.store import TableStore
from macroseries.sources.tables import new_run_folder, read_table, write_table

INDICATOR_DELIVERIES = "indicator_deliveries"
REMITTANCE_DELIVERIES = "remittance_deliveries"


def latest_arrival(df: DataFrame, column: str) -> _dt.datetime:
    """The newest arrival time in an input, used as the default load time of a run."""
    value = df.agg(F.max(column)).first()[0]
    return value or _dt.datetime(1970, 1, 1)


@dataclass
class UpsertResult:
    """What one merge of deliveries produced."""

    table: DataFrame
    input_rows: int
    rejected: DataFrame
    entities: DataFrame  # country_code of every entity, as staged, that a valid delivery touched


def latest_indicator_records(checked: DataFrame, load_time) -> DataFrame:
    """The latest valid revision of every key among checked indicator deliveries, stamped with the load time."""
    winners = latest_per_key(conformed_indicators(checked).drop("delivery_id"), INDICATOR_KEY, DELIVERY_ORDER)
    return winners.withColumn("loaded_at", F.lit(load_time).cast("timestamp")).drop(*DELIVERY_ORDER)


def latest_remittance_records(checked: DataFrame, load_time) -> DataFrame:
    """The latest valid revision of every key among checked remittance deliveries, stamped with the load time."""
    winners = latest_per_key(conformed_remittances(checked).drop("delivery_id"), REMITTANCE_KEY, DELIVERY_ORDER)
    return winners.withColumn("loaded_at", F.lit(load_time).cast("timestamp")).drop(*DELIVERY_ORDER)


_PARSED = ("_code", "_period_date", "_value", "_usd", "_pct", "_count", "_country")


def _upsert_job(spark, tables_dir, delivery_table, raw_table, checks, latest, load_time, store):
    deliveries = read_table(spark, tables_dir, delivery_table)
    folder = new_run_folder(spark, f"upsert_{delivery_table}")
    store = store or TableStore(spark, folder, tables_dir)
    load_time = load_time or latest_arrival(deliveries, "delivered_at")
    # Parse and validate once; both the quarantine and the merge read the written result.
    checked = write_table(checks(deliveries), f"{folder}/checked_{delivery_table}")
    rejected = checked.where(F.size("errors") > 0).dropDuplicates(["delivery_id"]).drop(
        *[c for c in _PARSED if c in checked.columns])
    rejected = write_table(rejected, f"{folder}/rejected_{delivery_table}")
    entities = checked.where(F.size("errors") == 0).select(staged_country(F.col("_country")).alias("country_code"))
    return UpsertResult(store.upsert(raw_table, latest(checked, load_time)), checked.count(), rejected, entities.distinct())


def upsert_indicator_deliveries(spark: SparkSession, tables_dir: str, load_time=None,
                                store: TableStore | None = None) -> UpsertResult:
    """Validate indicator deliveries, quarantine rejects and merge the latest revisions into the
    raw_indicators of ``store`` (a new store for this run when none is given)."""
    return _upsert_job(spark, tables_dir, INDICATOR_DELIVERIES, RAW_INDICATORS,
                       with_indicator_checks, latest_indicator_records, load_time, store)


def upsert_remittance_deliveries(spark: SparkSession, tables_dir: str, load_time=None,
                                 store: TableStore | None = None) -> UpsertResult:
    """Validate remittance deliveries, quarantine rejects and merge the latest revisions into the
    raw_remittances of ``store`` (a new store for this run when none is given)."""
    return _upsert_job(spark, tables_dir, REMITTANCE_DELIVERIES, RAW_REMITTANCES,
                       with_remittance_checks, latest_remittance_records, load_time, store)


def upserted_raw_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw indicator table after merging all indicator deliveries."""
    return upsert_indicator_deliveries(spark, tables_dir).table


def upserted_raw_remittances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw remittance table after merging all remittance deliveries."""
    return upsert_remittance_deliveries(spark, tables_dir).table


# ---- per-delivery reports ----------------------------------------------------------------


def normalized_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery's series code stripped of edge white space of every kind and upper-cased."""
    d = distinct_deliveries(read_table(spark, tables_dir, INDICATOR_DELIVERIES))
    return d.select("delivery_id", normalize_code(F.col("series_code")).alias("series_code"))


def parsed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery's value text as ``decimal(20,6)`` with an overflow flag."""
    d = distinct_deliveries(read_table(spark, tables_dir, INDICATOR_DELIVERIES))
    value, overflow = parse_number(F.col("value"), 20, 6)
    return d.select("delivery_id", value.alias("value"), overflow.alias("overflow"))


def parsed_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period text of both delivery tables as the period's first day, or null."""
    parts = []
    for name in (INDICATOR_DELIVERIES, REMITTANCE_DELIVERIES):
        d = distinct_deliveries(read_table(spark, tables_dir, name).select("delivery_id", "period"))
        parts.append(d.select(F.lit(name).alias("table_name"), "delivery_id",
                              parse_period(F.col("period")).alias("period_date")))
    return parts[0].unionByName(parts[1])


def validated_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(delivery_id, valid, errors)`` for every distinct indicator delivery."""
    d = distinct_deliveries(read_table(spark, tables_dir, INDICATOR_DELIVERIES))
    return validation_report(with_indicator_checks(d))


def validated_remittances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(delivery_id, valid, errors)`` for every distinct remittance delivery."""
    d = distinct_deliveries(read_table(spark, tables_dir, REMITTANCE_DELIVERIES))
    return validation_report(with_remittance_checks(d))


def conformed_indicator_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid indicator deliveries as records of the raw table's schema (one per delivery)."""
    d = distinct_deliveries(read_table(spark, tables_dir, INDICATOR_DELIVERIES))
    return conformed_indicators(with_indicator_checks(d)).drop(*DELIVERY_ORDER)


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected delivery rows per table, batch and reason, with the batch's size and first arrival.

    Each row contributes one marker entry for its batch plus one entry per error, so a single
    aggregation (validation runs once) yields both the reason counts and the batch totals;
    a window over the few aggregated rows of each batch then attaches the totals.
    """
    marker = "\u0000batch"
    per_batch = Window.partitionBy("batch_id")
    parts = []
    for name, checks in ((INDICATOR_DELIVERIES, with_indicator_checks), (REMITTANCE_DELIVERIES, with_remittance_checks)):
        checked = checks(distinct_deliveries(read_table(spark, tables_dir, name)))
        counted = (
            checked.select("batch_id", "delivered_at",
                           F.explode(F.concat(F.array(F.lit(marker)), F.col("errors"))).alias("reason"))
            .groupBy("batch_id", "reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("delivered_at").alias("first_at"))
        )
        is_total = F.col("reason") == marker
        parts.append(
            counted.select(
                F.lit(name).alias("table_name"), "batch_id", "reason", "rows",
                F.max(F.when(is_total, F.col("rows"))).over(per_batch).alias("batch_rows"),
                F.min("first_at").over(per_batch).alias("delivered_at"),
            ).where(~is_total)
        )
    return parts[0].unionByName(parts[1])


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per indicator key: how many valid deliveries, when, and how the value moved from the
    first revision to the winning one."""
    d = distinct_deliveries(read_table(spark, tables_dir, INDICATOR_DELIVERIES))
    valid = conformed_indicators(with_indicator_checks(d))
    order = F.struct(*[F.col(c) for c in DELIVERY_ORDER])
    row = F.struct(F.col("delivered_at").alias("at"), F.col("value").alias("v"))
    agg = valid.groupBy(*INDICATOR_KEY).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by(row, order).alias("first"),
        F.max_by(row, order).alias("last"),
    )
    return agg.select(
        *INDICATOR_KEY, "deliveries",
        F.col("first.at").alias("first_at"), F.col("last.at").alias("last_at"),
        F.col("first.v").alias("first_value"), F.col("last.v").alias("last_value"),
        (F.col("last.v") - F.col("first.v")).cast("decimal(21,6)").alias("change"),
    )


def release_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timeliness of indicator feeds: per entity and series, how many days after the start of
    their period the valid deliveries arrived (fewest, most and mean, to one place)."""
    d = distinct_deliveries(read_table(spark, tables_dir, INDICATOR_DELIVERIES))
    valid = conformed_indicators(with_indicator_checks(d))
    lag = F.datediff(F.to_date("delivered_at"), F.col("period_date"))
    mean = F.round(F.sum(lag).cast("decimal(38,0)") / F.count(F.lit(1)), 1).cast("double")
    return valid.groupBy("country_code", "source", "series_code").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(lag).alias("min_lag_days"),
        F.max(lag).alias("max_lag_days"),
        mean.alias("mean_lag_days"),
    )


def indicator_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value each indicator key has had in the deliveries, with the times it was valid from and to.

    Of deliveries at one time the last counts. A key's revisions pass through a window in delivery
    order, which streams them and holds one row at a time.
    """
    valid = conformed_indicators(with_indicator_checks(distinct_deliveries(
        read_table(spark, tables_dir, INDICATOR_DELIVERIES))))
    states = valid.groupBy(*INDICATOR_KEY, "delivered_at").agg(
        F.max_by(F.struct("value"), F.struct("batch_id", "line_no", "delivery_id")).alias("state"))
    in_order = Window.partitionBy(*INDICATOR_KEY).orderBy("delivered_at")
    changes = states.withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changes.select(
        *INDICATOR_KEY, F.row_number().over(in_order).alias("version"), F.col("state.value").alias("value"),
        F.col("delivered_at").alias("valid_from"), F.lead("delivered_at").over(in_order).alias("valid_to"))


# ---- reference SQL ---------------------------------------------------------------------------

_IND_VALUE, _IND_OVERFLOW = number_sql("value", 20, 6)
_USD_VALUE, _USD_OVERFLOW = number_sql("remittance_usd", 20, 2)
_PCT_VALUE, _PCT_OVERFLOW = number_sql("remittance_pct_gdp", 10, 4)
_COUNT_TEXT = strip_sql("ofw_count")
_COUNT = f"(CASE WHEN regexp_matches({_COUNT_TEXT}, '^[+-]?[0-9]+$') THEN TRY_CAST({_COUNT_TEXT} AS INTEGER) END)"

_CHECKED_INDICATORS = f"""
ind_d AS (SELECT DISTINCT * FROM indicator_deliveries),
ind_chk AS (
  SELECT *, upper({strip_sql('series_code')}) AS n_code, {period_sql('period')} AS n_period,
         {_IND_VALUE} AS n_value, coalesce(country_code, 'PH') AS n_country,
         list_filter([
           CASE WHEN NOT coalesce(source IN ('PSA', 'BSP', 'WORLD_BANK'), false) THEN 'source' END,
           CASE WHEN series_code IS NULL THEN 'series_code' END,
           CASE WHEN series_name IS NULL THEN 'series_name' END,
           CASE WHEN {period_sql('period')} IS NULL THEN 'period' END,
           CASE WHEN NOT coalesce(frequency IN ('MONTHLY', 'QUARTERLY', 'ANNUAL'), false) THEN 'frequency' END,
           CASE WHEN {_IND_OVERFLOW} THEN 'value' END,
           CASE WHEN length(coalesce(country_code, 'PH')) > 3 THEN 'country_code' END
         ], lambda x: x IS NOT NULL) AS errors
  FROM ind_d)"""

_CHECKED_REMITTANCES = f"""
rem_d AS (SELECT DISTINCT * FROM remittance_deliveries),
rem_chk AS (
  SELECT *, {period_sql('period')} AS n_period, {_USD_VALUE} AS n_usd, {_PCT_VALUE} AS n_pct, {_COUNT} AS n_count,
         coalesce(country_code, 'PH') AS n_country,
         list_filter([
           CASE WHEN NOT coalesce(source IN ('PSA', 'BSP', 'WORLD_BANK'), false) THEN 'source' END,
           CASE WHEN {period_sql('period')} IS NULL THEN 'period' END,
           CASE WHEN NOT coalesce(frequency IN ('MONTHLY', 'QUARTERLY', 'ANNUAL'), false) THEN 'frequency' END,
           CASE WHEN {_USD_OVERFLOW} THEN 'remittance_usd' END,
           CASE WHEN {_PCT_OVERFLOW} THEN 'remittance_pct_gdp' END,
           CASE WHEN NOT {is_number_sql('remittance_usd')} AND NOT {is_number_sql('remittance_pct_gdp')} THEN 'measures' END,
           CASE WHEN ofw_count IS NOT NULL AND {_COUNT} IS NULL THEN 'ofw_count' END,
           CASE WHEN length(coalesce(country_code, 'PH')) > 3 THEN 'country_code' END
         ], lambda x: x IS NOT NULL) AS errors
  FROM rem_d)"""

NORMALIZED_CODES_SQL = f"""SELECT DISTINCT delivery_id, upper({strip_sql('series_code')}) AS series_code
FROM indicator_deliveries"""

PARSED_VALUES_SQL = f"""SELECT DISTINCT delivery_id, {_IND_VALUE} AS value, {_IND_OVERFLOW} AS overflow
FROM indicator_deliveries"""

PARSED_PERIODS_SQL = f"""SELECT DISTINCT 'indicator_deliveries' AS table_name, delivery_id, {period_sql('period')} AS period_date
FROM indicator_deliveries
UNION ALL
SELECT DISTINCT 'remittance_deliveries', delivery_id, {period_sql('period')} FROM remittance_deliveries"""

VALIDATED_INDICATORS_SQL = f"""WITH {_CHECKED_INDICATORS}
SELECT delivery_id, len(errors) = 0 AS valid, errors FROM ind_chk"""

VALIDATED_REMITTANCES_SQL = f"""WITH {_CHECKED_REMITTANCES}
SELECT delivery_id, len(errors) = 0 AS valid, errors FROM rem_chk"""

_CONFORMED_INDICATORS = f"""{_CHECKED_INDICATORS},
ind_ok AS (
  SELECT delivery_id, source, n_code AS series_code, series_name, n_period AS period_date, frequency,
         n_value AS value, coalesce(unit, '') AS unit, n_country AS country_code, notes,
         delivered_at, batch_id, line_no
  FROM ind_chk WHERE len(errors) = 0)"""

CONFORMED_INDICATOR_RECORDS_SQL = f"""WITH {_CONFORMED_INDICATORS}
SELECT delivery_id, source, series_code, series_name, period_date, frequency, value, unit, country_code, notes
FROM ind_ok"""

REJECTION_SUMMARY_SQL = f"""WITH {_CHECKED_INDICATORS}, {_CHECKED_REMITTANCES},
checked AS (
  SELECT 'indicator_deliveries' AS table_name, batch_id, delivered_at, errors FROM ind_chk
  UNION ALL SELECT 'remittance_deliveries', batch_id, delivered_at, errors FROM rem_chk),
batches AS (SELECT table_name, batch_id, count(*) AS batch_rows, min(delivered_at) AS delivered_at
            FROM checked GROUP BY table_name, batch_id),
reasons AS (SELECT table_name, batch_id, reason, count(*) AS rows
            FROM (SELECT table_name, batch_id, unnest(errors) AS reason FROM checked) GROUP BY ALL)
SELECT r.table_name, r.batch_id, r.reason, r.rows, b.batch_rows, b.delivered_at
FROM reasons r JOIN batches b USING (table_name, batch_id)"""

REVISION_HISTORY_SQL = f"""WITH {_CONFORMED_INDICATORS},
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY source, series_code, period_date, country_code
                               ORDER BY delivered_at, batch_id, line_no) AS rn_first,
            row_number() OVER (PARTITION BY source, series_code, period_date, country_code
                               ORDER BY delivered_at DESC, batch_id DESC, line_no DESC) AS rn_last,
            count(*) OVER (PARTITION BY source, series_code, period_date, country_code) AS deliveries
  FROM ind_ok)
SELECT f.source, f.series_code, f.period_date, f.country_code, f.deliveries,
       f.delivered_at AS first_at, l.delivered_at AS last_at, f.value AS first_value, l.value AS last_value,
       CAST(l.value - f.value AS DECIMAL(21,6)) AS change
FROM ordered f JOIN ordered l USING (source, series_code, period_date, country_code)
WHERE f.rn_first = 1 AND l.rn_last = 1"""

# New rows are numbered on from the largest stored id, in the order of their keys.
_IND_ID = """(SELECT max(id) FROM raw_indicators) + row_number() OVER (
         PARTITION BY r.stored ORDER BY w.source, w.series_code, w.period_date, w.country_code)"""

UPSERTED_RAW_INDICATORS_SQL = f"""WITH {_CONFORMED_INDICATORS},
win AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY source, series_code, period_date, country_code
                               ORDER BY delivered_at DESC, batch_id DESC, line_no DESC) AS rn FROM ind_ok) WHERE rn = 1),
t AS (SELECT max(delivered_at) AS load_time FROM indicator_deliveries),
r AS (SELECT *, true AS stored FROM raw_indicators),
w AS (SELECT *, true AS delivered FROM win)
SELECT CASE WHEN r.stored THEN r.id ELSE {_IND_ID} END AS id,
       coalesce(r.source, w.source) AS source, coalesce(r.series_code, w.series_code) AS series_code,
       CASE WHEN w.delivered THEN w.series_name ELSE r.series_name END AS series_name,
       coalesce(r.period_date, w.period_date) AS period_date,
       CASE WHEN r.stored THEN r.frequency ELSE w.frequency END AS frequency,
       CASE WHEN w.delivered THEN w.value ELSE r.value END AS value,
       CASE WHEN w.delivered THEN w.unit ELSE r.unit END AS unit,
       coalesce(r.country_code, w.country_code) AS country_code,
       CASE WHEN w.delivered THEN w.notes ELSE r.notes END AS notes,
       CASE WHEN w.delivered THEN (SELECT load_time FROM t) ELSE r.loaded_at END AS loaded_at
FROM r FULL JOIN w ON r.source = w.source AND r.series_code = w.series_code
                   AND r.period_date = w.period_date AND r.country_code = w.country_code"""

_REM_ID = """(SELECT max(id) FROM raw_remittances) + row_number() OVER (
         PARTITION BY r.stored ORDER BY w.source, w.period_date, w.country_destination, w.country_code)"""

UPSERTED_RAW_REMITTANCES_SQL = f"""WITH {_CHECKED_REMITTANCES},
rem_ok AS (
  SELECT source, n_period AS period_date, frequency, n_usd AS remittance_usd, n_pct AS remittance_pct_gdp,
         coalesce(country_destination, 'ALL') AS country_destination, n_count AS ofw_count, notes,
         n_country AS country_code, delivered_at, batch_id, line_no
  FROM rem_chk WHERE len(errors) = 0),
win AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY source, period_date, country_destination, country_code
                               ORDER BY delivered_at DESC, batch_id DESC, line_no DESC) AS rn FROM rem_ok) WHERE rn = 1),
t AS (SELECT max(delivered_at) AS load_time FROM remittance_deliveries),
r AS (SELECT *, true AS stored FROM raw_remittances),
w AS (SELECT *, true AS delivered FROM win)
SELECT CASE WHEN r.stored THEN r.id ELSE {_REM_ID} END AS id,
       coalesce(r.source, w.source) AS source, coalesce(r.period_date, w.period_date) AS period_date,
       CASE WHEN r.stored THEN r.frequency ELSE w.frequency END AS frequency,
       CASE WHEN w.delivered THEN w.remittance_usd ELSE r.remittance_usd END AS remittance_usd,
       CASE WHEN w.delivered THEN w.remittance_pct_gdp ELSE r.remittance_pct_gdp END AS remittance_pct_gdp,
       coalesce(r.country_destination, w.country_destination) AS country_destination,
       CASE WHEN w.delivered THEN w.ofw_count ELSE r.ofw_count END AS ofw_count,
       CASE WHEN w.delivered THEN w.notes ELSE r.notes END AS notes,
       CASE WHEN w.delivered THEN (SELECT load_time FROM t) ELSE r.loaded_at END AS loaded_at,
       coalesce(r.country_code, w.country_code) AS country_code
FROM r FULL JOIN w ON r.source = w.source AND r.period_date = w.period_date
                   AND r.country_destination = w.country_destination AND r.country_code = w.country_code"""

RELEASE_LAG_SQL = f"""WITH {_CONFORMED_INDICATORS},
lags AS (SELECT country_code, source, series_code,
                CAST(date_diff('day', period_date, CAST(delivered_at AS DATE)) AS BIGINT) AS lag FROM ind_ok)
SELECT country_code, source, series_code, count(*) AS deliveries, CAST(min(lag) AS INTEGER) AS min_lag_days,
       CAST(max(lag) AS INTEGER) AS max_lag_days,
       {as_double(round_div('sum(lag) * 10', 'count(*)'), 1)} AS mean_lag_days
FROM lags GROUP BY country_code, source, series_code"""

INDICATOR_VERSIONS_SQL = f"""WITH {_CONFORMED_INDICATORS},
states AS (
  SELECT * FROM ind_ok QUALIFY row_number() OVER (PARTITION BY source, series_code, period_date, country_code, delivered_at
                                                  ORDER BY batch_id DESC, line_no DESC, delivery_id DESC) = 1),
marked AS (
  SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS starts FROM states
  WINDOW w AS (PARTITION BY source, series_code, period_date, country_code ORDER BY delivered_at))
SELECT source, series_code, period_date, country_code, CAST(row_number() OVER w AS INTEGER) AS version, value,
       delivered_at AS valid_from, lead(delivered_at) OVER w AS valid_to
FROM marked WHERE starts
WINDOW w AS (PARTITION BY source, series_code, period_date, country_code ORDER BY delivered_at)"""
