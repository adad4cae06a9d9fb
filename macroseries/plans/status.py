"""Status, quality and maintenance jobs over the raw tables, staging and marts.

``tables`` is a folder of stored tables or a ``TableStore``. A store's marts are read as they were last written;
over a folder they are built first. A store also keeps row counts and latest periods per series, which status jobs read
in place of its rows.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.operators import quality, staging
from macroseries.operators.tallies import tally
from macroseries.plans import marts as marts_plan
from macroseries.schemas import (
    FREQUENCIES,
    INDICATOR_KEY,
    INDICATOR_TYPES,
    RAW_INDICATOR_COLUMNS,
    RAW_INDICATORS,
    RAW_REMITTANCE_COLUMNS,
    RAW_REMITTANCES,
    RAW_TABLES,
    REMITTANCE_KEY,
    SOURCES,
)
from macroseries.sources.store import TableStore
from macroseries.sources.tables import new_run_folder, read_table, write_table

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = {
    RAW_INDICATORS: ("id", "source", "series_code", "series_name", "period_date", "frequency", "unit",
                     "country_code", "loaded_at"),
    RAW_REMITTANCES: ("id", "source", "period_date", "frequency", "country_destination", "loaded_at", "country_code"),
}


def _raw(spark, tables):
    if isinstance(tables, TableStore):
        return tables.raw(RAW_INDICATORS), tables.raw(RAW_REMITTANCES)
    return read_table(spark, tables, RAW_INDICATORS), read_table(spark, tables, RAW_REMITTANCES)


def raw_tallies(spark: SparkSession, tables: str | TableStore, name: str) -> DataFrame:
    """Row count and latest period per series of a raw table: as a store keeps them, else counted."""
    kept = tables.raw_tables[name].tallies() if isinstance(tables, TableStore) else None
    if kept is not None:
        return kept
    rows = tables.raw(name) if isinstance(tables, TableStore) else read_table(spark, tables, name)
    return tally(rows, RAW_TABLES[name].series)


def table_counts(spark: SparkSession, tables: str | TableStore) -> DataFrame:
    """Row counts of the two raw tables, rows with null measures included."""
    def rows(name: str) -> DataFrame:
        if isinstance(tables, TableStore):
            return raw_tallies(spark, tables, name).agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("rows"))
        return read_table(spark, tables, name).agg(F.count("*").alias("rows"))

    return quality.union_all([rows(name).select(F.lit(name).alias("table_name"), "rows") for name in RAW_TABLES])


def indicator_freshness(spark: SparkSession, tables: str | TableStore) -> DataFrame:
    """Latest period and row count per entity, series code and name, as stored."""
    return (raw_tallies(spark, tables, RAW_INDICATORS)
            .select("country_code", "series_code", "series_name", "latest_period", "row_count")
            .orderBy("country_code", "series_code"))


def remittance_freshness(spark: SparkSession, tables: str | TableStore) -> DataFrame:
    """Latest period and row count per entity, source and frequency, destinations included."""
    return (raw_tallies(spark, tables, RAW_REMITTANCES)
            .select("country_code", "source", "frequency", "latest_period", "row_count")
            .orderBy("country_code", "source"))


def raw_key_duplicates(spark: SparkSession, tables: str | TableStore) -> DataFrame:
    """Key values held by more than one raw row; empty when both keys hold."""
    ind, rem = _raw(spark, tables)
    return quality.key_duplicates(ind, RAW_INDICATORS, INDICATOR_KEY).unionByName(
        quality.key_duplicates(rem, RAW_REMITTANCES, REMITTANCE_KEY)
    )


def check_not_null(spark: SparkSession, tables: str | TableStore) -> DataFrame:
    """Null counts of every required raw column."""
    ind, rem = _raw(spark, tables)
    parts = [quality.not_null_failures(ind, RAW_INDICATORS, REQUIRED_COLUMNS[RAW_INDICATORS]),
             quality.not_null_failures(rem, RAW_REMITTANCES, REQUIRED_COLUMNS[RAW_REMITTANCES])]
    return quality.union_all(parts).select("table_name", "column_name", "failures", (F.col("failures") == 0).alias("passed"))


def check_accepted_values(spark: SparkSession, tables: str | TableStore) -> DataFrame:
    """Values outside the allowed sources, frequencies and indicator types, with row counts."""
    ind, rem = _raw(spark, tables)
    stg = staging.stg_economic_indicators(ind)
    return quality.union_all([
        quality.offending_values(ind, RAW_INDICATORS, "source", SOURCES),
        quality.offending_values(ind, RAW_INDICATORS, "frequency", FREQUENCIES),
        quality.offending_values(rem, RAW_REMITTANCES, "source", SOURCES),
        quality.offending_values(rem, RAW_REMITTANCES, "frequency", FREQUENCIES),
        quality.offending_values(stg, "stg_economic_indicators", "indicator_type", INDICATOR_TYPES),
    ])


def quality_checks(raw_ind: DataFrame, raw_rem: DataFrame, marts: marts_plan.Marts) -> DataFrame:
    """The 26 checks over raw tables, staging and marts, one row each."""
    stg_ind = staging.stg_economic_indicators(raw_ind)
    stg_rem = staging.stg_ofw_remittances(raw_rem)
    nn = quality.not_null_failures

    def mart_nulls(name: str) -> DataFrame:
        if name in marts.nulls:  # counted as the mart was written
            return quality.observed_failures(raw_ind.sparkSession, name, marts.nulls[name])
        return nn(getattr(marts, name), name, marts_plan.REQUIRED[name])

    parts = [
        nn(raw_ind, RAW_INDICATORS, ("source", "series_code", "period_date")),
        nn(raw_rem, RAW_REMITTANCES, ("source", "period_date", "country_destination")),
        nn(stg_ind, "stg_economic_indicators", ("series_code", "period_date", "value", "indicator_type", "country_code"),
           {"indicator_type": INDICATOR_TYPES}),
        nn(stg_rem, "stg_ofw_remittances", ("source", "period_date", "country_destination")),
        *map(mart_nulls, marts_plan.MART_NAMES),
        quality.unique_failures(marts.gdp_trend, "gdp_trend", "country_code", "period_year"),
        quality.unique_failures(marts.cpi_trend, "cpi_trend", "country_code", "period_date"),
        quality.unique_failures(marts.remittance_trend, "remittance_trend", "country_code", "period_year"),
        quality.unique_failures(marts.economic_dashboard, "economic_dashboard", "country_code", "period_year"),
    ]
    return quality.with_passed(quality.union_all(parts))


def warn_failures(report: DataFrame) -> DataFrame:
    """Log a warning per failed check; the run goes on."""
    for row in report.where(~F.col("passed")).select("table_name", "column_name", "check_name", "failures").collect():
        log.warning("check %s on %s.%s failed: %s", row.check_name, row.table_name, row.column_name, row.failures)
    return report


def quality_report(spark: SparkSession, tables: str | TableStore) -> DataFrame:
    """Run all 26 checks over the raw tables, staging and marts, and warn of those that fail."""
    ind, rem = _raw(spark, tables)
    folder = new_run_folder(spark, "quality_report")
    marts = marts_plan.marts_of(spark, tables, folder)
    return warn_failures(write_table(quality_checks(ind, rem, marts), f"{folder}/report"))


# ---- catalog maintenance ---------------------------------------------------------------------

RAW_DATABASE = "raw"


def ensure_tables(spark: SparkSession, warehouse: str, attach_from: str | None = None,
                  database: str = RAW_DATABASE) -> DataFrame:
    """Create the raw database and both raw tables when missing; existing tables are left alone.

    A missing table is created empty as a Parquet table under ``warehouse``, or, when
    ``attach_from`` holds a stored copy, over that copy. Files are ordered by the key on
    write, which stands in for the key indexes of a row store.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{warehouse}/{database}.db'")
    created = []
    for name, ddl in ((RAW_INDICATORS, RAW_INDICATOR_COLUMNS), (RAW_REMITTANCES, RAW_REMITTANCE_COLUMNS)):
        if spark.catalog.tableExists(f"{database}.{name}"):
            created.append((name, False))
            continue
        location = f"{warehouse}/{database}.db/{name}"
        if attach_from is not None:
            source = read_table(spark, attach_from, name)
            source.sortWithinPartitions(*(INDICATOR_KEY if name == RAW_INDICATORS else REMITTANCE_KEY)).write.parquet(location)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({ddl}) USING parquet LOCATION '{location}'")
        created.append((name, True))
    flags = spark.createDataFrame(created, "table_name string, created boolean")
    counts = quality.union_all([
        spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, _ in created
    ])
    return flags.join(counts, "table_name").select("table_name", "created", "rows")


def reset_raw(spark: SparkSession, confirm: bool = False, database: str = RAW_DATABASE) -> None:
    """Drop ``database`` with its raw tables. Refuses without ``confirm``.

    Spark removes the folder it created for the database, so every raw row is lost; the marts stay until rebuilt.
    """
    if not confirm:
        raise ValueError("reset_raw drops every raw table; call it with confirm=True")
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def _own_database() -> str:
    """A database name that no one else uses."""
    return f"{RAW_DATABASE}_{uuid.uuid4().hex[:12]}"


def ensured_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the raw tables in a new database over copies of the stored tables, then ensure them again:
    the second call finds them and leaves their rows alone."""
    folder, database = new_run_folder(spark, "ensure_tables"), _own_database()
    ensure_tables(spark, folder, attach_from=tables_dir, database=database)
    return ensure_tables(spark, folder, database=database)


def reset_and_recreate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attach copies of the raw tables in a new database, drop it, and recreate the tables empty: rows before
    and after per table. The session's own raw database is not touched."""
    folder, database = new_run_folder(spark, "reset_raw"), _own_database()
    before = ensure_tables(spark, folder, tables_dir, database).select("table_name", F.col("rows").alias("rows_before"))
    before = spark.createDataFrame(before.collect(), "table_name string, rows_before bigint")
    reset_raw(spark, confirm=True, database=database)
    after = ensure_tables(spark, f"{folder}/recreated", database=database)
    return before.join(after.select("table_name", F.col("rows").alias("rows_after")), "table_name")


# ---- ad-hoc reads ------------------------------------------------------------------------------

STATUS_QUERY = """SELECT country_code, series_code, series_name, max(period_date) AS latest_period, count(*) AS row_count
FROM raw_indicators GROUP BY country_code, series_code, series_name
ORDER BY country_code, series_code"""


def register_views(spark: SparkSession, raw_ind: DataFrame, raw_rem: DataFrame, marts: marts_plan.Marts | None = None) -> None:
    """Expose the raw tables, the staging views and (if given) the marts to SQL."""
    raw_ind.createOrReplaceTempView(RAW_INDICATORS)
    raw_rem.createOrReplaceTempView(RAW_REMITTANCES)
    marts_plan.publish_staging(raw_ind, raw_rem)
    if marts is not None:
        for name, df in marts.items():
            df.createOrReplaceTempView(name)


# What a read-only query may be made of. Everything else is refused: statements that write, define, set or run
# anything, scripts, and table functions.
QUERY_PARTS = {
    "Aggregate", "Deduplicate", "Distinct", "Except", "Filter", "Generate", "GlobalLimit", "Intersect", "Join",
    "LateralJoin", "LocalLimit", "LocalRelation", "Offset", "OneRowRelation", "PipeOperator", "Pivot", "Project",
    "Sample", "Sort", "SubqueryAlias", "Union", "UnresolvedHaving", "UnresolvedInlineTable", "UnresolvedRelation",
    "UnresolvedSubqueryColumnAliases", "UnresolvedWith",
}
# The built-in functions that reach outside the query, such as calls of any Java method, are in Spark's "misc" group.
REFUSED_FUNCTIONS = "misc_funcs"


def _items(sequence) -> list:
    """The elements of a JVM sequence."""
    return [sequence.apply(i) for i in range(sequence.size())]


def _refusal(spark: SparkSession, node) -> str | None:
    """What in a parsed plan or expression (a JVM object), at any depth, a read-only query may not have."""
    catalyst, classes = "org.apache.spark.sql.catalyst", node.getClass().getClassLoader()
    kind = node.getClass().getSimpleName()
    parts = _items(node.children())
    if classes.loadClass(f"{catalyst}.plans.logical.LogicalPlan").isInstance(node):
        if kind not in QUERY_PARTS:
            return kind
        if kind == "UnresolvedRelation":
            name = _items(node.multipartIdentifier())
            if len(name) > 1 and not spark.catalog.tableExists(".".join(f"`{n}`" for n in name)):
                return f"table {'.'.join(name)}"
        parts += [*_items(node.expressions()), *_items(node.innerChildren())]
    elif kind in ("UnresolvedFunction", "UnresolvedGenerator"):
        name = node.nameParts().mkString(".") if kind == "UnresolvedFunction" else node.name().funcName()
        functions = spark._jsparkSession.sessionState().catalog()
        identifier = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier(name)
        if not functions.functionExists(identifier):
            return f"function {name}"
        known = functions.lookupFunctionInfo(identifier)
        if known.getSource() != "built-in" or known.getGroup() == REFUSED_FUNCTIONS:
            return f"function {name}"
    elif classes.loadClass(f"{catalyst}.expressions.PlanExpression").isInstance(node):
        parts.append(node.plan())
    return next((found for part in parts if (found := _refusal(spark, part))), None)


def run_read_only(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """Run one query in Spark SQL. It may read registered tables and use Spark's own functions, but for those that
    reach outside the query; all else is refused, also inside subqueries."""
    try:
        refused = _refusal(spark, spark._jsparkSession.sessionState().sqlParser().parsePlan(query))
    except ParseException as exc:
        raise ValueError(f"only a single read-only query is accepted: {exc}") from exc
    if refused:
        raise ValueError(f"only a single read-only query is accepted; this one has {refused}")
    return spark.sql(query, args=args)


def adhoc_sql(spark: SparkSession, tables: str | TableStore, query: str = STATUS_QUERY) -> DataFrame:
    """Register the raw tables, staging views and marts, then run a user's read-only query."""
    ind, rem = _raw(spark, tables)
    register_views(spark, ind, rem, marts_plan.marts_of(spark, tables))
    return run_read_only(spark, query)


# ---- reference SQL ---------------------------------------------------------------------------

TABLE_COUNTS_SQL = """SELECT 'raw_indicators' AS table_name, count(*) AS rows FROM raw_indicators
UNION ALL SELECT 'raw_remittances', count(*) FROM raw_remittances"""

INDICATOR_FRESHNESS_SQL = STATUS_QUERY

REMITTANCE_FRESHNESS_SQL = """SELECT country_code, source, frequency, max(period_date) AS latest_period, count(*) AS row_count
FROM raw_remittances GROUP BY country_code, source, frequency
ORDER BY country_code, source"""

RAW_KEY_DUPLICATES_SQL = """SELECT 'raw_indicators' AS table_name,
  concat_ws('|', coalesce(source, ''), coalesce(series_code, ''), coalesce(CAST(period_date AS VARCHAR), ''),
            coalesce(country_code, '')) AS key_text, count(*) AS copies
FROM raw_indicators GROUP BY source, series_code, period_date, country_code HAVING count(*) > 1
UNION ALL
SELECT 'raw_remittances', concat_ws('|', coalesce(source, ''), coalesce(CAST(period_date AS VARCHAR), ''),
            coalesce(country_destination, ''), coalesce(country_code, '')), count(*)
FROM raw_remittances GROUP BY source, period_date, country_destination, country_code HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {t}"
    for t, cols in REQUIRED_COLUMNS.items() for c in cols
)

_TYPE_SQL = """CASE WHEN upper(series_code) LIKE '%GDP%' OR upper(series_code) IN ('NY.GDP.MKTP.CD', 'NY.GDP.MKTP.KD.ZG', 'NY.GDP.PCAP.CD') THEN 'gdp'
     WHEN upper(series_code) LIKE '%CPI%' OR upper(series_code) = 'FP.CPI.TOTL.ZG' THEN 'cpi'
     WHEN upper(series_code) LIKE '%UNEM%' OR upper(series_code) = 'SL.UEM.TOTL.ZS' THEN 'employment'
     ELSE 'other' END"""

CHECK_ACCEPTED_VALUES_SQL = f"""SELECT 'raw_indicators' AS table_name, 'source' AS column_name, source AS bad_value, count(*) AS rows
FROM raw_indicators WHERE source NOT IN ('PSA', 'BSP', 'WORLD_BANK') GROUP BY source
UNION ALL SELECT 'raw_indicators', 'frequency', frequency, count(*) FROM raw_indicators
  WHERE frequency NOT IN ('MONTHLY', 'QUARTERLY', 'ANNUAL') GROUP BY frequency
UNION ALL SELECT 'raw_remittances', 'source', source, count(*) FROM raw_remittances
  WHERE source NOT IN ('PSA', 'BSP', 'WORLD_BANK') GROUP BY source
UNION ALL SELECT 'raw_remittances', 'frequency', frequency, count(*) FROM raw_remittances
  WHERE frequency NOT IN ('MONTHLY', 'QUARTERLY', 'ANNUAL') GROUP BY frequency
UNION ALL SELECT 'stg_economic_indicators', 'indicator_type', t, count(*) FROM
  (SELECT {_TYPE_SQL} AS t FROM raw_indicators WHERE value IS NOT NULL)
  WHERE t NOT IN ('gdp', 'cpi', 'employment', 'other') GROUP BY t"""


def _not_null_sql(table_sql: str, table: str, columns) -> list[str]:
    return [f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'not_null' AS check_name, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {table_sql}" for c in columns]


def _unique_sql(table: str, key: str) -> str:
    return (f"SELECT '{table}', '{key}', 'unique', count(*) FROM (SELECT country_code, {key} FROM {table} "
            f"WHERE {key} IS NOT NULL GROUP BY country_code, {key} HAVING count(*) > 1)")


_STG_IND_SQL = f"""(SELECT upper(trim(series_code)) AS series_code, period_date, value, {_TYPE_SQL} AS indicator_type,
   CASE WHEN trim(country_code) = '' OR country_code IS NULL THEN 'PH' ELSE trim(country_code) END AS country_code
 FROM raw_indicators WHERE value IS NOT NULL)"""
_STG_REM_SQL = """(SELECT source, period_date,
   CASE WHEN trim(country_destination) = '' OR country_destination IS NULL THEN 'ALL' ELSE trim(country_destination) END
     AS country_destination
 FROM raw_remittances WHERE remittance_usd IS NOT NULL OR remittance_pct_gdp IS NOT NULL)"""

QUALITY_REPORT_SQL = f"""WITH {marts_plan._DASHBOARD_BODY},
economic_dashboard AS (SELECT * FROM g FULL JOIN prices USING (country_code, period_year) FULL JOIN r USING (country_code, period_year)),
checks AS (
{" UNION ALL ".join(
    _not_null_sql("raw_indicators", "raw_indicators", ("source", "series_code", "period_date"))
    + _not_null_sql("raw_remittances", "raw_remittances", ("source", "period_date", "country_destination"))
    + _not_null_sql(_STG_IND_SQL, "stg_economic_indicators", ("series_code", "period_date", "value", "indicator_type", "country_code"))
    + _not_null_sql(_STG_REM_SQL, "stg_ofw_remittances", ("source", "period_date", "country_destination"))
    + _not_null_sql("gdp_trend", "gdp_trend", ("period_year", "gdp_usd_bn"))
    + _not_null_sql("cpi_trend", "cpi_trend", ("period_date", "period_year"))
    + _not_null_sql("remittance_trend", "remittance_trend", ("period_year", "remittance_usd"))
    + _not_null_sql("economic_dashboard", "economic_dashboard", ("period_year",))
    + [_unique_sql("gdp_trend", "period_year"), _unique_sql("cpi_trend", "period_date"),
       _unique_sql("remittance_trend", "period_year"), _unique_sql("economic_dashboard", "period_year")]
    + [f"SELECT 'stg_economic_indicators', 'indicator_type', 'accepted_values', count(DISTINCT indicator_type) "
       f"FROM {_STG_IND_SQL} WHERE indicator_type NOT IN ('gdp', 'cpi', 'employment', 'other')"]
)})
SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM checks"""
