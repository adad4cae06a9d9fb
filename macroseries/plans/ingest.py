"""Ingest jobs: decode stored feed responses, attach the catalogue, and upsert into the raw tables.

Three feeds are read from their stored responses: pages of the indicator service
(annual indicators and the two remittance measures), statistical cubes (monthly and
quarterly indicators) and monthly remittance CSV files. A series that failed to fetch
yields no rows and the run goes on. Source is part of every raw key, so the feeds can
be merged in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.plans.deliveries import latest_arrival
from macroseries.schemas import (
    RAW_INDICATORS,
    RAW_REMITTANCES,
    REMITTANCE_CODES,
    REMITTANCE_PCT_CODE,
    REMITTANCE_USD_CODE,
)
from macroseries.sources import cubes, csv_lines, pages
from macroseries.sources.store import TableStore
from macroseries.sources.tables import new_run_folder, read_table, write_table

DEFAULT_START_YEAR = 2000
ALL_SOURCES = ("WORLD_BANK", "PSA", "BSP")


def _catalogue(spark, tables_dir, source):
    cat = read_table(spark, tables_dir, "series_catalogue").where(F.col("source") == source)
    return cat.select("series_code", "series_name", "unit", "frequency")


# ---- indicator pages ----------------------------------------------------------------------


def checked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored indicator pages, parsed and marked usable or not, without their text."""
    return pages.with_usability(read_table(spark, tables_dir, "indicator_pages")).drop("body")


def indicator_page_records(spark: SparkSession, tables_dir: str, start_year: int = DEFAULT_START_YEAR,
                           checked: DataFrame | None = None) -> DataFrame:
    """Annual indicator records from complete page series of catalogued, non-remittance codes.

    One row per series and year: a year fetched twice takes the latest fetch.
    """
    checked = checked if checked is not None else checked_pages(spark, tables_dir)
    cat = _catalogue(spark, tables_dir, "WORLD_BANK").where(~F.col("series_code").isin(*REMITTANCE_CODES))
    complete = pages.series_status(checked).where("complete").select(*pages.SERIES)
    pts = pages.points(checked, start_year).join(complete, list(pages.SERIES), "left_semi")
    per_year = pages.latest_point_per_year(pts)
    return per_year.join(cat, per_year.indicator_code == cat.series_code).select(
        F.lit("WORLD_BANK").alias("source"),
        "series_code", "series_name",
        F.make_date("year", F.lit(1), F.lit(1)).alias("period_date"),
        F.lit("ANNUAL").alias("frequency"),
        "value", "unit", "country_code",
        F.lit(None).cast("string").alias("notes"),
    )


def stamped(records: DataFrame, load_time) -> DataFrame:
    """Decoded feed records as a batch to upsert."""
    return records.withColumn("loaded_at", F.lit(load_time).cast("timestamp"))


def ingest_indicator_pages(spark: SparkSession, tables_dir: str, start_year: int = DEFAULT_START_YEAR,
                           load_time=None, store: TableStore | None = None) -> DataFrame:
    """Decode indicator pages, merge them into raw_indicators and write the new table."""
    folder = new_run_folder(spark, "ingest_indicator_pages")
    store = store or TableStore(spark, folder, tables_dir)
    feed = read_table(spark, tables_dir, "indicator_pages")
    load_time = load_time or latest_arrival(feed, "fetched_at")
    # Parse the pages once; records and outcomes read the written result.
    checked = write_table(checked_pages(spark, tables_dir), f"{folder}/checked_pages")
    records = indicator_page_records(spark, tables_dir, start_year, checked)
    write_table(paged_outcomes(spark, tables_dir, start_year, checked), f"{folder}/series_outcomes")
    return store.upsert(RAW_INDICATORS, stamped(records, load_time))


# ---- remittance pages ----------------------------------------------------------------------


def _measure(checked: DataFrame, code: str, precision: int, scale: int, start_year: int, name: str) -> DataFrame:
    pts = pages.points(checked.where(F.col("indicator_code") == code), start_year, precision, scale)
    return pages.latest_point_per_year(pts).select("country_code", F.col("year").alias("period_year"),
                                                    F.col("value").alias(name))


def remittance_measures(checked: DataFrame, start_year: int = DEFAULT_START_YEAR) -> DataFrame:
    """Dollar and percent-of-GDP measures per entity and year, either side possibly null."""
    usd = _measure(checked, REMITTANCE_USD_CODE, 20, 2, start_year, "remittance_usd")
    pct = _measure(checked, REMITTANCE_PCT_CODE, 10, 4, start_year, "remittance_pct_gdp")
    return usd.join(pct, ["country_code", "period_year"], "full")


def merge_remittance_measures(spark: SparkSession, tables_dir: str, start_year: int = DEFAULT_START_YEAR) -> DataFrame:
    """Join the paged remittance dollar and percent series per entity and year (failed series kept)."""
    checked = pages.with_usability(read_table(spark, tables_dir, "indicator_pages"))
    return remittance_measures(checked, start_year)


def period_spine(spark: SparkSession, tables_dir: str, start_year: int = DEFAULT_START_YEAR) -> DataFrame:
    """Distinct years per entity present in either paged remittance measure."""
    checked = pages.with_usability(read_table(spark, tables_dir, "indicator_pages"))
    pts = pages.points(checked.where(F.col("indicator_code").isin(*REMITTANCE_CODES)), start_year, 38, 0)
    return pts.select("country_code", F.col("year").alias("period_year")).distinct()


def remittance_page_records(spark: SparkSession, tables_dir: str, start_year: int = DEFAULT_START_YEAR,
                            checked: DataFrame | None = None) -> DataFrame:
    """Annual aggregate remittance records of entities whose two measures are both complete."""
    checked = checked if checked is not None else checked_pages(spark, tables_dir)
    status = pages.series_status(checked).where(F.col("indicator_code").isin(*REMITTANCE_CODES))
    ok = status.groupBy("country_code").agg(
        F.count_if("complete").alias("ok"), F.count(F.lit(1)).alias("n")
    ).where((F.col("ok") == 2) & (F.col("n") == 2)).select("country_code")
    measures = remittance_measures(checked, start_year).join(ok, "country_code", "left_semi")
    return measures.select(
        F.lit("WORLD_BANK").alias("source"),
        F.make_date("period_year", F.lit(1), F.lit(1)).alias("period_date"),
        F.lit("ANNUAL").alias("frequency"),
        "remittance_usd", "remittance_pct_gdp",
        F.lit("ALL").alias("country_destination"),
        F.lit(None).cast("int").alias("ofw_count"),
        F.lit(None).cast("string").alias("notes"),
        "country_code",
    )


def ingest_remittance_pages(spark: SparkSession, tables_dir: str, start_year: int = DEFAULT_START_YEAR,
                            load_time=None, store: TableStore | None = None) -> DataFrame:
    """Decode both paged remittance measures, merge annual totals into raw_remittances, write it."""
    folder = new_run_folder(spark, "ingest_remittance_pages")
    store = store or TableStore(spark, folder, tables_dir)
    feed = read_table(spark, tables_dir, "indicator_pages")
    load_time = load_time or latest_arrival(feed, "fetched_at")
    records = remittance_page_records(spark, tables_dir, start_year)
    return store.upsert(RAW_REMITTANCES, stamped(records, load_time))


# ---- cubes ---------------------------------------------------------------------------------


def latest_cube_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded national slice of the latest usable data cube of each catalogued series."""
    responses = read_table(spark, tables_dir, "cube_responses")
    cat = _catalogue(spark, tables_dir, "PSA")
    latest = cubes.latest_usable_data(responses.join(cat.select("series_code"), "series_code", "left_semi"))
    return cubes.decode_cubes(latest)


def cube_records(spark: SparkSession, tables_dir: str, decoded: DataFrame | None = None) -> DataFrame:
    """National-slice records of the latest usable data cube of each catalogued series."""
    cat = _catalogue(spark, tables_dir, "PSA")
    decoded = decoded if decoded is not None else latest_cube_rows(spark, tables_dir)
    # Two labels can name one period, as 2024 and 2024M01 do: a value wins over none, then the finer label.
    order = F.struct(F.col("value").isNotNull().alias("known"), F.length("time_label").alias("detail"), "time_label")
    decoded = decoded.groupBy("country_code", "series_code", "period_date").agg(F.max_by("value", order).alias("value"))
    return decoded.join(cat, "series_code").select(
        F.lit("PSA").alias("source"), "series_code", "series_name", "period_date", "frequency",
        "value", "unit", "country_code", F.lit(None).cast("string").alias("notes"),
    )


def ingest_cube_series(spark: SparkSession, tables_dir: str, load_time=None, store: TableStore | None = None) -> DataFrame:
    """Decode the latest cube of each series and merge its national slice into raw_indicators."""
    folder = new_run_folder(spark, "ingest_cube_series")
    store = store or TableStore(spark, folder, tables_dir)
    feed = read_table(spark, tables_dir, "cube_responses")
    load_time = load_time or latest_arrival(feed, "fetched_at")
    records = cube_records(spark, tables_dir)
    return store.upsert(RAW_INDICATORS, stamped(records, load_time))


# ---- CSV files -----------------------------------------------------------------------------


def csv_records(spark: SparkSession, tables_dir: str, start_year: int = DEFAULT_START_YEAR) -> DataFrame:
    """Monthly remittance records from CSV lines; a repeated month takes the latest file line."""
    lines = read_table(spark, tables_dir, "remittance_csv_lines")
    parsed = csv_lines.with_fields(lines)
    rows = parsed.where(csv_lines.data_rows(parsed, start_year))
    order = F.struct("received_at", "line_no")
    latest = rows.groupBy("country_code", "period_date").agg(F.max_by("remittance_usd", order).alias("remittance_usd"))
    return latest.select(
        F.lit("BSP").alias("source"), "period_date", F.lit("MONTHLY").alias("frequency"),
        "remittance_usd", F.lit(None).cast("decimal(10,4)").alias("remittance_pct_gdp"),
        F.lit("ALL").alias("country_destination"), F.lit(None).cast("int").alias("ofw_count"),
        F.lit(None).cast("string").alias("notes"), "country_code",
    )


def ingest_remittance_csv(spark: SparkSession, tables_dir: str, start_year: int = DEFAULT_START_YEAR,
                          load_time=None, store: TableStore | None = None) -> DataFrame:
    """Parse remittance CSV lines and merge the monthly totals into raw_remittances."""
    folder = new_run_folder(spark, "ingest_remittance_csv")
    store = store or TableStore(spark, folder, tables_dir)
    feed = read_table(spark, tables_dir, "remittance_csv_lines")
    load_time = load_time or latest_arrival(feed, "received_at")
    records = csv_records(spark, tables_dir, start_year)
    return store.upsert(RAW_REMITTANCES, stamped(records, load_time))


# ---- reports over the feeds ----------------------------------------------------------------


def paged_outcomes(spark: SparkSession, tables_dir: str, start_year: int = DEFAULT_START_YEAR,
                   checked: DataFrame | None = None) -> DataFrame:
    """Per fetched paged series of a catalogued code: records decoded, failure, failed attempts."""
    checked = checked if checked is not None else checked_pages(spark, tables_dir)
    cat = _catalogue(spark, tables_dir, "WORLD_BANK").select("series_code")
    status = pages.series_status(checked).join(cat, F.col("indicator_code") == F.col("series_code"), "left_semi")
    # Either remittance measure failing fails both.
    remit_ok = status.where(F.col("indicator_code").isin(*REMITTANCE_CODES)).groupBy("country_code").agg(
        F.bool_and("complete").alias("remit_ok"), F.count(F.lit(1)).alias("n_measures")
    )
    status = status.join(remit_ok, "country_code", "left").withColumn(
        "failed",
        ~F.col("complete") | (F.col("indicator_code").isin(*REMITTANCE_CODES)
                              & ~(F.coalesce(F.col("remit_ok"), F.lit(False)) & (F.col("n_measures") == 2))),
    )
    years = pages.points(checked, start_year, 38, 0).select(*pages.SERIES, "year").distinct()
    counts = years.groupBy(*pages.SERIES).agg(F.count(F.lit(1)).alias("n_years"))
    return status.join(counts, list(pages.SERIES), "left").select(
        F.lit("WORLD_BANK").alias("source"), "country_code", F.col("indicator_code").alias("series_code"),
        F.when(F.col("failed"), F.lit(0)).otherwise(F.coalesce(F.col("n_years"), F.lit(0))).cast("bigint").alias("records"),
        "failed", "attempts_failed",
    )


def cube_outcomes(spark: SparkSession, tables_dir: str, decoded: DataFrame | None = None) -> DataFrame:
    """Per catalogued cube series: records decoded from its latest usable cube, failure, failed attempts."""
    responses = read_table(spark, tables_dir, "cube_responses").select(
        "country_code", "series_code", "kind", "http_status", "body")
    cat = _catalogue(spark, tables_dir, "PSA").select("series_code")
    responses = responses.join(cat, "series_code", "left_semi")
    attempts = responses.groupBy("country_code", "series_code").agg(
        F.count_if(F.coalesce(F.col("http_status") != 200, F.lit(True))).alias("attempts_failed")
    )
    usable = (responses.where((F.col("kind") == "data") & F.coalesce(F.col("http_status") == 200, F.lit(False)))
              .where(F.expr("try_variant_get(try_parse_json(body), '$', 'map<string,variant>') IS NOT NULL")))
    ok = usable.select("country_code", "series_code").distinct().withColumn("has_data", F.lit(True))
    decoded = decoded if decoded is not None else latest_cube_rows(spark, tables_dir)
    decoded = decoded.groupBy("country_code", "series_code").agg(F.count(F.lit(1)).alias("n"))
    return attempts.join(ok, ["country_code", "series_code"], "left").join(
        decoded, ["country_code", "series_code"], "left"
    ).select(
        F.lit("PSA").alias("source"), "country_code", "series_code",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("records"),
        F.col("has_data").isNull().alias("failed"), "attempts_failed",
    )


def source_outcomes(spark: SparkSession, tables_dir: str, start_year: int = DEFAULT_START_YEAR) -> DataFrame:
    """Per entity and series of the paged and cube feeds: records decoded and whether it failed."""
    return paged_outcomes(spark, tables_dir, start_year).unionByName(cube_outcomes(spark, tables_dir))


def union_sources(spark: SparkSession, tables_dir: str, sources=("WORLD_BANK", "PSA"),
                  start_year: int = DEFAULT_START_YEAR) -> DataFrame:
    """Decoded indicator records of the chosen sources concatenated, duplicates kept."""
    parts = []
    if "WORLD_BANK" in sources:
        checked = pages.with_usability(read_table(spark, tables_dir, "indicator_pages"))
        cat = _catalogue(spark, tables_dir, "WORLD_BANK").where(~F.col("series_code").isin(*REMITTANCE_CODES))
        complete = pages.series_status(checked).where("complete").select(*pages.SERIES)
        pts = pages.points(checked, start_year).join(complete, list(pages.SERIES), "left_semi")
        parts.append(pts.join(cat, pts.indicator_code == cat.series_code).select(
            F.lit("WORLD_BANK").alias("source"), "series_code", "series_name",
            F.make_date("year", F.lit(1), F.lit(1)).alias("period_date"), F.lit("ANNUAL").alias("frequency"),
            "value", "unit", "country_code",
        ))
    if "PSA" in sources:
        parts.append(latest_cube_rows(spark, tables_dir).join(_catalogue(spark, tables_dir, "PSA"), "series_code").select(
            F.lit("PSA").alias("source"), "series_code", "series_name", "period_date", "frequency", "value", "unit",
            "country_code"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unknown_series_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series codes arriving in feeds and deliveries that the catalogue does not list, with row counts."""
    from macroseries.functions.text import normalize_code

    cat = read_table(spark, tables_dir, "series_catalogue").select("series_code")
    feeds = [
        ("indicator_deliveries", read_table(spark, tables_dir, "indicator_deliveries")
         .select(normalize_code(F.col("series_code")).alias("series_code"))),
        ("indicator_pages", read_table(spark, tables_dir, "indicator_pages").select(F.col("indicator_code").alias("series_code"))),
        ("cube_responses", read_table(spark, tables_dir, "cube_responses").select("series_code")),
    ]
    out = None
    for name, codes in feeds:
        part = (codes.where(F.col("series_code").isNotNull()).join(cat, "series_code", "left_anti")
                .groupBy("series_code").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("table_name"), "series_code", "rows"))
        out = part if out is None else out.unionByName(part)
    return out


# ---- jobs over single feeds -----------------------------------------------------------------


def expand_page_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow-up page requests each series needs, from its first page's page count."""
    return pages.expand_pages(pages.with_usability(read_table(spark, tables_dir, "indicator_pages")))


def decoded_indicator_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point of every usable indicator page."""
    return pages.decode_indicator_pages(read_table(spark, tables_dir, "indicator_pages"), DEFAULT_START_YEAR)


def planned_cube_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes to request per cube dimension, from the stored metadata cubes."""
    return cubes.plan_cube_requests(read_table(spark, tables_dir, "cube_responses"))


def decoded_cubes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The national slice over time of every usable data cube."""
    return cubes.decode_jsonstat(read_table(spark, tables_dir, "cube_responses"))


def monthly_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dollar amounts of the data lines of every remittance CSV file."""
    return csv_lines.read_monthly_csv(read_table(spark, tables_dir, "remittance_csv_lines"), DEFAULT_START_YEAR)


def csv_line_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month date of each CSV line's year and month fields, or null."""
    return csv_lines.with_fields(read_table(spark, tables_dir, "remittance_csv_lines")).select("line_id", "period_date")


def csv_line_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dollar amount of each CSV line's total field, or null."""
    return csv_lines.with_fields(read_table(spark, tables_dir, "remittance_csv_lines")).select("line_id", "remittance_usd")


def csv_file_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, data rows and dropped lines per delivered CSV file."""
    return csv_lines.file_outcomes(read_table(spark, tables_dir, "remittance_csv_lines"), DEFAULT_START_YEAR)


def indicator_pages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write raw_indicators with the decoded indicator pages merged in, and return it."""
    return ingest_indicator_pages(spark, tables_dir)


def remittance_pages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write raw_remittances with the paged annual remittance totals merged in, and return it."""
    return ingest_remittance_pages(spark, tables_dir)


def cube_series_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write raw_indicators with the latest cubes' national slices merged in, and return it."""
    return ingest_cube_series(spark, tables_dir)


def remittance_csv_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write raw_remittances with the monthly CSV totals merged in, and return it."""
    return ingest_remittance_csv(spark, tables_dir)


# ---- reference SQL ---------------------------------------------------------------------------


def _unknown_codes_sql() -> str:
    from macroseries.functions.exact_sql import strip_sql

    return f"""WITH codes AS (
  SELECT 'indicator_deliveries' AS table_name, upper({strip_sql('series_code')}) AS series_code
  FROM indicator_deliveries WHERE series_code IS NOT NULL
  UNION ALL SELECT 'indicator_pages', indicator_code FROM indicator_pages WHERE indicator_code IS NOT NULL
  UNION ALL SELECT 'cube_responses', series_code FROM cube_responses WHERE series_code IS NOT NULL)
SELECT table_name, series_code, count(*) AS rows FROM codes
WHERE series_code NOT IN (SELECT series_code FROM series_catalogue WHERE series_code IS NOT NULL)
GROUP BY table_name, series_code"""


UNKNOWN_SERIES_CODES_SQL = _unknown_codes_sql()
