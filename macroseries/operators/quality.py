"""Data-quality checks over the raw tables, staging and marts.

Nulls and unexpected values of a table are counted in one pass; while a table is written, that pass is the
write itself (``watch_nulls``). Keys are searched for repeats by their hashes first.
A failed check is reported, never raised.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

REPORT = "table_name string, column_name string, check_name string, failures bigint"


def _null_counts(columns: Sequence[str]) -> list[Column]:
    return [F.count_if(F.col(c).isNull()).alias(c) for c in columns]


def not_null_failures(df: DataFrame, table: str, columns: Sequence[str],
                      accepted: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """One row per column: the number of null values. For every column of ``accepted`` another row: how many different
    values it has outside the given ones. All are counted in one pass."""
    accepted = accepted or {}
    others = [F.count_distinct(F.when(~F.col(c).isin(*values), F.col(c))).alias(f"{c} others") for c, values in accepted.items()]
    counts = df.agg(*_null_counts(columns), *others)
    found = [(c, "not_null", c) for c in columns] + [(c, "accepted_values", f"{c} others") for c in accepted]
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(check).alias("check_name"), F.col(n).cast("bigint").alias("failures"))
        for c, check, n in found])).alias("s"))
    return stacked.select(F.lit(table).alias("table_name"), "s.column_name", "s.check_name", "s.failures")


def watch_nulls(columns: Sequence[str]) -> tuple[Callable[[DataFrame], DataFrame], Observation]:
    """What to put before the write of a table to count the nulls of ``columns``, and where the counts are afterwards.
    Right before the write no work is repeated when an executor is lost, so nothing counts twice."""
    seen = Observation()
    return lambda df: df.observe(seen, *_null_counts(columns)), seen


def observed_failures(spark: SparkSession, table: str, nulls: Mapping[str, int]) -> DataFrame:
    """The report on nulls that were counted while the table was written."""
    return spark.createDataFrame([(table, column, "not_null", n) for column, n in nulls.items()], REPORT)


def unique_failures(df: DataFrame, table: str, entity: str, key: str) -> DataFrame:
    """Distinct non-null ``(entity, key)`` values that occur more than once."""
    dup = (
        df.where(F.col(key).isNotNull())
        .groupBy(entity, key).count().where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    return dup.select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                      F.lit("unique").alias("check_name"), F.col("failures").cast("bigint"))


def with_passed(report: DataFrame) -> DataFrame:
    return report.withColumn("passed", F.col("failures") == 0)


def offending_values(df: DataFrame, table: str, column: str, values: Sequence[str]) -> DataFrame:
    """Each distinct non-null value outside ``values`` with the rows carrying it."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("bad_value"), "rows")
    )


def key_duplicates(df: DataFrame, table: str, key: Sequence[str],
                   hash_of: Callable[..., Column] = F.xxhash64) -> DataFrame:
    """Key values held by more than one row, rendered as 'a|b|...' (dates as yyyy-MM-dd, null as '').

    Only hashes of keys travel at first. Whole keys are compared where a hash repeats.
    """
    df = df.select(*key, hash_of(*key).alias("_hash"))
    repeated = df.groupBy("_hash").agg(F.count("*").alias("n")).where("n > 1").select("_hash")
    df = df.join(repeated, "_hash", "left_semi")
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key]
    return (
        df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        .select(F.lit(table).alias("table_name"), F.concat_ws("|", *parts).alias("key_text"), "copies")
    )


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
