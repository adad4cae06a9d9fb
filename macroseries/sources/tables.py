"""Reading the stored tables and writing new versions of them.

Tables are Parquet. A job never overwrites the files it reads: every write goes to
a fresh folder under the warehouse, and the job continues from what it wrote, so
lineage is cut and a lost executor only repeats the work since the last write.

The warehouse root is the session's ``spark.macroseries.warehouse`` setting, else
``spark.sql.warehouse.dir``; both name a folder every executor can reach.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


WAREHOUSE_SETTING = "spark.macroseries.warehouse"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_table_or_empty(spark: SparkSession, folder: str, name: str, ddl: str) -> DataFrame:
    """One stored table, or an empty one of the schema ``ddl`` when it does not exist yet."""
    try:
        return read_table(spark, folder, name)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_SETTING, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; the warehouse when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{warehouse_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for the tables one job run writes."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{warehouse_root(spark)}/macroseries/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back, with the same
    schema and column order (partition values are read with their written types)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back: later steps neither repeat its
    work nor lose it with an executor. The folder's owner removes old runs."""
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _catalog_name(path: str) -> str:
    return "layer_" + hashlib.sha256(path.encode()).hexdigest()


def write_bucketed(df: DataFrame, path: str, key: Sequence[str], buckets: int) -> None:
    """Write ``df`` at ``path``, bucketed and sorted by ``key``: merges into it then shuffle only what comes in, and
    filters on the first key columns skip row groups."""
    (df.write.format("parquet").bucketBy(buckets, *key).sortBy(*key).option("path", path)
     .saveAsTable(_catalog_name(path)))


def read_bucketed(spark: SparkSession, path: str, key: Sequence[str], buckets: int) -> DataFrame:
    """A table as ``write_bucketed`` left it. The catalog of a new session learns its layout again."""
    name = _catalog_name(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        keys = ", ".join(f"`{k}`" for k in key)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
                  f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def _folder(spark: SparkSession, path: str):
    """``path`` and its file system, as the cluster sees them."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def subfolders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders in ``root``; none if it does not exist."""
    fs, where = _folder(spark, root)
    return sorted(s.getPath().getName() for s in fs.listStatus(where) if s.isDirectory()) if fs.exists(where) else []


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether the job that wrote ``path`` came to its end."""
    fs, where = _folder(spark, f"{path}/_SUCCESS")
    return fs.exists(where)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``."""
    fs, where = _folder(spark, path)
    return fs.getContentSummary(where).getLength() if fs.exists(where) else 0


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run has written itself."""
    spark.sql(f"DROP TABLE IF EXISTS {_catalog_name(path)}")
    fs, where = _folder(spark, path)
    fs.delete(where, True)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI on the file system that Spark resolves it on, so that code outside Spark's
    readers and writers reaches the same files."""
    fs, where = _folder(spark, path)
    uri = fs.makeQualified(where).toUri().toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri
