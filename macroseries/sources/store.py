"""A lasting store of the raw tables and marts, shared by the jobs that keep them up to date and those that serve them.

Raw tables are kept in layers: an upsert writes the rows it touches. Marts are kept by groups of entities: a refresh
writes the groups that changed, and the files of all others stay as they are. A change counts once it is written whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.operators.merge import upsert
from macroseries.schemas import RAW_TABLES, column_names
from macroseries.sources.layers import LayeredTable
from macroseries.sources.tables import (
    is_committed,
    read_table_or_empty,
    remove_folder,
    stored,
    stored_bytes,
    subfolders,
)

ENTITY = "country_code"
GROUP = "entity_group"


class TableStore:
    """Tables under ``root``. Raw tables start from the stored ones in the folder ``seed``, or empty. They lie on those
    until ``take_in_seed`` copies them, which a store that others read without the seed needs.

    ``groups`` is the number of entity groups of a mart; it stays the same for all of a store's life.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None, groups: int = 16):
        self.spark, self.root, self.seed, self.groups = spark, root.rstrip("/"), seed, groups
        self.made: list[str] = []
        self.raw_tables = {name: LayeredTable(spark, f"{self.root}/{name}", raw.key, lambda name=name: self._seed(name), raw.series)
                           for name, raw in RAW_TABLES.items()}

    def _seed(self, name: str) -> DataFrame:
        ddl = RAW_TABLES[name].columns
        if self.seed is None:
            return self.spark.createDataFrame([], ddl)
        return read_table_or_empty(self.spark, self.seed, name, ddl)

    # ---- raw tables ----

    def raw(self, name: str) -> DataFrame:
        """The current rows of a raw table."""
        return self.raw_tables[name].read()

    def write_raw(self, table: DataFrame, name: str) -> DataFrame:
        """Write a raw table in place of all its rows."""
        return self.raw_tables[name].write(table)

    def take_in_seed(self) -> None:
        """Copy the seed's raw tables into the store, once in its life, so that it can be read without them."""
        for table in self.raw_tables.values():
            if table.live()[0] is None:
                table.write(table.read())

    def upsert(self, name: str, batch: DataFrame) -> DataFrame:
        """Merge ``batch`` (one row per key, without ids) into a raw table and return it. Only the stored rows of the
        batch's keys are looked up, and only the batch's rows are written."""
        raw, table, batch = RAW_TABLES[name], self.raw_tables[name], stored(batch, "batch")
        old = table.read(only=batch)
        if table.tallies() is not None:
            old = stored(old, "replaced")  # needed by the merge and by the tallies
        merged = upsert(old, batch, raw.key, raw.updates, column_names(raw.columns))
        return table.append(merged.drop("_touched"), replaced=old)

    # ---- marts ----

    def group_of(self, entity: Column) -> Column:
        """The group in which an entity's mart rows are kept."""
        return F.pmod(F.xxhash64(entity), F.lit(self.groups)).cast("int")

    def _versions(self, name: str) -> list[tuple[int, int, str]]:
        """Number, groups (one bit each) and folder of everything written for a mart, newest first."""
        names = [f for f in subfolders(self.spark, f"{self.root}/{name}") if f.startswith("v=")]
        return sorted(((int(n), int(bits, 16), f) for f in names for n, bits in [f[2:].split("-")]), reverse=True)

    def _live(self, name: str) -> dict[int, str]:
        """The folder that holds each group of a mart as last written."""
        found: dict[int, str] = {}
        for _, bits, folder in self._versions(name):
            new = [g for g in range(self.groups) if bits >> g & 1 and g not in found]
            if new and is_committed(self.spark, f"{self.root}/{name}/{folder}"):
                found |= dict.fromkeys(new, folder)
        return found

    def mart(self, name: str) -> DataFrame | None:
        """A mart as last written, or None."""
        live = self._live(name)
        if not live:
            return None
        columns = self.spark.read.parquet(f"{self.root}/{name}/columns")
        have = {folder: set(subfolders(self.spark, f"{self.root}/{name}/{folder}")) for folder in set(live.values())}
        parts = [f"{self.root}/{name}/{folder}/{GROUP}={g}" for g, folder in sorted(live.items()) if f"{GROUP}={g}" in have[folder]]
        return self.spark.read.schema(columns.schema).parquet(*parts) if parts else columns

    def write_mart(self, table: DataFrame, name: str, groups: Iterable[int] | None = None,
                   watch: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
        """Write a mart, or only the given entity ``groups`` of it, of which ``table`` then has all rows. Return the mart.
        ``watch`` stands right before the write."""
        if "columns" not in subfolders(self.spark, f"{self.root}/{name}"):
            self.spark.createDataFrame([], table.schema).write.parquet(f"{self.root}/{name}/columns")
        bits = sum(1 << g for g in (range(self.groups) if groups is None else set(groups)))
        number = max((n for n, _, _ in self._versions(name)), default=0) + 1
        self.made.append(path := f"{self.root}/{name}/v={number}-{bits:x}")
        dealt = table.withColumn(GROUP, self.group_of(F.col(ENTITY))).hint("rebalance", GROUP)
        watch(dealt).write.partitionBy(GROUP).parquet(path)
        return self.mart(name)

    # ---- upkeep ----

    def marts(self) -> list[str]:
        return [f for f in subfolders(self.spark, self.root) if f not in RAW_TABLES and self._versions(f)]

    def upkeep(self) -> dict[str, tuple[int, int]]:
        """Fold the changes of raw tables into them and remove what no table needs any more; bytes per table before
        and after. No row changes, but tables read before must be read anew.

        Only folders that this object has written are removed; ``outdated`` names those of earlier runs.
        """
        names = [*RAW_TABLES, *self.marts()]
        before = {name: stored_bytes(self.spark, f"{self.root}/{name}") for name in names}
        for table in self.raw_tables.values():
            table.compact()
            table.remove_outdated()
        for path in set(self.outdated()) & set(self.made):
            remove_folder(self.spark, path)
        return {name: (before[name], stored_bytes(self.spark, f"{self.root}/{name}")) for name in names}

    def outdated(self) -> list[str]:
        """All folders of the store that no reader needs any more, for the store's owner to remove."""
        raw = [f"{t.root}/{f}" for t in self.raw_tables.values() for f in t.outdated()]
        return raw + [f"{self.root}/{name}/{folder}" for name in self.marts() for live in [set(self._live(name).values())]
                      for _, _, folder in self._versions(name) if folder not in live]
