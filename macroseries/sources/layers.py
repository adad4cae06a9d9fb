"""Keyed tables kept in layers, so that a change costs what it holds and not what the table holds.

A change is written as a small layer of its own: the new state of every row it touches. Reading lays the newest
rows over the older ones. Small layers are folded together as they pile up, each row about once per tier, and
``compact`` writes the whole table anew.

A layer is a folder ``v=<number>-<kind>-<first>-<parts>-<top>`` and counts once its job has committed it, so readers
never see half a change and a failed write leaves none. One run at a time may write to a table.

A table can keep tallies: row count and latest period per series. Every layer then has a small folder ``t=<number>`` with
those of the series it touches, as they are from then on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.operators.numbering import numbered
from macroseries.operators.tallies import carried_on, only_series, tally
from macroseries.sources.tables import (
    is_committed,
    read_bucketed,
    remove_folder,
    stored,
    subfolders,
    write_bucketed,
)

FOLD_AFTER = 8
GONE = "_gone"


class Layer(NamedTuple):
    number: int
    kind: str  # full or change
    first: int  # the oldest layer that it stands for
    parts: int  # buckets of a full layer, tier of a change
    top: int  # the largest id given so far

    @property
    def folder(self) -> str:
        return "v=" + "-".join(map(str, self))

    @property
    def tallies(self) -> str:
        return f"t={self.number}"

    @classmethod
    def named(cls, folder: str) -> Layer:
        number, kind, *rest = folder.removeprefix("v=").split("-")
        return cls(int(number), kind, *map(int, rest))


class LayeredTable:
    """A table of unique ``key`` and ``id`` under ``root``. Before its first full layer, it starts from ``seed``.

    With ``series``, columns that name a series of rows, it keeps tallies from its first full layer on."""

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], seed: Callable[[], DataFrame],
                 series: Sequence[str] = ()):
        self.spark, self.root, self.key, self.seed, self.series = spark, root, list(key), seed, list(series)
        self.made: list[str] = []

    def live(self, before: int | None = None) -> tuple[Layer | None, list[Layer]]:
        """The newest full layer, and the changes since then that no later one stands for, oldest first; with
        ``before``, as it was when the layer of that number was not yet written."""
        found = sorted(Layer.named(f) for f in subfolders(self.spark, self.root)
                       if f.startswith("v=") and is_committed(self.spark, f"{self.root}/{f}"))
        found = [x for x in found if before is None or x.number < before]
        full = next((x for x in reversed(found) if x.kind == "full"), None)
        changes = [x for x in found if x.kind == "change" and (full is None or x.number > full.number)]
        return full, [x for x in changes if not any(y.first <= x.number < y.number for y in changes)]

    def next_number(self) -> int:
        """The number that the next layer gets."""
        return max((Layer.named(f).number for f in subfolders(self.spark, self.root) if f.startswith("v=")), default=0) + 1

    def _newest(self, layers: Sequence[Layer], schema) -> DataFrame:
        """Of every key in ``layers`` the rows of the last one that has it."""
        parts = [self.spark.read.schema(schema).parquet(f"{self.root}/{x.folder}").withColumn("_layer", F.lit(x.number))
                 for x in layers]
        rows = reduce(DataFrame.unionByName, parts)
        if len(parts) > 1:
            last = F.max("_layer").over(Window.partitionBy(*self.key))
            rows = rows.withColumn("_last", last).where("_layer = _last").drop("_last")
        return rows.drop("_layer")

    def read(self, only: DataFrame | None = None, before: int | None = None) -> DataFrame:
        """The current rows; with ``only``, those whose key it has, looked up before anything is merged. ``before`` gives
        the rows as they were before the layer of that number."""
        def pick(rows: DataFrame) -> DataFrame:
            return rows if only is None else rows.join(only.select(*self.key), self.key, "left_semi")

        full, changes = self.live(before)
        seed = self.seed()
        base = seed if full is None else read_bucketed(self.spark, f"{self.root}/{full.folder}", self.key, full.parts)
        base = base.select(*seed.columns)
        if not changes:
            return pick(base).select(*seed.columns)
        newest = self._newest(changes, seed.withColumn(GONE, F.lit(False)).schema)
        # The join's first side may be large: only the keys of the changes travel.
        kept = pick(base).join(newest.select(*self.key), self.key, "left_anti")
        return kept.select(*seed.columns).union(pick(newest).where(~F.col(GONE)).select(*seed.columns))

    def top(self) -> int:
        """The largest id given so far."""
        full, changes = self.live()
        layers = [x for x in (full, *changes) if x]
        if full is None:
            return max([self.seed().agg(F.max("id")).first()[0] or 0, *(x.top for x in layers)])
        return max(x.top for x in layers)

    def _path(self, layer: Layer) -> str:
        self.made.append(layer.folder)
        return f"{self.root}/{layer.folder}"

    # ---- tallies ----

    def _tallies(self, layers: Sequence[Layer]) -> DataFrame | None:
        """Of every series in ``layers`` the last tally, counts of 0 included; None if a layer has none."""
        if not self.series or not layers or not all(is_committed(self.spark, f"{self.root}/{x.tallies}") for x in layers):
            return None
        schema = tally(self.seed(), self.series).schema
        parts = [self.spark.read.schema(schema).parquet(f"{self.root}/{x.tallies}").withColumn("_layer", F.lit(x.number))
                 for x in layers]
        last = F.max_by(F.struct("row_count", "latest_period"), "_layer").alias("_last")
        return reduce(DataFrame.unionByName, parts).groupBy(*self.series).agg(last).select(*self.series, "_last.*")

    def tallies(self) -> DataFrame | None:
        """Row count and latest period of every series, without reading a row of the table. None if they are not known:
        before the first full layer, and from a write that broke off before its tallies until the next full layer."""
        full, changes = self.live()
        known = self._tallies([full, *changes]) if full else None
        return None if known is None else known.where("row_count > 0")

    def _write_tallies(self, layer: Layer, tallies: DataFrame) -> None:
        self.made.append(layer.tallies)
        tallies.hint("rebalance").write.parquet(f"{self.root}/{layer.tallies}")

    def _carry_tallies(self, layer: Layer, known: DataFrame, old: DataFrame, new: DataFrame) -> None:
        """Write the tallies of the series that ``layer`` touches. Only series that may have lost their latest period
        are counted from the table's rows."""
        found = stored(carried_on(known, old, new, self.series), "tallies")
        sure, unsure = found.where("NOT recount").drop("recount"), found.where("recount")
        if not unsure.isEmpty():
            sure = sure.unionByName(tally(only_series(self.read(), unsure, self.series), self.series))
        self._write_tallies(layer, sure)

    # ---- writing ----

    def append(self, changes: DataFrame, replaced: DataFrame | None = None) -> DataFrame:
        """Write ``changes``, whole rows in their new state, as one layer, and return the table.

        Rows without ``id`` are new: they are numbered on from the largest id, in the order of their keys. Rows
        whose ``_gone`` is true take their key out of the table. ``replaced`` are the stored rows of the same keys, for
        callers that have them at hand; tallies need them.
        """
        if GONE not in changes.columns:
            changes = changes.withColumn(GONE, F.lit(False))
        rows = stored(changes.select(*self.seed().columns, GONE), "changes")
        counts = rows.agg(F.count("*"), F.count_if(F.col("id").isNull())).first()
        if counts[0]:
            top, number, known = self.top(), self.next_number(), self.tallies()
            old, stay = self.read(only=rows) if replaced is None else replaced, rows.where(~F.col(GONE))
            if counts[1]:
                new = numbered(rows.where("id IS NULL").withColumn("_all", F.lit(0)), "_all", self.key)
                new = new.withColumn("id", F.lit(top + 1) + F.col("position")).select(*rows.columns)
                rows = rows.where("id IS NOT NULL").union(new)
            layer = Layer(number, "change", number, 0, top + counts[1])
            rows.hint("rebalance").write.parquet(self._path(layer))
            if known is not None:
                self._carry_tallies(layer, known, old, stay)
            self.fold()
        return self.read()

    def fold(self) -> None:
        """Write the last changes as one wherever enough of the same tier have piled up."""
        changes = self.live()[1]
        while len(last := changes[-FOLD_AFTER:]) == FOLD_AFTER and len({x.parts for x in last}) == 1:
            rows = self._newest(last, self.seed().withColumn(GONE, F.lit(False)).schema)
            folded = Layer(self.next_number(), "change", last[0].first, last[0].parts + 1, last[-1].top)
            tallies = self._tallies(last)
            rows.hint("rebalance").write.parquet(self._path(folded))
            if tallies is not None:
                self._write_tallies(folded, tallies)
            changes = self.live()[1]

    def write(self, table: DataFrame, tallies: DataFrame | None = None, top: int | None = None) -> DataFrame:
        """Write ``table`` in place of all rows, and return it as stored. Its ``tallies`` are counted if not given, and
        ``top``, the largest id given so far, is looked up in it."""
        table = table.select(*self.seed().columns)
        if top is None:
            top = table.agg(F.max("id")).first()[0] or 0
        buckets, number = int(self.spark.conf.get("spark.sql.shuffle.partitions")), self.next_number()
        layer = Layer(number, "full", 0, buckets, top)
        write_bucketed(table.repartition(buckets, *self.key), self._path(layer), self.key, buckets)
        if self.series:
            self._write_tallies(layer, tally(self.read(), self.series) if tallies is None else tallies)
        return self.read()

    def compact(self) -> DataFrame:
        """Fold all changes into a new full layer, unless there are none."""
        return self.write(self.read(), self.tallies(), self.top()) if self.live()[1] else self.read()

    def outdated(self) -> list[str]:
        """Folders under ``root`` that no reader needs any more."""
        full, changes = self.live()
        needed = {f for x in (full, *changes) if x for f in (x.folder, x.tallies)}
        return [f for f in subfolders(self.spark, self.root) if f.startswith(("v=", "t=")) and f not in needed]

    def remove_outdated(self) -> None:
        """Remove the outdated layers that this object has written. Tables read before must be read anew."""
        for folder in set(self.outdated()) & set(self.made):
            remove_folder(self.spark, f"{self.root}/{folder}")
