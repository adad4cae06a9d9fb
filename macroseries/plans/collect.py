"""Collecting raw responses from all services into the feed tables that the ingest jobs read.

Requests go out in the order they depend on each other: first pages before the pages they
announce, the description of a cube before its data. Each step's answers are written down
before the next one reads them, so a lost executor never makes a finished step ask again.
A request that keeps failing is reported and does not hold up the others.

Every answer goes into a ledger. A later run over the same ledger sends only requests without an
answer, so a collection that was cut off goes on where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.sources import fetch
from macroseries.sources.tables import is_committed, subfolders, write_table

ANSWERED = "coalesce(http_status = 200, false)"


REQUEST = ("country_code", "series_code", "url", "page")


class Ledger:
    """The responses of all runs so far, in ``root/<step>/run=<n>``."""

    def __init__(self, spark: SparkSession, root: str, send: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.send = spark, root, send
        self.run = max((int(r.removeprefix("run=")) for step in subfolders(spark, root)
                        for r in subfolders(spark, f"{root}/{step}")), default=0) + 1

    def sent(self, requests: DataFrame, step: str) -> tuple[DataFrame, DataFrame]:
        """Send the ``requests`` of a step that have no answer yet. All responses of the step, the last of each request,
        and those of this run. ``tried`` counts the tries that earlier runs made."""
        path = f"{self.root}/{step}"
        runs = [r for r in subfolders(self.spark, path) if is_committed(self.spark, f"{path}/{r}")]
        request = F.struct(*(F.col(c) if c in requests.columns else F.lit(None) for c in REQUEST))
        todo = requests.withColumn("_request", request)
        earlier = None
        if runs:
            earlier = self.spark.read.parquet(*(f"{path}/{r}" for r in runs)).withColumn("_request", request)
            tries = earlier.groupBy("_request").agg(F.sum("attempts").cast("int").alias("tried"), F.bool_or(F.expr(ANSWERED)).alias("_done"))
            todo = todo.join(tries, "_request", "left").where("_done IS NOT TRUE").withColumn("tried", F.coalesce("tried", F.lit(0)))
        else:
            todo = todo.withColumn("tried", F.lit(0))
        new = write_table(self.send(todo.select(*requests.columns, "tried")), f"{path}/run={self.run}")
        if earlier is None:
            return new, new
        return earlier.where(ANSWERED).select(*new.columns).unionByName(new), new


def _report(responses: DataFrame, source: str, kind: str, item: str, page: Column | None = None) -> DataFrame:
    return responses.select(
        F.lit(source).alias("source"), "country_code", F.col(item).alias("item"), F.lit(kind).alias("kind"),
        (F.lit(None) if page is None else page).cast("int").alias("page"), F.col("attempts").alias("tries"),
        F.expr(ANSWERED).alias("stored"))


def collect_feeds(catalogue: DataFrame, entities: DataFrame, cube_paths: DataFrame, files: DataFrame, folder: str,
                  send: Callable[[DataFrame], DataFrame] = fetch.fetch, ledger: str | None = None) -> DataFrame:
    """Request every catalogued series and store the answers as feed tables in ``folder``, which must be new.

    ``ledger`` is the folder in which answers last between runs; without one, this run asks for everything.

    ``entities`` (``country_code``) are asked for the paged indicators, ``cube_paths`` (``country_code``,
    ``series_code``, ``table_path``) names the cubes and ``files`` (``country_code``, ``file_name``) the remittance
    files. ``send`` is the connection to the services: it takes requests and returns them with their final responses,
    as ``fetch.fetch`` does. Returns one row per request sent with the ``tries`` it took and whether its answer is ``stored``.
    """
    book = Ledger(catalogue.sparkSession, ledger or f"{folder}/responses", send)
    first, new_first = book.sent(fetch.page_requests(catalogue, entities), "first_pages")
    described, new_described = book.sent(fetch.cube_metadata_requests(cube_paths), "cube_metadata")
    more, new_more = book.sent(fetch.follow_up_requests(first), "more_pages")
    pages = first.unionByName(more)
    data, new_data = book.sent(fetch.cube_data_requests(described), "cube_data")
    texts, new_texts = book.sent(fetch.file_requests(files), "files")

    new_id = F.monotonically_increasing_id()
    write_table(pages.where(ANSWERED).select(
        new_id.alias("fetch_id"), "country_code", F.col("series_code").alias("indicator_code"), "page",
        F.lit(fetch.DEFAULT_PER_PAGE).alias("per_page"), "fetched_at", "http_status", F.col("attempts").alias("attempt"),
        "body", "error"), f"{folder}/indicator_pages.parquet")
    cubes = described.withColumn("kind", F.lit("metadata")).unionByName(data.withColumn("kind", F.lit("data")))
    write_table(cubes.where(ANSWERED).select(
        new_id.alias("response_id"), "country_code", "table_path", "series_code", "kind", "fetched_at", "http_status",
        "body"), f"{folder}/cube_responses.parquet")
    lines = texts.where(ANSWERED).select("country_code", F.col("url").alias("file_name"), "fetched_at",
                                         F.posexplode(F.split(F.regexp_replace("body", "\r?\n\\z", ""), "\r?\n")).alias("position", "line"))
    write_table(lines.select(
        new_id.alias("line_id"), "country_code", "file_name", (F.col("position") + 1).alias("line_no"), "line",
        F.col("fetched_at").alias("received_at")), f"{folder}/remittance_csv_lines.parquet")
    write_table(catalogue, f"{folder}/series_catalogue.parquet")

    return reduce(DataFrame.unionByName, [
        _report(new_first.unionByName(new_more), "WORLD_BANK", "page", "series_code", F.col("page")),
        _report(new_described, "PSA", "metadata", "series_code"), _report(new_data, "PSA", "data", "series_code"),
        _report(new_texts, "BSP", "file", "url")])
