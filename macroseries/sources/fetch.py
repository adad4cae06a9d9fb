"""Fetching raw responses from the statistics services, on the executors.

Requests are rows of a DataFrame: one per entity and catalogued series (the first page
of a paged indicator, the metadata and data of a cube, or a remittance file). The
request table is repartitioned to cap how many requests run at once, and each task
fetches its rows with ``mapInPandas``, retrying a failed attempt up to three times with
exponential waits bounded to 2-30 s. Every response is kept as it came (status, body,
error, attempts); decoding happens later from the stored responses, so a re-run task
never decodes a half-fetched series.

The transport is a parameter: a function from a request (a dict of the row) and the
attempt number to ``(status, body, error)``. The default uses HTTP GET.
"""

from __future__ import annotations

import http.client
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroseries.sources import pages

PAGE_URL = "https://api.worldbank.org/v2/country/{country}/indicator/{code}?format=json&per_page={per_page}&page={page}"
CUBE_URL = "https://openstat.psa.gov.ph/PXWeb/api/v1/en/{path}"
DEFAULT_PER_PAGE = 100
RESPONSES_AT_ONCE = 20

RESPONSE_COLUMNS = "http_status int, body string, error string, attempts int, fetched_at timestamp"

Transport = Callable[[dict, int], tuple]

# The task-side functions of this module travel with the job by value, so executors run
# them without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_transport(timeout: float = 30.0) -> Transport:
    """GET the request's url, or POST its ``payload`` when it has one; a file request reads
    the file. A transport error gives status None and the error text."""

    def get(request: dict, attempt: int):
        if request.get("request_kind") == "file":
            try:
                import pyarrow.fs as pafs

                fs, path = pafs.FileSystem.from_uri(request["url"]) if "://" in request["url"] else (
                    pafs.LocalFileSystem(), request["url"])
                with fs.open_input_stream(path) as f:
                    return 200, f.read().decode("utf-8-sig"), None
            except (OSError, ValueError) as exc:
                return None, None, str(exc)
        payload = request.get("payload")
        data = payload.encode("utf-8") if isinstance(payload, str) else None
        req = urllib.request.Request(request["url"], data=data,
                                     headers={"Content-Type": "application/json"} if data else {})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, str(exc)
        except (urllib.error.URLError, http.client.HTTPException, OSError, UnicodeDecodeError) as exc:
            return None, None, str(exc)

    return get


def page_requests(catalogue: DataFrame, entities: DataFrame, per_page: int = DEFAULT_PER_PAGE) -> DataFrame:
    """First-page requests for every entity and catalogued paged indicator."""
    # The catalogue is a fixed list of known series (tens of rows), read once on the driver.
    codes = [r.series_code for r in catalogue.where(F.col("source") == "WORLD_BANK").select("series_code").collect()]
    req = entities.select("country_code", F.explode(F.array(*[F.lit(c) for c in codes])).alias("series_code"))
    return req.select(
        F.lit("page").alias("request_kind"), "country_code", "series_code", F.lit(1).alias("page"),
        F.format_string(PAGE_URL.replace("{country}", "%1$s").replace("{code}", "%2$s")
                        .replace("{per_page}", str(per_page)).replace("{page}", "%3$d"),
                        "country_code", "series_code", F.lit(1)).alias("url"),
    )


def follow_up_requests(first_responses: DataFrame, per_page: int = DEFAULT_PER_PAGE) -> DataFrame:
    """Requests for pages 2..N of each series, from the page count its first page reports."""
    as_pages = first_responses.select(
        F.lit(0).cast("bigint").alias("fetch_id"), "country_code",
        F.col("series_code").alias("indicator_code"), "page", F.lit(per_page).alias("per_page"),
        "fetched_at", "http_status", F.lit(1).alias("attempt"), "body", "error",
    )
    nxt = pages.expand_pages(pages.with_usability(as_pages))
    return nxt.select(
        F.lit("page").alias("request_kind"), "country_code", F.col("indicator_code").alias("series_code"), "page",
        F.format_string(PAGE_URL.replace("{country}", "%1$s").replace("{code}", "%2$s")
                        .replace("{per_page}", str(per_page)).replace("{page}", "%3$d"),
                        "country_code", "indicator_code", "page").alias("url"),
    )


def _fetcher(transport: Transport, max_attempts: int, min_wait: float, max_wait: float):
    def fetch_all(batches):
        for pdf in batches:
            columns, out = [*pdf.columns, "http_status", "body", "error", "attempts", "fetched_at"], []
            for request in pdf.to_dict("records"):
                if len(out) == RESPONSES_AT_ONCE:  # bodies can be large
                    yield pd.DataFrame(out, columns=columns)
                    out = []
                status = body = error = None
                attempt = 0
                while attempt < max_attempts:
                    attempt += 1
                    status, body, error = transport(request, attempt)
                    if status == 200:
                        break
                    if attempt < max_attempts:
                        time.sleep(min(max_wait, min_wait * 2 ** (attempt - 1)))
                out.append({**request, "http_status": status, "body": body, "error": error, "attempts": attempt,
                            "fetched_at": pd.Timestamp.now(tz="UTC").tz_localize(None)})
            yield pd.DataFrame(out, columns=columns)

    return fetch_all


def fetch(requests: DataFrame, transport: Transport | None = None, concurrency: int = 8, max_attempts: int = 3,
          min_wait: float = 2.0, max_wait: float = 30.0) -> DataFrame:
    """Fetch every request with retries; one row per request with its final response.

    The result is computed lazily: write it once (``write_table``) before using it more
    than once, so that no request is sent twice.
    """
    transport = transport or http_transport()
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in requests.schema.fields)}, {RESPONSE_COLUMNS}"
    return requests.repartition(concurrency).mapInPandas(_fetcher(transport, max_attempts, min_wait, max_wait), schema)


def cube_metadata_requests(series_paths: DataFrame) -> DataFrame:
    """Metadata requests for each entity's cube tables: ``(country_code, series_code, table_path)``."""
    return series_paths.select(
        F.lit("cube_metadata").alias("request_kind"), "country_code", "series_code", "table_path",
        F.concat(F.lit(CUBE_URL.replace("{path}", "")), F.col("table_path")).alias("url"),
        F.lit(None).cast("string").alias("payload"),
    )


def cube_data_requests(metadata_responses: DataFrame) -> DataFrame:
    """One data request per answered metadata request: the national code of the geography dimension
    and every code of the others, asking for json-stat. Metadata without dimensions selects nothing,
    which asks for the whole cube."""
    from macroseries.sources.cubes import plan_cube_requests

    meta = metadata_responses.select(
        F.xxhash64("country_code", "series_code", "table_path").alias("response_id"), "country_code", "table_path",
        "series_code",
        F.lit("metadata").alias("kind"), "fetched_at", "http_status", "body",
    )
    plan = plan_cube_requests(meta)
    item = F.struct(F.col("dimension").alias("code"),
                    F.struct(F.lit("item").alias("filter"), F.col("selection").alias("values")).alias("selection"))
    per_cube = plan.groupBy("response_id", "country_code", "series_code").agg(
        F.sort_array(F.collect_list(F.struct("position", item.alias("q")))).alias("dims")
    )
    selected = F.coalesce(F.transform("dims", lambda d: d["q"]), F.array())
    query = F.to_json(F.struct(selected.alias("query"),
                               F.struct(F.lit("json-stat").alias("format")).alias("response")))
    answered = meta.where("http_status = 200").select("response_id", "country_code", "series_code", "table_path")
    return answered.join(per_cube.select("response_id", "dims"), "response_id", "left").select(
        F.lit("cube_data").alias("request_kind"), "country_code", "series_code", "table_path",
        F.concat(F.lit(CUBE_URL.replace("{path}", "")), F.col("table_path")).alias("url"),
        query.alias("payload"),
    )


def file_requests(files: DataFrame) -> DataFrame:
    """Requests to read remittance files: ``(country_code, file_name)``."""
    return files.select(F.lit("file").alias("request_kind"), "country_code",
                        F.lit("OFW_CASH_REMIT").alias("series_code"), F.col("file_name").alias("url"))
