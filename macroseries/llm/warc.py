"""Deterministic WARC archives of web pages, written and read by Spark tasks.

Records are sorted by page id over ranges of ids that hold about the same number of bytes, and each
range is written to files that roll at a compressed size. Headers, digests and record ids follow from
the page alone, so the same pages give the same files, byte for byte. Tasks write under temporary
names; a manifest lists what the successful attempts wrote, and only that is given its final name.
A page whose payload an earlier page has becomes a revisit record without the payload.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..sources.tables import new_run_folder, qualified_uri, read_table
from .columns import stored

LEAST_REVISIT = 100
LEAST_RANGE, MOST_RANGE = 32 << 20, 4 << 30
FILE_BYTES = 128 << 20
CAPTURED = "1970-01-01T00:00:00Z"
MANIFEST = "name string, temporary string, records long, bytes long, sha256 string"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_uri(page_id: int | None, repeat: int = 0) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}{f':{repeat}' if repeat else ''}>"


def page_of(uri: str) -> int | None:
    number = uri.strip("<>").split(":")[2]
    return None if number == "none" else int(number)


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str,
                repeat: int = 0) -> bytes:
    """One record with regenerated headers and digests; ``payload`` is left out of revisits."""
    digest = hashlib.sha256(payload).hexdigest()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"),
               ("WARC-Record-ID", record_uri(page_id, repeat)), ("WARC-Date", date),
               ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")),
               ("WARC-Payload-Digest", f"sha256:{digest}"),
               ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}")]
    if refers_to is not None:
        headers += [("WARC-Profile", PROFILE), ("WARC-Refers-To", record_uri(refers_to))]
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n").encode() + block + b"\r\n\r\n"


def _headers(stream: gzip.GzipFile) -> dict[str, str]:
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(": ")
        found[name.lower()] = value
    return found


def read_records(stream: gzip.GzipFile) -> Iterator[tuple]:
    """Every record as a tuple of ``RECORD``, its digests checked against its content."""
    while version := stream.readline():
        if version != b"WARC/1.1\r\n":
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = _headers(stream)
        block = stream.read(int(head["content-length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest, revisit = head["warc-payload-digest"].removeprefix("sha256:"), head["warc-type"] == "revisit"
        if (f"sha256:{hashlib.sha256(block).hexdigest()}" != head["warc-block-digest"]
                or not revisit and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest)):
            raise ValueError(f"damaged record {head['warc-record-id']}")
        yield (page_of(head["warc-record-id"]), size, digest, head["warc-type"],
               page_of(head["warc-refers-to"]) if revisit else None, head["warc-target-uri"])


def revisits(pages: DataFrame) -> DataFrame:
    """``(page_id, digest, refers_to)`` of pages whose payload of at least 100 bytes another page of smaller id has;
    ``refers_to`` is the smallest such id."""
    rows = (pages.where(F.octet_length("html") >= LEAST_REVISIT)
            .select("page_id", F.sha2("html", 256).alias("digest")))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    # The second key makes Spark shuffle the payloads' firsts anew, so that it can split a very frequent payload.
    return (rows.withColumn("k", F.xxhash64("digest"))
            .join(first.select("digest", "refers_to", F.xxhash64("digest").alias("k")), ["digest", "k"])
            .where(~F.col("refers_to").eqNullSafe(F.col("page_id")) & F.col("refers_to").isNotNull())
            .select("page_id", "digest", "refers_to"))


def range_starts(pages: DataFrame, range_bytes: int | None) -> list[int]:
    """The smallest id of every range but the first, where a range has about ``range_bytes`` of payload.

    By default ranges grow with the pages, from ``LEAST_RANGE`` to ``MOST_RANGE``. Payload is summed up in the order of
    ids, range by range side by side, and only the ranges' first ids come back, some 50,000 for 100 TB.
    """
    size = (F.coalesce(F.octet_length("html"), F.lit(0)) + 500).cast("long")
    rows = stored(pages.select("page_id", size.alias("bytes")), "sizes")
    rows = stored(rows.repartitionByRange("page_id").withColumn("part", F.spark_partition_id()), "sizes")
    parts = rows.groupBy("part").agg(F.sum("bytes").alias("n"))
    if range_bytes is None:
        total = parts.agg(F.sum("n")).first()[0] or 0
        range_bytes = min(MOST_RANGE, max(LEAST_RANGE, total // 256))
    before = parts.withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n")).drop("n")
    # Rows of one id are peers in this window, so they always share a range.
    upto = F.col("before") + F.sum("bytes").over(Window.partitionBy("part").orderBy("page_id"))
    found = (rows.join(before, "part").select("page_id", F.floor((upto - 1) / range_bytes).alias("range"))
             .groupBy("range").agg(F.min("page_id").alias("start")).where("start IS NOT NULL").orderBy("range").collect())
    return [r["start"] for r in found][1 if found and found[0]["range"] == 0 else 0:]


def range_of(page_id: Column, starts: list[int]) -> Column:
    """How many of the ordered ``starts`` are not above the id, by binary search; 0 for null."""
    every = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<long>") if starts else F.array().cast("array<long>")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(max(1, len(starts).bit_length())))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(every, at + step - 1) <= page_id, at + step).otherwise(at)).cast("long")


def write_archives(pages: DataFrame, folder: str, range_bytes: int | None = None, file_bytes: int = FILE_BYTES,
                   captured: str = CAPTURED) -> DataFrame:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``; other columns are ignored) as
    ``<folder>/pages-<range>-<part>.warc.gz`` and return the manifest, also stored as ``<folder>/manifest``.

    Null html is an empty payload; a page without id comes first and has no number in its record id; repeated rows
    get records of their own. An empty table gives an empty manifest. ``folder`` must be new.
    """
    spark = pages.sparkSession
    home = qualified_uri(spark, folder)
    temporary = f"{home}/_temporary-{uuid.uuid4().hex}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow.fs import FileSystem

        store, base = FileSystem.from_uri(temporary)
        store.create_dir(base, recursive=True)
        out, name, state, last, repeat, known = None, None, None, object(), 0, {}
        for batch in batches:
            finished = []
            for r in batch.itertuples(index=False):
                page_id = None if pd.isna(r.page_id) else int(r.page_id)
                if page_id != last:
                    last, repeat, known = page_id, -1, {}
                if r.refers_to is not None:  # comes before the page's own row
                    known[r.digest] = int(r.refers_to)
                    continue
                repeat += 1
                if out is None or name[0] != r.range or state[1] >= file_bytes:
                    part = name[1] + 1 if name and name[0] == r.range else 0
                    if out is not None:
                        out.close()
                        finished.append((*final, state[0], state[1], state[2].hexdigest()))
                    name, state = (r.range, part), [0, 0, hashlib.sha256()]
                    final = (f"pages-{r.range:08d}-{part:05d}.warc.gz", f"{uuid.uuid4().hex}")
                    out = store.open_output_stream(f"{base}/{final[1]}", compression=None)
                payload = (r.html or "").encode("utf-8", "replace")
                first = known.get(hashlib.sha256(payload).hexdigest()) if known else None
                record = warc_record(page_id, r.url, payload, first, captured, repeat)
                member = gzip.compress(record, 6, mtime=0)
                out.write(member)
                state[0], state[1] = state[0] + 1, state[1] + len(member)
                state[2].update(member)
            yield pd.DataFrame(finished, columns=columns)
        if out is not None:
            out.close()
            yield pd.DataFrame([(*final, state[0], state[1], state[2].hexdigest())], columns=columns)

    def publish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow.fs import FileSystem, FileType

        store, base = FileSystem.from_uri(home)
        drafts = FileSystem.from_uri(temporary)[1]
        for batch in batches:
            for r in batch.itertuples(index=False):
                draft = f"{drafts}/{r.temporary}"
                if store.get_file_info(draft).type != FileType.NotFound:  # else an earlier attempt moved it
                    store.move(draft, f"{base}/{r.name}")
            yield batch

    columns = [c.split()[0] for c in MANIFEST.split(", ")]
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    starts = range_starts(pages, range_bytes)
    # Pages travel once, to their range of ids; what they revisit travels there as rows of its own.
    rows = pages.unionByName(revisits(pages), allowMissingColumns=True).withColumn(
        "range", range_of(F.col("page_id"), starts))
    written = (rows.repartitionById(len(starts) + 1, F.col("range").cast("int"))
               .sortWithinPartitions("range", "page_id", F.col("refers_to").isNull(), "url", "html")
               .select("range", F.col("page_id").cast("string"), "url", "html", "digest",
                       F.col("refers_to").cast("string")).mapInPandas(write, MANIFEST))
    written.write.parquet(f"{folder}/_written")  # what the successful attempts wrote, fixed before any renaming
    spark.read.parquet(f"{folder}/_written").mapInPandas(publish, MANIFEST).drop("temporary").write.parquet(
        f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives in ``manifest``, columns as in ``RECORD``."""
    home = qualified_uri(manifest.sparkSession, folder)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow.fs import FileSystem

        store, base = FileSystem.from_uri(home)
        for batch in batches:
            for name in batch["name"]:
                found = []
                with store.open_input_stream(f"{base}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for record in read_records(stream):
                        found.append(record)
                        if len(found) == 5000:
                            yield frame(found)
                            found = []
                yield frame(found)

    def frame(found: list[tuple]) -> pd.DataFrame:
        rows = pd.DataFrame(found, columns=names, dtype="object")
        return rows.astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})

    names = [c.split()[0] for c in RECORD.split(", ")]
    # One task per file, as far as a job may have tasks.
    return manifest.select("name").repartition(max(1, min(20_000, manifest.count()))).mapInPandas(read, RECORD)


def warc_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every stored page, then list the records read back from the archives."""
    folder = new_run_folder(spark, "warc")
    return read_archives(write_archives(read_table(spark, tables_dir, "pages"), folder), folder).drop("url")
