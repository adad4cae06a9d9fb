"""Removal of long passages that repeat within or across documents.

Fixed-block anchors find the candidates: every text's non-overlapping blocks of ten words are
the index, and every rolling window of ten words probes it. Any repeat of twenty words
contains a whole block of its first occurrence, so no repeat escapes. Hits are then extended to the
exact repeats: the windows of twenty words around a hit are compared across the corpus, and all
but the first occurrence of each are removed.

Windows travel packed, a few bytes each and thousands to a row. Of windows that repeat within one
batch of documents only the first is compared with other batches, so a passage that a third of all
documents share costs its bucket one entry per batch. The places of the others go by document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import read_table

BLOCK = 10
WINDOW = 2 * BLOCK
BASE = np.uint64(0x100000001B3)
MIX = np.uint64(0x9E3779B97F4A7C15)
BATCH_WORDS = 1_000_000
BUCKET_WORDS = 2_000_000
NO_ID = -(1 << 63)
PACK = "bucket long, settled boolean, ids binary, places binary, keys binary"
PACK_ARROW = pa.schema([("bucket", pa.int64()), ("settled", pa.bool_()), ("ids", pa.binary()),
                        ("places", pa.binary()), ("keys", pa.binary())])
FOUND = "bucket long, ids binary, places binary"
FOUND_ARROW = pa.schema([("bucket", pa.int64()), ("ids", pa.binary()), ("places", pa.binary())])
HITS_ARROW = pa.schema([("doc_id", pa.int64()), ("hits", pa.binary())])


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word."""
    found, inverse = np.zeros(len(tokens), np.uint64), np.uint64(pow(int(BASE), -1, 1 << 64))
    for at in range(0, len(tokens), 1 << 16):
        part = tokens[at:at + (1 << 16)]
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)))
        starts = np.concatenate((np.zeros(1, np.int64), ends[:-1]))
        codes = np.frombuffer(b"".join(part), np.uint8).astype(np.uint64) + np.uint64(1)
        run = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * np.cumprod(np.full(len(codes), BASE)))))
        found[at:at + len(part)] = (run[ends] - run[starts]) * np.cumprod(np.full(len(codes), inverse))[starts]
    return scrambled(found)


def block_hashes(words: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit hash per run of ten words; the last nine positions have none."""
    n = max(0, len(words) - BLOCK + 1)
    total = np.full(n, salt, np.uint64)
    for k in range(BLOCK):
        total = total * MIX + words[k:k + n]
    return scrambled(total)


class Batch:
    """Some documents, in order of their ids, as one run of words."""

    def __init__(self, docs: list[tuple[int, list[bytes], np.ndarray | None]]):
        docs.sort(key=lambda d: d[0])
        self.lengths = np.array([len(t) for _, t, _ in docs], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.ids = np.repeat(np.array([i for i, _, _ in docs], np.int64), self.lengths)
        self.places = np.arange(len(self.ids)) - np.repeat(self.starts, self.lengths)
        self.left = np.repeat(self.lengths, self.lengths) - self.places
        self.words = word_hashes([w for _, t, _ in docs for w in t])
        self.hits = [h for _, _, h in docs]


def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
    """Whole documents (``doc_id``, ``text``, maybe ``hits``) until there are enough words for a batch."""
    docs, n = [], 0
    for table in tables:
        hits = table.column("hits") if "hits" in table.schema.names else None
        for k, (doc_id, text) in enumerate(zip(table.column("doc_id").to_pylist(), table.column("text"))):
            tokens = tokens_of(text)
            docs.append((doc_id, tokens, None if hits is None else np.frombuffer(hits[k].as_py(), "<i4")))
            n += len(tokens)
            if n >= BATCH_WORDS:
                yield Batch(docs)
                docs, n = [], 0
    if docs:
        yield Batch(docs)


def planes(values: np.ndarray, width: int = 8) -> bytes:
    """The lowest ``width`` bytes of each value, all first bytes before all second ones: bytes that hardly
    change then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1)[:, :width].T).tobytes()


def from_planes(data: bytes, width: int = 8) -> np.ndarray:
    found = np.zeros((len(data) // width, 8), np.uint8)
    found[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return found.view(np.int64).ravel()


def owner_buckets(ids: np.ndarray, buckets: int) -> np.ndarray:
    return (scrambled(ids.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def packed(ids: np.ndarray, places: np.ndarray, first: np.ndarray, second: np.ndarray | None,
           buckets: int) -> Iterator[pa.RecordBatch]:
    """Windows by bucket. Where a window repeats within this batch, the later ones are ``settled``, since they
    need no other batch to tell, and the first is marked by the lowest bit of its place. Settled windows are in
    the bucket of their document, so that a frequent window does not fill its own."""
    order = np.argsort(first, kind="stable") if second is None else np.lexsort((second, first))
    same = first[order][1:] == first[order][:-1]
    if second is not None:
        same &= second[order][1:] == second[order][:-1]
    later, twice = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
    later[order[1:]] = same
    twice[order[:-1]] = same
    if len(order):  # a repeated row's windows are the first occurrence, too
        head = order[np.maximum.accumulate(np.where(later[order], 0, np.arange(len(order))))]
        later[order] &= (ids[order] != ids[head]) | (places[order] != places[head])
    bucket = np.where(later, owner_buckets(ids, buckets), ((first & np.uint64(0xFFFFFF)) % np.uint64(buckets)).astype(np.int64))
    marked = 2 * places + twice
    for settled in (True, False):
        rows = np.flatnonzero(later == settled)
        rows = rows[np.argsort(bucket[rows], kind="stable")]
        parts = np.split(rows, np.flatnonzero(np.diff(bucket[rows])) + 1) if len(rows) else []
        keys = [b"" if settled else planes(first[p] >> np.uint64(24), 5) if second is None
                else planes(first[p] >> np.uint64(16), 6) + planes(second[p] >> np.uint64(16), 6) for p in parts]
        if parts:
            yield pa.RecordBatch.from_arrays([
                pa.array([bucket[p[0]] for p in parts], pa.int64()), pa.array([settled] * len(parts)),
                pa.array([planes(ids[p]) for p in parts], pa.binary()),
                pa.array([planes(marked[p], 5) for p in parts], pa.binary()), pa.array(keys, pa.binary())],
                schema=PACK_ARROW)


def unpacked(table: pa.Table, key_bytes: int) -> tuple[np.ndarray, ...]:
    """``(ids, places, twice, keys)`` of the packed windows in ``table``; keys as columns of 64 bits."""
    ids = np.concatenate([np.zeros(0, np.int64), *(from_planes(x) for x in table["ids"].to_pylist())])
    marked = np.concatenate([np.zeros(0, np.int64), *(from_planes(x, 5) for x in table["places"].to_pylist())])
    if key_bytes == 5:
        keys = [np.concatenate([np.zeros(0, np.int64), *(from_planes(x, 5) for x in table["keys"].to_pylist())])]
    else:
        halves = [(x[:len(x) // 2], x[len(x) // 2:]) for x in table["keys"].to_pylist()]
        keys = [np.concatenate([np.zeros(0, np.int64), *(from_planes(h[k], 6) for h in halves)]) for k in (0, 1)]
    return ids, marked >> 1, (marked & 1).astype(bool), keys


def to_owners(ids: np.ndarray, places: np.ndarray, buckets: int) -> pa.Table:
    """Places packed by bucket of their documents."""
    bucket = owner_buckets(ids, buckets)
    order = np.argsort(bucket, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []
    return pa.Table.from_arrays([
        pa.array([bucket[p[0]] for p in parts], pa.int64()), pa.array([planes(ids[p]) for p in parts], pa.binary()),
        pa.array([planes(places[p], 4) for p in parts], pa.binary())], schema=FOUND_ARROW)


def by_document(table: pa.Table) -> pa.Table:
    """One row per document with all its places."""
    ids = np.concatenate([from_planes(x) for x in table["ids"].to_pylist()])
    places = np.concatenate([from_planes(x, 4) for x in table["places"].to_pylist()])
    order = np.argsort(ids, kind="stable")
    ids, data = ids[order], places[order].astype("<i4")
    first = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
    offsets = (np.append(first, len(ids)) * 4).astype(np.int32)
    found = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pa.Table.from_arrays([pa.array(ids[first]), found], schema=HITS_ARROW)


def meet(rows: DataFrame, key_bytes: int, buckets: int) -> DataFrame:
    """Compare packed windows bucket by bucket. With 5 bytes: the places of all windows that occur twice, once at
    a block boundary. With 12: those of all but the first occurrence."""
    def compare(table: pa.Table) -> pa.Table:
        settled = table.filter(table["settled"])
        ids, places, _, _ = unpacked(settled, key_bytes)
        own, at, twice, keys = unpacked(table.filter(pa.compute.invert(table["settled"])), key_bytes)
        order = np.lexsort((at, own, *keys[::-1]))
        new = np.ones(len(order), bool)
        new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        if not len(order):
            chosen = order
        elif key_bytes == 5:
            anchored = np.logical_or.reduceat((at[order] % BLOCK == 0) | twice[order], first)
            several = np.diff(np.append(first, len(order))) > 1
            chosen = order[(anchored & several)[group] | twice[order]]
        else:
            head = order[first][group]
            chosen = order[(own[order] != own[head]) | (at[order] != at[head])]
        return to_owners(np.concatenate((ids, own[chosen])), np.concatenate((places, at[chosen])), buckets)
    return (rows.groupBy("bucket").applyInArrow(compare, FOUND)
            .groupBy("bucket").applyInArrow(by_document, "doc_id long, hits binary"))


def shrunk(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with ``text`` compressed, which halves what the joins move."""
    from zstandard import ZstdCompressor

    squeeze = ZstdCompressor(level=3).compress
    for table in tables:
        for at in range(0, table.num_rows, 500):
            part = table.slice(at, 500)
            texts = [squeeze(t.as_buffer()) if t.is_valid else None for t in part["text"]]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(texts, pa.binary())], ["doc_id", "text"])


def tokens_of(text: pa.Scalar) -> list[bytes]:
    """The words of a text or of a compressed text."""
    if not text.is_valid:
        return []
    if pa.types.is_string(text.type) or pa.types.is_large_string(text.type):
        return text.as_buffer().to_pybytes().split()
    from zstandard import ZstdDecompressor
    return ZstdDecompressor().decompress(text.as_buffer()).split()


def repeated_windows(docs: DataFrame, moved: DataFrame, buckets: int) -> DataFrame:
    """``(doc_id, hits)``: where each document has windows of twenty words that start earlier elsewhere.
    ``moved`` is ``docs`` with its text compressed."""
    def probe(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches(tables):
            hashes = block_hashes(b.words)
            whole = b.left[:len(hashes)] >= BLOCK
            yield from packed(b.ids[:len(hashes)][whole], b.places[:len(hashes)][whole], hashes[whole], None, buckets)

    def extend(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches(tables):
            near = np.zeros(len(b.words) + 1, np.int64)  # windows that contain a hit
            for start, hits in zip(b.starts, b.hits):
                np.add.at(near, start + np.maximum(hits - BLOCK, 0), 1)
                np.add.at(near, start + hits + 1, -1)
            at = np.flatnonzero((np.cumsum(near)[:-1] > 0) & (b.left >= WINDOW))
            keys = [scrambled(h[at] * MIX + h[at + BLOCK]) for h in (block_hashes(b.words), block_hashes(b.words, 1))
                    ] if len(at) else [np.zeros(0, np.uint64)] * 2
            yield from packed(b.ids[at], b.places[at], *keys, buckets)

    hits = meet(docs.mapInArrow(probe, PACK), 5, buckets)
    return meet(moved.join(hits, "doc_id").mapInArrow(extend, PACK), 12, buckets)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``; other columns are ignored) without its repeated passages:
    ``kept_text`` (words joined by one space), ``n_words`` and ``n_removed``.

    A word goes if a window of twenty words around it also starts earlier: in a document of smaller id, or
    earlier in the same one. Null and empty texts have no words. Rows without id rank first, as one document.
    Rows that share an id count as one document: they do not remove each other's words. An empty table gives no row.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    letters = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    moved = docs.mapInArrow(shrunk, "doc_id long, text binary").withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    found = repeated_windows(docs, moved, max(1, letters // (6 * BUCKET_WORDS)))

    def cut(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for at in range(0, table.num_rows, 500):
                part, rows = table.slice(at, 500), []
                for doc_id, text, hits in zip(part["doc_id"].to_pylist(), part["text"], part["hits"].to_pylist()):
                    tokens = tokens_of(text)
                    kept = tokens
                    if hits:
                        cover, places = np.zeros(len(tokens) + WINDOW + 1, np.int64), np.frombuffer(hits, "<i4")
                        places = places[places + WINDOW <= len(tokens)]
                        np.add.at(cover, places, 1)
                        np.add.at(cover, places + WINDOW, -1)
                        kept = [tokens[k] for k in np.flatnonzero(np.cumsum(cover)[:len(tokens)] == 0)]
                    rows.append((None if doc_id == NO_ID else doc_id, b" ".join(kept).decode("utf-8", "replace"),
                                 len(tokens), len(tokens) - len(kept)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("kept_text", pa.string()), ("n_words", pa.int64()),
                        ("n_removed", pa.int64())])
    return (moved.join(found, "doc_id", "left")
            .mapInArrow(cut, "doc_id long, kept_text string, n_words long, n_removed long"))


def substring_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every stored document, and the digest of what is left."""
    return (without_repeats(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))
