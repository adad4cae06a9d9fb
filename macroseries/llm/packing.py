"""Packing documents into training sequences of a controlled source mixture.

Deficit round-robin: every source is a queue, and each window of tokens grants it credit in
proportion to its share of all tokens. A queue with enough credit is served; what it is owed,
or took too much, carries over to the next window. The corpus is packed in blocks side by
side, and each block starts with the credit that the blocks before it leave, which follows
from token counts alone. So the mixture holds across blocks as well as inside them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..sources.tables import read_table
from .columns import stored
from .tokens import worker_encoder

END = 1
BLOCK_TOKENS = 2_000_000
LEAST_PIECE = 256
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def tokenized(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, source, tokens, ids)``: little-endian ids of every whole text, an end token last."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        end = np.array([END], encoder.dtype).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [encoder.encode(t or "") + end for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["source"], pa.array([len(x) // encoder.dtype.itemsize for x in ids], pa.int64()),
                     pa.array(ids, pa.binary())], ["doc_id", "source", "tokens", "ids"])
    return (docs.select(F.col("doc_id").cast("long"), "source", "text")
            .mapInArrow(encode, "doc_id long, source string, tokens long, ids binary"))


def starting_credit(counts: DataFrame) -> DataFrame:
    """Per ``block`` and ``source`` of ``counts`` (with ``tokens``): the source's ``share`` of all tokens and
    the ``credit`` it starts the block with, its share of all tokens in earlier blocks less its own there."""
    blocks = counts.groupBy("block").agg(F.sum("tokens").alias("block_tokens"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("all_before", F.coalesce(F.sum("block_tokens").over(earlier), F.lit(0)))
    own = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("tokens").over(Window.partitionBy("source"))
    every = F.lit(counts.agg(F.sum("tokens")).first()[0] or 1).cast("double")
    return (counts.withColumn("share", total / every)
            .withColumn("own_before", F.coalesce(F.sum("tokens").over(own), F.lit(0)))
            .join(blocks, "block")
            .select("block", "source", "share", (F.col("share") * F.col("all_before") - F.col("own_before")).alias("credit")))


def fill_windows(left: np.ndarray, share: np.ndarray, credit: np.ndarray, window: int) -> Iterator[list[tuple[int, int]]]:
    """Per window, the tokens taken from each queue as ``(queue, tokens)``; ``left`` is what the queues hold.

    Every window is full. The last tokens fill windows of falling powers of two, which need no padding.
    """
    left, credit = left.copy(), credit.astype(float)
    while total := int(left.sum()):
        size = window if total >= window else 1 << (total.bit_length() - 1)
        credit += share * size
        space, taken = size, []
        # Queues that are owed a worthwhile piece first, then whoever is owed most, until the window is full.
        owed = np.flatnonzero((left > 0) & (credit >= min(LEAST_PIECE, size)))
        for q in owed[np.argsort(-credit[owed], kind="stable")]:
            n = int(min(space, left[q], credit[q]))
            if n:
                taken.append((int(q), n))
                left[q] -= n
                credit[q] -= n
                space -= n
        while space:
            open_ = np.flatnonzero(left > 0)
            q = int(open_[np.argmax(credit[open_])])
            n = int(min(space, left[q], LEAST_PIECE))
            taken.append((q, n))
            left[q] -= n
            credit[q] -= n
            space -= n
        yield taken


def pack_block(block: int, docs: pd.DataFrame, credits: dict, dtype: np.dtype, window: int) -> pd.DataFrame:
    """The pieces of one block's documents, sequence by sequence."""
    docs = docs.sort_values(["doc_id", "tokens"], kind="stable", na_position="first")
    queues = {source: rows.index.to_list() for source, rows in docs.groupby("source", dropna=False, sort=True)}
    names = [None if pd.isna(s) else s for s in queues]
    rows = list(queues.values())
    tokens, ids, doc_id = docs["tokens"].to_dict(), docs["ids"].to_dict(), docs["doc_id"].to_dict()
    left = np.array([sum(tokens[k] for k in q) for q in rows], np.int64)
    share = np.array([credits[s][0] for s in names])
    credit = np.array([credits[s][1] for s in names])
    at, start, found = [0] * len(rows), [0] * len(rows), []
    for number, taken in enumerate(fill_windows(left, share / share.sum(), credit, window)):
        offset = 0
        for q, n in taken:
            while n:
                k = rows[q][at[q]]
                length = min(n, tokens[k] - start[q])
                piece = np.frombuffer(ids[k], dtype, length, start[q] * dtype.itemsize).astype("<u4")
                found.append((doc_id[k], start[q], length, zlib.crc32(piece), tokens[k], (block << 32) + number, offset))
                offset, n, start[q] = offset + length, n - length, start[q] + length
                if start[q] == tokens[k]:
                    at[q], start[q] = at[q] + 1, 0
    return pd.DataFrame(found, columns=[c.split()[0] for c in PIECE.split(", ")])


def pack(docs: DataFrame, tokenizer: str, window: int = 2048) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id``, ``text``, ``source``; other columns are ignored) into sequences of
    ``window`` tokens; one row per piece of a document.

    Null and empty texts are a single end token. Rows without source form a queue of their own. A repeated row is
    packed again. Sequences are full but for the last ones of each block, whose lengths are powers of two. An
    empty table gives no piece.
    """
    wide = np.dtype(worker_encoder(tokenizer).dtype)
    rows = stored(tokenized(docs, tokenizer), "tokens")
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_TOKENS))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "tokens"), F.lit(blocks)))
    credit = stored(starting_credit(rows.groupBy("block", "source").agg(F.sum("tokens").alias("tokens"))), "credit")

    def pieces(key: tuple[pa.Scalar, ...], texts: pa.Table, credits: pa.Table) -> pa.Table:
        known = {r["source"]: (r["share"], r["credit"]) for r in credits.to_pylist()}
        found = pack_block(key[0].as_py(), texts.to_pandas(integer_object_nulls=True), known, wide, window)
        return pa.Table.from_pandas(found, schema=schema, preserve_index=False)

    schema = pa.schema([(c.split()[0], pa.int64()) for c in PIECE.split(", ")])
    return rows.groupBy("block").cogroup(credit.groupBy("block")).applyInArrow(pieces, PIECE)


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all stored documents in sequences of 2,048 tokens; ``TOKENIZER_DIR`` names the vocabularies."""
    return pack(read_table(spark, tables_dir, "documents"),
                os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
