"""Quality classification with supervised subword embeddings.

A text is the average of learned vectors of its hashed words, word pairs and character
n-grams; a softmax over that average gives the quality label. Vectors and output layer are
trained together by stochastic gradient descent. For scoring, vectors and output layer
multiply out to one number per feature, so a text costs one table look-up per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from .features import BASE, MIX, char_grams, code_points, counted, segments, slots
from .training import training_features

SIZES = (3, 4)

THRESHOLD = 0.3


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return np.cumprod(np.full(n, BASE)), np.cumprod(np.full(n, inverse))


def text_features(text: str, bits: int) -> Iterator[np.ndarray]:
    """Feature slots of words, word pairs and character n-grams, case kept.

    A pair is hashed as the difference of its words' hashes, so all immediate repetitions
    share one feature, whatever the word.
    """
    for part in segments(text, 0):
        codes = code_points(part)
        yield from char_grams(codes, SIZES, bits)
        white = (codes == 32) | ((codes >= 9) & (codes <= 13))
        edges = np.flatnonzero(np.diff(np.concatenate(([True], white, [True])).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        if len(starts):
            powers, inverses = _powers(len(codes))
            run = np.concatenate((np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * powers)))
            hashes = (run[ends] - run[starts]) * inverses[starts]
            hashes ^= hashes >> np.uint64(29)
            yield slots(hashes + MIX, bits)
            yield slots(np.diff(hashes) + np.uint64(7), bits)


@dataclass(frozen=True)
class QualityModel:
    """``weights``: what each feature adds to the log odds of good quality."""

    weights: np.ndarray
    bias: float
    bits: int

    def score(self, text: str) -> float:
        total, n = 0.0, 0
        for ids in text_features(text, self.bits):
            total += float(self.weights[ids].sum(dtype=np.float64))
            n += len(ids)
        return float(1 / (1 + np.exp(-np.clip(total / max(n, 1) + self.bias, -30, 30))))


def fit_quality_model(rows: DataFrame, texts: DataFrame, training_docs: int = 3000, bits: int = 18, width: int = 8, passes: int = 8,
                      rate: float = 1.0, seed: int = 5) -> QualityModel:
    """Fit on about ``training_docs`` whole ``texts`` (``doc_id``, ``text``) with a label in ``rows`` (``doc_id``,
    ``label`` 0 or 1; each pair once), both labels alike as far as there are rows. The log odds are then shifted to the labels' true shares. Without rows of both
    labels every text scores the share of label 1, or a half if there are none."""
    rows = rows.where(F.col("label").isin(0, 1))
    shares = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    odds = np.log((shares.get(1, 0) + 1e-3) / (shares.get(0, 0) + 1e-3))
    nothing = QualityModel(np.zeros(1 << bits, np.float32), float(odds), bits)
    if len(shares) < 2:
        return nothing
    sample = training_features(rows, lambda text: counted(text_features(text or "", bits)), training_docs,
                               texts)
    labels = np.array([int(label) for label, _, _ in sample])
    if not 0 < labels.sum() < len(labels):
        return nothing
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / width, 1 / width, (1 << bits, width)).astype(np.float32)
    output, bias = np.zeros((width, 2), np.float32), np.zeros(2, np.float32)
    steps = passes * len(sample)
    for k in range(steps):
        if k % len(sample) == 0:
            order = rng.permutation(len(sample))
        _, ids, values = sample[order[k % len(sample)]]
        speed = np.float32(rate * (1 - k / steps))
        mean = values @ vectors[ids]
        logits = mean @ output + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[order[k % len(sample)]]] -= 1
        back = output @ error
        output -= speed * np.outer(mean, error)
        bias -= speed * np.float32(0.1) * error
        # Each vector moves by its share of the text; the factor makes up for thousands of shares.
        vectors[ids] -= speed * np.outer(values * np.float32(20), back)
    shift = odds - np.log(labels.sum() / (len(labels) - labels.sum()))
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32),
                        float(bias[1] - bias[0] + shift), bits)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability of label 1; null counts as empty and scores by the labels' shares."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t or "") for t in texts], dtype="float64")
    return score(text)


def fifth(doc_id: Column) -> Column:
    """Which fifth of the documents a row belongs to; the first is held out from learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``score`` and ``predicted`` label of every row of ``docs`` (``doc_id``, ``text``), learned from the rows
    that are not ``held_out`` and have a ``quality`` in ``labels`` (``doc_id``, ``quality``).

    Null texts count as empty. Repeated rows are each scored alike; an empty table gives no row."""
    rows = docs.select("doc_id", "text")
    known = labels.where(fifth(F.col("doc_id")) != 0).select("doc_id", F.col("quality").alias("label"))
    model = fit_quality_model(known.join(rows.select("doc_id"), "doc_id", "left_semi").distinct(), rows)
    return (rows.select("doc_id", F.coalesce(fifth(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
                        quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def quality_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned quality score of every stored document."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
