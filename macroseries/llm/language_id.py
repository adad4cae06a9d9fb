"""Language identification: sparse multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed n-grams of one to three characters. The weights are
fitted by follow-the-regularised-leader steps with L1 and L2 penalties, which leave most at
zero, and a temperature fitted on rows set aside turns the outputs into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from .features import char_grams, code_points, counted, segments, softmax
from .training import training_features

SIZES = (1, 2, 3)
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (2 ** bits, languages), with the inverse document frequencies
    bias: np.ndarray
    temperature: float
    bits: int

    def probabilities(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for part in segments(text.lower(), max(SIZES) - 1):
            for ids in char_grams(code_points(part), SIZES, self.bits):
                total += self.weights[ids].sum(axis=0)
                n += len(ids)
        return softmax((total / max(n, 1) + self.bias) / self.temperature)


class FollowTheLeader:
    """FTRL-proximal steps for a softmax over sparse rows."""

    def __init__(self, features: int, classes: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02,
                 l2: float = 0.1):
        self.z, self.n = np.zeros((features, classes)), np.zeros((features, classes))
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, ids: np.ndarray | slice) -> np.ndarray:
        z = self.z[ids]
        rate = (self.beta + np.sqrt(self.n[ids])) / self.alpha + self.l2
        return np.where(np.abs(z) > self.l1, (np.sign(z) * self.l1 - z) / rate, 0.0)

    def step(self, ids: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(ids)
        error = softmax(values @ w)
        error[label] -= 1
        g = np.outer(values, error)
        n = self.n[ids]
        self.z[ids] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[ids] = n + g * g


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the outputs under which the true labels are likeliest."""
    def loss(t: float) -> float:
        return -np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.02, 20, 200), key=loss))


def fit_language_model(rows: DataFrame, training_docs: int = 2000, bits: int = 18, passes: int = 3,
                       seed: int = 3) -> LanguageModel | None:
    """Fit on about ``training_docs`` whole texts of ``rows`` (``doc_id``, ``text``, ``label``), as many per
    language as there are, up to an even share. Every fifth of them only sets the temperature. None without rows."""
    def features(text: str) -> tuple[np.ndarray, np.ndarray]:
        return counted(x for part in segments(text.lower(), max(SIZES) - 1)
                       for x in char_grams(code_points(part), SIZES, bits))

    sample = training_features(rows.where(F.col("text").rlike("\\p{L}") & F.col("label").isNotNull()),
                               features, training_docs)
    if not sample:
        return None
    languages = sorted({label for label, _, _ in sample})
    spread = np.zeros(1 << bits)
    for _, ids, _ in sample:
        spread[ids] += 1
    idf = np.log((1 + len(sample)) / (1 + spread)) + 1
    scale = 1 / np.mean([np.linalg.norm(v * idf[ids]) for _, ids, v in sample])
    always = np.int32(1 << bits)  # the bias is a feature that every text has
    data = [(np.append(ids, always), np.append(v * idf[ids] * scale, 1.0), languages.index(label))
            for label, ids, v in sample]
    order = np.random.default_rng(seed).permutation(len(data))
    held = order[::5] if len(data) >= 5 * len(languages) else order
    leader = FollowTheLeader((1 << bits) + 1, len(languages))
    for _ in range(passes):
        for k in order if held is order else np.setdiff1d(order, held, assume_unique=True):
            leader.step(*data[k])
    w = leader.weights(slice(None))
    logits = np.array([data[k][1] @ w[data[k][0]] for k in held])
    return LanguageModel(languages, (w[:-1] * idf[:, None] * scale).astype(np.float32), w[-1],
                         _temperature(logits, np.array([data[k][2] for k in held])), bits)


def predicted_language(text: Column, model: LanguageModel | None) -> Column:
    """Struct of ``lang`` and ``score``. Null texts and texts without a letter are ``und`` with score 0,
    as is everything without a model."""
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            p = np.array([model.probabilities(t or "") for t in texts]).reshape(len(texts), -1)
            yield pd.DataFrame({"lang": [model.languages[k] for k in p.argmax(axis=1)], "score": p.max(axis=1)})

    lettered = F.coalesce(text.rlike("\\p{L}"), F.lit(False))
    # Marked so that a later filter on the result does not run it a second time.
    return F.when(lettered, predict.asNondeterministic()(text)).otherwise(nothing)


def third(doc_id: Column) -> Column:
    """Which third of the documents a row belongs to; the middle one is held out from learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3


def learnable(docs: DataFrame) -> DataFrame:
    return (docs.where((third(F.col("doc_id")) != 1) & F.col("lang").isNotNull())
            .select("doc_id", "text", F.col("lang").alias("label")))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Language of every row of ``docs`` (``doc_id``, ``text``, ``lang``; other columns are ignored), learned
    from the rows that are not ``held_out`` and have a ``lang``. Rows without id are never learned from.

    Null texts and texts without a letter are ``und`` with score 0, as is every text if nothing can be learned. Repeated
    rows are each judged alike; an empty table gives no row."""
    rows = docs.select("doc_id", "text", "lang")
    model = fit_language_model(learnable(rows))
    return (rows.select("doc_id", F.coalesce(third(F.col("doc_id")) == 1, F.lit(False)).alias("held_out"),
                        predicted_language(F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every stored document."""
    return identify_languages(read_table(spark, tables_dir, "documents"))
