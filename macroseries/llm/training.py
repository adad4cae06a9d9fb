"""Bounded training samples: chosen and turned into features on executors, fitted by the caller."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from .columns import uniform


def training_features(rows: DataFrame, features: Callable[[str], tuple[np.ndarray, np.ndarray]],
                      size: int, texts: DataFrame | None = None) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """About ``size`` random rows of ``rows`` (``doc_id``, ``text``, ``label``), spread evenly over the
    labels, as ``(label, feature ids, values)`` in a fixed order. All rows of a rare label are taken.
    Where ``texts`` (``doc_id``, ``text``) has the texts, ``rows`` needs none and each id and label once."""
    found = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not found:
        return []
    share = size / len(found)
    rate = F.lit(0.0)
    for label, n in found.items():
        rate = F.when(F.col("label") == F.lit(label), min(1.0, share / n)).otherwise(rate)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [features(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                "ids": [i.tobytes() for i, _ in made], "shares": [v.tobytes() for _, v in made]})

    chosen = rows.where(uniform(F.col("doc_id"), F.lit("train")) < rate)
    if texts is not None:  # the sample goes to the texts; it has about ``size`` rows however many labels there are
        chosen = texts.join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")
    got = (chosen.select("doc_id", F.col("label").cast("string"), "text")
           .mapInPandas(extract, "doc_id long, label string, ids binary, shares binary").collect())
    return [(r["label"], np.frombuffer(r["ids"], np.int32), np.frombuffer(r["shares"], np.float32))
            for r in sorted(got, key=lambda r: (r["doc_id"], r["label"], r["ids"]))]
