"""Labelled samples and the optimiser for the small networks."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadbook.llm.storage import stored


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int, max_chars: int) -> pd.DataFrame:
    """At most ``size`` labelled documents, half of each class where there are enough: ``text`` and ``label``.

    Rows are drawn by the hash of ``doc_id``. Documents over ``max_chars`` are not
    drawn, so the sample has a fixed size limit. Equal texts count once.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    short = docs.where(F.length("text").between(1, max_chars)).select("doc_id")
    drawn = stored(known.join(short, "doc_id").withColumn("draw", F.xxhash64("doc_id")), "labelled-ids")
    classes = [drawn.where(F.col("label") == value).orderBy("draw", "doc_id").limit(size // 2) for value in (0, 1)]
    ids = reduce(DataFrame.unionByName, classes).select("doc_id", "label")
    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").toPandas()
    return sample.sort_values("doc_id").drop_duplicates("text")[["text", "label"]].reset_index(drop=True)


class Adam:
    """Gradient steps with running moments; ``weights`` are changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.first = {name: np.zeros_like(w) for name, w in weights.items()}
        self.second = {name: np.zeros_like(w) for name, w in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            self.first[name] += 0.1 * (gradient - self.first[name])
            self.second[name] += 0.001 * (gradient ** 2 - self.second[name])
            first = self.first[name] / (1 - 0.9 ** self.steps)
            second = self.second[name] / (1 - 0.999 ** self.steps)
            self.weights[name] -= self.rate * first / (np.sqrt(second) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))
