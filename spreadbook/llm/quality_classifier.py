"""Document quality from raw bytes, by a small convolutional network."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadbook.llm.batches import bounded_runs
from spreadbook.llm.training import Adam, labelled_sample, sigmoid

FILTERS, WIDTH = 8, 6
HALF_CHUNK = 256


def byte_kinds() -> np.ndarray:
    """First embedding of each byte: lower case, upper case, digit, white space, punctuation, beyond ASCII, padding."""
    kinds = np.zeros((256, 7))
    for code in range(256):
        char = chr(code)
        kind = (6 if code == 0 else 5 if code > 127 else 0 if char.islower() else 1 if char.isupper()
                else 2 if char.isdigit() else 3 if char.isspace() else 4)
        kinds[code, kind] = 1
    return kinds


class ByteNetwork:
    """Filters over all byte positions, pooled by overlapping chunks, then over the document.

    A chunk is two halves of ``HALF_CHUNK`` bytes and shares each half with its
    neighbour. A filter's largest response in a chunk is the chunk's; the largest
    and the mean over chunks go into one logistic unit.
    """

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        self.weights = {"bytes": byte_kinds() + random.normal(0, 0.05, (256, 7)),
                        "filters": random.normal(0, 0.4, (WIDTH, 7, FILTERS)),
                        "out": np.zeros(2 * FILTERS), "bias": np.zeros(1)}

    def laid_out(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts and the first half of each text.

        Each text stands between zeros and fills whole halves, so no filter sees two texts.
        """
        halves, parts, margin = [], [], np.zeros(WIDTH - 1, np.uint8)
        for text in texts:
            raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
            halves.append(-(-(len(raw) + len(margin)) // HALF_CHUNK))
            parts += [margin, raw, np.zeros(halves[-1] * HALF_CHUNK - len(raw) - len(margin), np.uint8)]
        return np.concatenate([*parts, np.zeros(WIDTH, np.uint8)]), np.concatenate([[0], np.cumsum(halves)])[:-1]

    def pooled(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chunk responses, where in ``codes`` each arose, and the inputs of the logistic unit."""
        tables = np.einsum("bd,wdf->wbf", self.weights["bytes"], self.weights["filters"]).astype(np.float32)
        n = len(codes) - WIDTH
        responses = tables[0].take(codes[:n], axis=0)
        for at in range(1, WIDTH):
            responses += tables[at].take(codes[at:at + n], axis=0)
        halves = responses.reshape(-1, HALF_CHUNK, FILTERS)
        best = halves.argmax(axis=1)
        top = np.take_along_axis(halves, best[:, None], axis=1)[:, 0]
        best += np.arange(len(best))[:, None] * HALF_CHUNK
        last = np.zeros(len(top), bool)
        last[np.append(starts[1:], len(top)) - 1] = True
        following = np.where(last, np.arange(len(top)), np.arange(len(top)) + 1)
        later = top[following] > top
        chunks = np.maximum(np.where(later, top[following], top), 0)
        where = np.where(later, best[following], best)
        counts = np.diff(np.append(starts, len(top)))
        inputs = np.concatenate([np.maximum.reduceat(chunks, starts), np.add.reduceat(chunks, starts) / counts[:, None]], axis=1)
        return chunks, where, inputs.astype(float)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each whole text, in batches of bounded size."""
        found = [np.empty(0)]
        for run in bounded_runs(texts):
            inputs = self.pooled(*self.laid_out(texts[run]))[2]
            found.append(sigmoid(inputs @ self.weights["out"] + self.weights["bias"]))
        return np.concatenate(found)

    def gradients(self, texts: list[str], labels: np.ndarray, weights: np.ndarray, decay: float = 1e-3) -> dict[str, np.ndarray]:
        codes, starts = self.laid_out(texts)
        chunks, where, inputs = self.pooled(codes, starts)
        errors = (sigmoid(inputs @ self.weights["out"] + self.weights["bias"]) - labels) * weights / weights.sum()
        counts = np.diff(np.append(starts, len(chunks)))
        doc = np.repeat(np.arange(len(texts)), counts)
        peak = chunks == inputs[doc, :FILTERS].astype(np.float32)
        peak = peak / np.maximum(np.add.reduceat(peak.astype(float), starts), 1)[doc]
        by_chunk = errors[doc, None] * (peak * self.weights["out"][:FILTERS] + self.weights["out"][FILTERS:] / counts[doc, None])
        by_chunk = by_chunk * (chunks > 0)
        filters, embedded = np.zeros_like(self.weights["filters"]), np.zeros_like(self.weights["bytes"])
        for at in range(WIDTH):
            seen = codes[where + at]
            filters[at] = np.einsum("cfd,cf->df", self.weights["bytes"][seen], by_chunk)
            np.add.at(embedded, seen.ravel(), (by_chunk[:, :, None] * self.weights["filters"][at].T).reshape(-1, 7))
        found = {"out": errors @ inputs, "bias": errors.sum(keepdims=True), "filters": filters, "bytes": embedded}
        return {name: g + decay * self.weights[name] * (name == "out") for name, g in found.items()}


def train(sample: pd.DataFrame, positive_share: float = 0.5, steps: int = 300, batch: int = 48, seed: int = 5) -> ByteNetwork:
    """Fits a network to ``text`` and ``label``; classes weigh as if label 1 had ``positive_share``."""
    network, random = ByteNetwork(seed), np.random.default_rng(seed)
    labels = sample["label"].to_numpy(float)
    share = min(max(labels.mean(), 0.01), 0.99) if len(labels) else 0.5
    network.weights["out"][:] = random.normal(0, 0.1, 2 * FILTERS)
    if len(np.unique(labels)) < 2:
        network.weights["out"][:], network.weights["bias"][0] = 0, np.log(share / (1 - share))
        return network
    weights = np.where(labels == 1, positive_share / share, (1 - positive_share) / (1 - share))
    optimiser = Adam(network.weights, 0.02)
    for step in range(steps):
        optimiser.rate = 0.02 * (1 - step / steps)
        rows = random.choice(len(labels), min(batch, len(labels)), replace=False)
        optimiser.step(network.gradients([sample["text"].iat[i] for i in rows], labels[rows], weights[rows]))
    return network


def score_quality(docs: DataFrame, labels: DataFrame, train_on: DataFrame, threshold: float = 0.3,
                  sample_size: int = 2000, max_chars: int = 20_000) -> DataFrame:
    """``docs`` without its text, plus ``score``, the probability of good quality, and ``predicted``.

    The network learns ``quality`` of ``labels`` from at most ``sample_size`` documents
    of ``train_on``, none over ``max_chars``. Scoring reads every byte of every text;
    only the text is an input. Null and empty texts get the score of an empty text.
    Without labels of both classes all scores are equal. Input columns named like a
    new one are replaced.
    """
    network = train(labelled_sample(train_on, labels, "quality", sample_size, max_chars))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(network.scores(list(texts)))

    others = [c for c in docs.columns if c not in ("text", "score", "predicted")]
    return docs.select(*others, scored("text").alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
