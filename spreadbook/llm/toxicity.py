"""Toxicity of documents, by a bidirectional gated recurrent network over windows of words."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadbook.llm.batches import bounded_runs
from spreadbook.llm.near_duplicates import mixed
from spreadbook.llm.training import Adam, labelled_sample, sigmoid

WORD = re.compile(r"\w+")
WINDOW, STRIDE = 32, 24
UNITS = 6
INPUTS = 3
CELLS = 1 << 18
DOUBT = 2.0
KNOWN_WORDS = 300_000
BATCH_WINDOWS = 8192


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def cells_of(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table cells of each word, of its runs of four characters with the ends marked, and each word's first run."""
    points = np.frombuffer("".join(f"<{w}> " for w in words).encode("utf-32-le", "replace") + bytes(12), np.uint32)
    points = points.astype(np.uint64)
    codes = mixed(points[:-3] + (points[1:-2] << np.uint64(21)) + (points[2:-1] << np.uint64(42)) + mixed(points[3:]))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    first = np.cumsum(sizes) - sizes
    within = np.arange(sizes.sum()) - np.repeat(first, sizes)
    runs = codes[within + np.repeat(first + 3 * np.arange(len(words)), sizes)]
    whole = mixed(np.add.reduceat(mixed(runs + within.astype(np.uint64)), first)) if len(words) else runs
    return (whole % np.uint64(CELLS)).astype(np.int64), (runs % np.uint64(CELLS)).astype(np.int64), first


class Evidence:
    """How much words and character runs speak for the label: counts of labelled documents that hold them."""

    def __init__(self):
        self.toxic, self.other = np.zeros(CELLS, np.float32), np.zeros(CELLS, np.float32)
        self.share = 0.5

    def learn(self, cells: list[np.ndarray], labels: np.ndarray) -> None:
        for held, label in zip(cells, labels):
            (self.toxic if label else self.other)[held] += 1
        self.share = min(max(float(labels.mean()), 0.01), 0.99)

    def of(self, cells: np.ndarray, own: int | None = None) -> np.ndarray:
        """Log-odds of each cell against the overall share; ``own`` leaves out one document of that label."""
        toxic, other = self.toxic[cells], self.other[cells]
        if own is not None:
            toxic, other = toxic - own, other - (1 - own)
        return np.log((toxic + DOUBT * self.share) / (other + DOUBT * (1 - self.share))) - np.log(self.share / (1 - self.share))


class GatedNetwork:
    """Two gated recurrent passes over a window of word inputs, attention over its words, one logistic unit."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        self.weights = {"attend": np.zeros(2 * UNITS), "out": random.normal(0, 0.3, 2 * UNITS), "bias": np.zeros(1)}
        for way in ("on", "back"):
            self.weights |= {f"{way}_in": random.normal(0, 0.4, (INPUTS, 3 * UNITS)),
                             f"{way}_state": random.normal(0, 0.3, (UNITS, 3 * UNITS)), f"{way}_bias": np.zeros(3 * UNITS)}

    def passed(self, inputs: np.ndarray, way: str, kept: list | None = None) -> np.ndarray:
        """States after each word; ``inputs`` has the word position first."""
        to_state, bias = self.weights[f"{way}_state"].astype(inputs.dtype), self.weights[f"{way}_bias"].astype(inputs.dtype)
        given = inputs @ self.weights[f"{way}_in"].astype(inputs.dtype) + bias
        state = np.zeros((inputs.shape[1], UNITS), inputs.dtype)
        states = np.empty((*inputs.shape[:2], UNITS), inputs.dtype)
        for at in range(len(inputs)) if way == "on" else reversed(range(len(inputs))):
            recurrent = state @ to_state
            gates = sigmoid(given[at, :, :2 * UNITS] + recurrent[:, :2 * UNITS])
            keep, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(given[at, :, 2 * UNITS:] + reset * recurrent[:, 2 * UNITS:])
            if kept is not None:
                kept.append((at, state, keep, reset, new, recurrent[:, 2 * UNITS:]))
            state = new + keep * (state - new)
            states[at] = state
        return states

    def logits(self, inputs: np.ndarray, present: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """One logit a window; ``present`` marks the words, the rest is filling."""
        states = np.concatenate([self.passed(inputs, way, None if kept is None else kept.setdefault(way, []))
                                 for way in ("on", "back")], axis=2)
        attention = np.where(present, states @ self.weights["attend"].astype(inputs.dtype), -1e9)
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", attention, states)
        if kept is not None:
            kept |= {"states": states, "attention": attention, "pooled": pooled}
        return pooled @ self.weights["out"].astype(inputs.dtype) + self.weights["bias"][0].astype(inputs.dtype)

    def gradients(self, inputs: np.ndarray, present: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        kept: dict = {}
        errors = (sigmoid(self.logits(inputs, present, kept)) - labels) * weights / weights.sum()
        states, attention, pooled = kept["states"], kept["attention"], kept["pooled"]
        to_pooled = errors[:, None] * self.weights["out"]
        to_attention = attention * (np.einsum("tbh,bh->tb", states, to_pooled) - (pooled * to_pooled).sum(axis=1))
        found = {"out": errors @ pooled, "bias": errors.sum(keepdims=True), "attend": np.einsum("tb,tbh->h", to_attention, states)}
        to_states = attention[:, :, None] * to_pooled + to_attention[:, :, None] * self.weights["attend"]
        for way, part in (("on", slice(None, UNITS)), ("back", slice(UNITS, None))):
            of_in, of_state, of_bias = (np.zeros_like(self.weights[f"{way}_{x}"]) for x in ("in", "state", "bias"))
            carried = np.zeros((inputs.shape[1], UNITS))
            for at, state, keep, reset, new, recurrent in reversed(kept[way]):
                carried = carried + to_states[at, :, part]
                to_new = carried * (1 - keep) * (1 - new ** 2)
                to_gates = np.concatenate([carried * (state - new) * keep * (1 - keep),
                                           to_new * recurrent * reset * (1 - reset), to_new], axis=1)
                to_recurrent = np.concatenate([to_gates[:, :2 * UNITS], to_new * reset], axis=1)
                of_in += inputs[at].T @ to_gates
                of_bias += to_gates.sum(axis=0)
                of_state += state.T @ to_recurrent
                carried = carried * keep + to_recurrent @ self.weights[f"{way}_state"].T
            found |= {f"{way}_in": of_in, f"{way}_state": of_state, f"{way}_bias": of_bias}
        return found


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts of ``counts`` words laid end to end.

    Returns the word position of every place (place first), which places hold words,
    and the first window of each text. Each text has at least one window and its last
    one reaches its last word.
    """
    per_text = np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1
    text = np.repeat(np.arange(len(counts)), per_text)
    first = np.cumsum(per_text) - per_text
    begin = (np.arange(len(text)) - first[text]) * STRIDE
    places = begin + np.arange(WINDOW)[:, None]
    present = places < counts[text]
    return np.where(present, places + (np.cumsum(counts) - counts)[text], 0), present, first


class ToxicityModel:
    """Word and character evidence, read in context by the network; a text scores as its worst window."""

    def __init__(self):
        self.evidence, self.network = Evidence(), GatedNetwork()
        self.known, self.table = {}, np.zeros((0, INPUTS), np.float32)

    def inputs_of(self, words: list[str], own: int | None = None) -> np.ndarray:
        """For each word its own evidence and the largest and mean evidence of its character runs."""
        if not words:
            return np.zeros((0, INPUTS), np.float32)
        whole, runs, first = cells_of(words)
        found = self.evidence.of(runs, own)
        sizes = np.diff(np.append(first, len(runs)))
        return np.stack([self.evidence.of(whole, own), np.maximum.reduceat(found, first),
                         np.add.reduceat(found, first) / sizes], axis=1).astype(np.float32)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each whole text."""
        if not texts:
            return np.empty(0)
        if len(self.known) > KNOWN_WORDS:
            self.known, self.table = {}, self.table[:0]
        words = [words_of(t) for t in texts]
        new = list({w for each in words for w in each}.difference(self.known))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.table = np.concatenate([self.table, self.inputs_of(new)])
        counts = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        places, present, first = windows(counts)
        laid = self.table[codes] if len(codes) else np.zeros((1, INPUTS), np.float32)
        return sigmoid(np.maximum.reduceat(self.window_logits(laid, places, present), first).astype(float))

    def window_logits(self, laid: np.ndarray, places: np.ndarray, present: np.ndarray) -> np.ndarray:
        found = []
        for at in range(0, places.shape[1], BATCH_WINDOWS):
            part = slice(at, at + BATCH_WINDOWS)
            found.append(self.network.logits(laid[places[:, part]] * present[:, part, None], present[:, part]))
        return np.concatenate(found)


def train(sample: pd.DataFrame, rounds: int = 6, steps: int = 60, seed: int = 3) -> ToxicityModel:
    """Fits the evidence, then the network, to ``text`` and ``label``.

    A document's label holds for its worst window, which is looked up anew in each
    round. A document's own words do not count as evidence for itself.
    """
    model, random = ToxicityModel(), np.random.default_rng(seed)
    labels = sample["label"].to_numpy(np.int64)
    if len(np.unique(labels)) < 2:
        model.network.weights["out"][:] = 0
        model.network.weights["bias"][0] = 4.0 * (labels.mean() - 0.5) * 2 if len(labels) else 0.0
        return model
    words = [words_of(t) or ["_"] for t in sample["text"]]
    model.evidence.learn([np.unique(np.concatenate(cells_of(sorted(set(each)))[:2])) for each in words], labels)
    laid = []
    for each, label in zip(words, labels):
        distinct = {w: i for i, w in enumerate(dict.fromkeys(each))}
        laid.append(model.inputs_of(list(distinct), label)[[distinct[w] for w in each]])
    laid = np.concatenate(laid)
    places, present, first = windows(np.array([len(each) for each in words]))
    inputs = laid[places] * present[:, :, None]
    last = np.append(first[1:], places.shape[1])
    weights = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    worst = np.array([a + inputs[:, a:b, :2].max(axis=2).max(axis=0).argmax() for a, b in zip(first, last)])
    optimiser = Adam(model.network.weights, 0.02)
    for _ in range(rounds):
        for _ in range(steps):
            rows = random.choice(len(labels), min(256, len(labels)), replace=False)
            chosen = worst[rows]
            optimiser.step(model.network.gradients(inputs[:, chosen].astype(float), present[:, chosen], labels[rows], weights[rows]))
        logits = model.window_logits(laid, places, present)
        worst = np.array([a + logits[a:b].argmax() for a, b in zip(first, last)])
        optimiser.rate *= 0.7
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, train_on: DataFrame, threshold: float = 0.5,
                   sample_size: int = 2000, max_chars: int = 20_000) -> DataFrame:
    """``docs`` without its text, plus ``score``, the probability of toxicity, and ``predicted``.

    The model learns ``toxic`` of ``labels`` from at most ``sample_size`` documents of
    ``train_on``, none over ``max_chars``. Every text is scored whole, in windows of 32
    words that overlap by a quarter; only the text is an input. Null texts and texts
    without words get the score of an empty window. Without labels of both classes all
    scores are equal. Input columns named like a new one are replaced.
    """
    model = train(labelled_sample(train_on, labels, "toxic", sample_size, max_chars))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([np.empty(0), *(model.scores(list(texts[run])) for run in bounded_runs(texts))]))

    others = [c for c in docs.columns if c not in ("text", "score", "predicted")]
    return docs.select(*others, scored("text").alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
