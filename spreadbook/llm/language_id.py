"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadbook.llm.batches import bounded_runs, release_memory

PROFILE_SIZE = 400
COUNTED_CHARS = 1 << 18  # each takes about 100 bytes while its n-grams are counted
UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def grams(text: str | None) -> np.ndarray:
    """Codes of all n-grams of one to three letters of the lower-cased text, with repeats.

    Every run of other characters counts as one space. A code holds the code
    points of the n-gram, 21 bits each. Empty if the text has no letter.
    """
    letters = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, letters)):
        return np.empty(0, np.int64)
    points = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    pairs = points[:-1] << 21 | points[1:]
    return np.concatenate([points[points != 32], pairs, pairs[:-1] << 21 | points[2:]])


def ranked(text: str | None, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by code."""
    codes, counts = np.unique(grams(text), return_counts=True)
    return codes[np.argsort(-counts, kind="stable")[:size]]


def added(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sum of two tables of sorted codes and their counts."""
    codes, at = np.unique(np.concatenate([a[0], b[0]]), return_inverse=True)
    return codes, np.bincount(at, np.concatenate([a[1], b[1]]), len(codes)).astype(np.int64)


def language_profiles(docs: DataFrame, text: str = "text", lang: str = "lang",
                      size: int = PROFILE_SIZE) -> DataFrame:
    """The ``size`` most frequent n-grams of each language: ``lang``, ``gram``, ``place`` from 0.

    Counts run over all given documents. Rows without a language are left out.
    """
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for frame in frames:
            for language, texts in frame.groupby("lang")["text"]:
                texts = list(texts)
                for run in bounded_runs(texts, COUNTED_CHARS):
                    found = np.unique(np.concatenate([grams(t) for t in texts[run]]), return_counts=True)
                    totals[language] = added(totals[language], found) if language in totals else found
        for language, (codes, counts) in totals.items():
            yield pd.DataFrame({"lang": language, "gram": codes, "n": counts})
        totals.clear()
        release_memory()

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null")
    total = (labelled.mapInPandas(counted, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (total.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < size)
            .select("lang", "gram", "place"))


class Profiles:
    """Places of the n-grams of all languages as one matrix."""

    def __init__(self, profiles: pd.DataFrame, size: int = PROFILE_SIZE):
        self.size = size
        self.langs = sorted(profiles["lang"].unique())
        self.codes = np.unique(profiles["gram"].to_numpy(np.int64))
        self.places = np.full((len(self.langs), len(self.codes)), -1, np.int64)
        rows = profiles["lang"].map({name: i for i, name in enumerate(self.langs)}).to_numpy(np.int64)
        self.places[rows, np.searchsorted(self.codes, profiles["gram"])] = profiles["place"]

    def closest(self, text: str | None) -> tuple[str, float]:
        """The language with the least out-of-place distance and one minus that distance's share of the largest."""
        own = ranked(text, self.size)
        if not len(own) or not self.langs:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
        places = np.where(self.codes[at] == own, self.places[:, at], -1)
        apart = np.where(places < 0, self.size, np.abs(places - np.arange(len(own)))).sum(axis=1)
        best = int(apart.argmin())
        return self.langs[best], float(1 - apart[best] / (self.size * len(own)))


def identify_language(docs: DataFrame, profiles: DataFrame, text: str = "text",
                      size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score``, from the whole text alone.

    ``profiles`` comes from :func:`language_profiles`; it has at most ``size`` rows
    a language, so it is collected and sent to every task. A text that is null or
    has no letter gets ``und`` and 0. Equally close languages go to the
    alphabetically first. Input columns named like a new one are replaced.
    """
    known = Profiles(profiles.toPandas(), size)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([known.closest(t) for t in texts], columns=["lang_pred", "score"])

    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*others, predicted(F.col(text)).alias("_predicted")).select(*others, "_predicted.*")
