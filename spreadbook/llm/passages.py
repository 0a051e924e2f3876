"""Removal of long word-for-word passages that recur across documents, wherever they stand in a line."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadbook.llm.batches import release_memory
from spreadbook.llm.near_duplicates import similar
from spreadbook.llm.storage import Scratch, stored

PASSAGE_WORDS = 50
ANCHOR_WORDS = 16
BLOCK_WORDS = 20_000
COPY_PERCENT = 75
FACTOR = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(0).integers(1, 1 << 63, 256, np.uint64)


@lru_cache(maxsize=4)
def powers_to(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** bits`` powers of ``FACTOR`` and of its inverse, modulo 2 ** 64."""
    table = []
    for base in (FACTOR, pow(FACTOR, -1, 1 << 64)):
        row = np.full(1 << bits, base, np.uint64)
        row[0] = 1
        table.append(np.multiply.accumulate(row))
    return table[0], table[1]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for every range, the same wherever equal values stand."""
    powers, inverse = powers_to(max(16, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    mixed = (sums[ends] - sums[starts]) * inverse[starts]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of UTF-8 ``data``; words end at white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = data > 32
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), BLOCK_WORDS):
        own = slice(at, at + BLOCK_WORDS)
        first = starts[at]
        hashes[own] = range_hashes(BYTES[data[first:ends[own][-1]]], starts[own] - first, ends[own] - first)
    return starts, ends, hashes


def runs_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row."""
    at = np.arange(max(len(hashes) - size + 1, 0))
    return range_hashes(hashes, at, at + size)


def anchors(hashes: np.ndarray) -> np.ndarray:
    """For every passage of ``PASSAGE_WORDS``, the least hash of its runs of ``ANCHOR_WORDS``.

    Equal passages have equal anchors, and neighbours mostly share theirs.
    """
    least, size, wanted = runs_of(hashes, ANCHOR_WORDS), 1, PASSAGE_WORDS - ANCHOR_WORDS + 1
    while size < wanted:
        step = min(size, wanted - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return least


def utf8(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


def document_anchors(docs: DataFrame) -> DataFrame:
    """The anchors of each document with their blocks: ``doc_id``, ``anchor``, ``block``."""
    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = [anchor_blocks(text) for text in frame["text"]]
            rows = np.concatenate([np.empty((0, 2), np.int64), *own])
            yield pd.DataFrame({"doc_id": np.repeat(frame["doc_id"].to_numpy(), [len(a) for a in own]),
                                "anchor": rows[:, 0], "block": rows[:, 1]})
        release_memory()

    return docs.mapInPandas(found, "doc_id long, anchor long, block long")


def anchor_blocks(text: str) -> np.ndarray:
    """One row for each run of passages with the same anchor: the anchor, and a hash of all words of the run."""
    hashes = words(utf8(text))[2]
    if len(hashes) < PASSAGE_WORDS:
        return np.empty((0, 2), np.int64)
    own = anchors(hashes)
    edges = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))
    blocks = range_hashes(hashes, edges[:-1], edges[1:] - 1 + PASSAGE_WORDS)
    return np.stack([own[edges[:-1]], blocks], axis=1).view(np.int64)


def marked_passages(docs: DataFrame) -> DataFrame:
    """The different passages whose anchor is in ``marks``: ``doc_id``, ``passage``."""
    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc_id, text, marks in zip(frame["doc_id"], frame["text"], frame["marks"]):
                hashes = words(utf8(text))[2]
                if len(hashes) >= PASSAGE_WORDS:
                    marked = np.isin(anchors(hashes).view(np.int64), marks)
                    own = np.unique(runs_of(hashes, PASSAGE_WORDS)[marked]).view(np.int64)
                    yield pd.DataFrame({"doc_id": doc_id, "passage": own})
        release_memory()

    return docs.mapInPandas(found, "doc_id long, passage long")


def covered(passages: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Whether each word is part of a passage in ``chosen``; ``passages`` has a row of hashes and one of anchors."""
    change = np.zeros(passages.shape[1] + PASSAGE_WORDS, np.int64)
    at = np.flatnonzero(np.isin(passages, chosen).any(axis=0))
    change[at] += 1
    change[at + PASSAGE_WORDS] -= 1
    return np.cumsum(change)[:-1] > 0


def without_passages(text: str, repeated: np.ndarray, first: np.ndarray) -> tuple[str, int]:
    """``text`` without the words of ``repeated`` passages that no ``first`` one holds, and the number of cuts.

    Both hold hashes of passages, or anchors that stand for all passages with that anchor.
    Of the white space around a cut, the side with a line break stays, else the left one.
    """
    data = utf8(text)
    starts, ends, hashes = words(data)
    if len(hashes) < PASSAGE_WORDS:
        return text, 0
    passages = np.stack([runs_of(hashes, PASSAGE_WORDS), anchors(hashes)]).view(np.int64)
    gone = covered(passages, repeated) & ~covered(passages, first)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
    raw, kept, at = data.tobytes(), [], 0
    for start, stop in zip(edges[::2], edges[1::2]):
        left = ends[start - 1] if start else 0
        right = starts[stop] if stop < len(starts) else len(raw)
        before, after = raw[left:starts[start]], raw[ends[stop - 1]:right]
        use_after = start > 0 and (stop == len(starts) or (b"\n" in after and b"\n" not in before))
        kept += [raw[at:left], after if use_after else before]
        at = right
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass"), len(edges) // 2


def cut_recurring_passages(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """``docs`` without passages that recur, plus ``n_passages``, the number of cuts in ``text``.

    A passage is any 50 words in a row, or more; white space between them does not
    matter. One found in two documents or more stays whole in the one with the smallest id
    and is cut from the others. Only if fewer than ``min_docs`` documents hold it and they are near
    copies as a whole, it stays in all, as a copy is better dropped whole than left in
    scraps. ``docs`` is read several times, so it should
    be a stored table. Null texts stay null; rows without ``doc_id`` stay whole; rows that
    repeat a ``doc_id`` count as one document.

    Where the same words surround an anchor in all of its documents, these share all of its
    passages, so one row for the anchor stands for them. Only the passages of other
    anchors are compared one by one.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    with Scratch() as scratch:
        with Scratch() as early:
            placed = early.stored(document_anchors(named), "passage-anchors")
            common = (placed.groupBy("anchor").agg((F.min("doc_id") < F.max("doc_id")).alias("shared"), (F.min("block") == F.max("block")).alias("whole"))
                      .where("shared").select("anchor", "whole"))
            common = early.stored(placed.join(common, "anchor").select("doc_id", "anchor", "whole"), "shared-anchors")
            marks = common.where("not whole").groupBy("doc_id").agg(F.collect_set("anchor").alias("marks"))
            single = marked_passages(named.join(early.stored(marks, "passage-marks"), "doc_id"))
            whole = common.where("whole").select("doc_id", F.col("anchor").alias("passage"))
            found = early.stored(single.unionByName(whole), "marked-passages")
            recurring = (found.distinct().groupBy("passage").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc"))
                         .where("n > 1").select("passage", "first_doc", (F.col("n") < min_docs).alias("rare")))
            shared = scratch.stored(found.join(recurring, "passage"), "shared-passages")
        is_first = F.col("doc_id") == F.col("first_doc")
        pairs = shared.where(F.col("rare") & ~is_first).select(F.col("first_doc").alias("a"), F.col("doc_id").alias("b")).distinct()
        copies = scratch.stored(similar(scratch.stored(pairs, "passage-pairs"), named, COPY_PERCENT, scratch.stored), "passage-copies")
        in_copy = F.col("rare") & (F.col("first_doc") == F.col("a")) & (F.col("doc_id") == F.col("b"))
        cuts = (shared.join(copies, in_copy, "left_anti").groupBy(F.col("doc_id").alias("_doc"))
                .agg(F.collect_set(F.when(~is_first, F.col("passage"))).alias("_repeated"),
                     F.collect_set(F.when(is_first, F.col("passage"))).alias("_first")).where(F.size("_repeated") > 0))
        cuts = stored(cuts, "passage-cuts")

    @F.pandas_udf("text string, n int")
    def rest(texts: pd.Series, repeated: pd.Series, first: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if text is None else without_passages(text, *chosen)
                             for text, *chosen in zip(texts, repeated, first)], columns=["text", "n"])

    others = [c for c in docs.columns if c != "n_passages"]
    affected = F.when(F.col("_doc").isNotNull(), F.col("text"))
    joined = (docs.select(*others).join(cuts, F.col("doc_id") == F.col("_doc"), "left")
              .withColumn("_rest", rest(affected, "_repeated", "_first")))
    text = F.when(F.col("_rest.n") > 0, F.col("_rest.text")).otherwise(F.col("text"))
    return joined.select(*[text.alias(c) if c == "text" else c for c in others], F.col("_rest.n").alias("n_passages"))
