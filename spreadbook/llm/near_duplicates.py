"""Near-duplicate documents: MinHash signatures joined by near equality of their chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadbook.llm.batches import release_memory
from spreadbook.llm.components import connected_components
from spreadbook.llm.storage import small_side, stored

SHINGLE = 5
CHUNKS, CHUNK = 12, 5
VALUES = CHUNKS * CHUNK
SKETCH = 16
KNOWN_WORDS = 300_000
RANDOM = np.random.default_rng(20_011)
FLIPS = RANDOM.integers(0, 1 << 64, VALUES, np.uint64)[:, None]
FACTORS = (RANDOM.integers(0, 1 << 64, VALUES, np.uint64) | np.uint64(1))[:, None]
POWERS = RANDOM.integers(0, 1 << 64, SHINGLE, np.uint64) | np.uint64(1)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


known = WordHashes()


def mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ codes >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return codes ^ codes >> np.uint64(29)


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the distinct runs of five words, sorted; of the whole sequence if it has fewer words.

    A-Z are lower-cased and words end at ASCII white space.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(known) > KNOWN_WORDS:
        known.clear()
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    n = max(len(codes) - SHINGLE + 1, 1)
    total = np.full(n, min(len(codes), SHINGLE), np.uint64)
    for i, power in enumerate(POWERS[:len(codes)]):
        total += mixed(codes[i:i + n] * power)
    return np.unique(mixed(total))


def signature(codes: np.ndarray) -> bytes:
    """For each of the hash functions, 16 bits of the least hash in the set."""
    least = np.full(VALUES, np.iinfo(np.uint64).max)
    for start in range(0, len(codes), 4096):
        np.minimum(least, ((codes[start:start + 4096] ^ FLIPS) * FACTORS).min(axis=1), out=least)
    return (least & np.uint64(0xFFFF)).astype("<u2").tobytes()


def sketch(codes: np.ndarray) -> list[int]:
    """1024 bits as 16 numbers: whether an odd number of the set's hashes fall on each bit.

    Two sketches differ in no more bits than the sets have elements that are not in both.
    """
    odd = np.bincount((codes >> np.uint64(20)) % np.uint64(64 * SKETCH), minlength=64 * SKETCH) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def chunk_keys(signatures: pd.Series) -> np.ndarray:
    """Keys of each signature, one row a signature: every chunk with each one of its values left out.

    Two signatures share a key if a chunk of theirs differs in one value at most.
    """
    values = np.frombuffer(b"".join(signatures), "<u2").reshape(-1, CHUNKS, CHUNK).astype(np.uint64)
    keys = []
    for left_out in range(CHUNK):
        packed = np.zeros(values.shape[:2], np.uint64)
        for at in range(CHUNK):
            if at != left_out:
                packed = packed << np.uint64(16) | values[:, :, at]
        keys.append(mixed(packed + mixed(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(left_out + 1))))
    return np.concatenate(keys, axis=1).view(np.int64)


def shingled(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit key of the shingle set, its signature and its sketch."""
    def described(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                codes = shingles(text)
                turned = mixed(codes ^ FLIPS[0])
                rows.append((doc_id, len(codes), codes.sum().astype(np.int64), turned.sum().astype(np.int64), signature(codes), sketch(codes)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "key_1", "key_2", "signature", "sketch"])
        known.clear()
        release_memory()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        described, "doc_id long, n_shingles long, key_1 long, key_2 long, signature binary, sketch array<long>")


def bucket_entries(classes: DataFrame) -> DataFrame:
    """``key`` and ``id``: the chunk keys of each class of equal sets."""
    def keyed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys = chunk_keys(frame["signature"])
            yield pd.DataFrame({"key": keys.ravel(), "id": frame["id"].to_numpy().repeat(VALUES)})

    return classes.select("id", "signature").mapInPandas(keyed, "key long, id long")


def similar(pairs: DataFrame, docs: DataFrame, percent: int, store: Callable[[DataFrame, str], DataFrame] = stored) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose full shingle sets are similar enough; ``store`` keeps what it compares."""
    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["doc_id"], "codes": [shingles(t).view(np.int64) for t in frame["text"]]})
        known.clear()
        release_memory()

    ids = store(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared-ids")
    full = store(docs.join(small_side(ids), "doc_id", "left_semi").select("doc_id", "text")
                  .mapInPandas(sets, "id long, codes array<long>"), "compared-sets")
    both = (pairs.join(full.select(F.col("id").alias("b"), F.col("codes").alias("codes_b")), "b")
            .join(full.select(F.col("id").alias("a"), F.col("codes").alias("codes_a")), "a"))
    shared = F.size(F.array_intersect("codes_a", "codes_b"))
    union = F.size("codes_a") + F.size("codes_b") - shared
    return both.where(100 * shared >= percent * union).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row a document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of five-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more. ``component_id`` is the smallest id that
    links reach; that document is kept.

    Equal sets become one class first. A signature has 60 values in 12 chunks, and
    classes meet where a chunk differs in one value at most, so by the pigeonhole
    principle every pair that differs in up to 23 values meets; of pairs at a
    similarity of 0.75, all but 6 in a million do. Where classes meet, each is compared with the smallest
    one there. That joins most of a large group, and only classes that are then still
    apart are compared with the others. Every link is confirmed on the full sets.

    Null, empty and blank texts have no shingles and stay by themselves, as do rows
    without ``doc_id``, whose component is null. Rows that repeat a ``doc_id`` become
    one document, with the greatest of their sets. Other columns are not used.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = docs.where("doc_id is not null")
    rows = stored(shingled(docs), "shingled")
    unnamed = rows.where("doc_id is null").select("doc_id", "n_shingles", F.lit(None).cast("long").alias("component_id"),
                                                  F.lit(True).alias("kept"))
    details = F.max(F.struct("n_shingles", "key_1", "key_2", "signature", "sketch")).alias("set")
    rows = rows.where("doc_id is not null").groupBy("doc_id").agg(details).select("doc_id", "set.*")
    same = ["key_1", "key_2", "n_shingles"]
    classes = stored(rows.where("n_shingles > 0").groupBy(*same)
                     .agg(F.min(F.struct("doc_id", "signature", "sketch")).alias("first"))
                     .select(*same, F.col("first.doc_id").alias("id"), F.col("n_shingles").alias("n"), "first.signature", "first.sketch"),
                     "shingle-classes")
    entries = bucket_entries(classes)
    shared = entries.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("size")).where("size > 1").drop("size")
    entries = stored(entries.join(shared, "key"), "shared-chunks")

    stars = stored(entries.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct(), "star-pairs")
    links = stored(similar(stars, named, percent), "star-links")
    parts = connected_components(links)
    apart = stored(pairs_apart(entries, classes, parts, percent).join(stars, ["a", "b"], "left_anti"), "pairs-apart")
    links = links.unionByName(similar(apart, named, percent))
    parts = connected_components(links)

    parts = classes.join(parts, "id", "left").select(*same, F.coalesce("component", "id").alias("component"))
    found = rows.join(parts, same, "left").withColumn("component_id", F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id",
                        (F.col("doc_id") == F.col("component_id")).alias("kept")).unionByName(unnamed)


def pairs_apart(entries: DataFrame, classes: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a`` < ``b``) that share a chunk, are in different ``parts`` and may be similar enough.

    Two sets of that similarity have at most a certain number of elements that are not
    in both. Sketches that differ in more bits rule a pair out for certain.

    In each bucket the largest part is not paired with itself, so a large group that
    is already joined costs only its few outsiders times its size.
    """
    placed = entries.join(parts, "id", "left").select("key", "id", F.coalesce("component", "id").alias("part"))
    sizes = placed.groupBy("key", "part").count()
    main = (sizes.groupBy("key").agg(F.max_by("part", F.struct("count", "part")).alias("main"), F.count("*").alias("parts"))
            .where("parts > 1").drop("parts"))
    placed = stored(placed.join(main, "key").join(classes.select("id", "n", "sketch"), "id"), "chunks-apart")
    a, b = placed.where("part <> main").alias("a"), placed.alias("b")
    differ = sum(F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH))
    near = (100 + percent) * differ <= (100 - percent) * (F.col("a.n") + F.col("b.n"))
    once = (F.col("b.part") == F.col("b.main")) | (F.col("a.id") < F.col("b.id"))
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.part") != F.col("b.part")) & near & once)
            .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct())
