"""Benchmark passages inside documents, found by SimHash fingerprints of item-sized windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadbook.llm.storage import small_side, stored

SHINGLE = 5
BITS = 64
BLOCK_BITS = 8
RADIUS = 2 * (BITS // BLOCK_BITS) - 1


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles_of(words: Column) -> Column:
    """Hashes of all runs of five words, in order and with repeats; empty for fewer words."""
    starts = F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1)))
    return F.coalesce(F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, SHINGLE))), F.array().cast("array<bigint>"))


def fingerprint(words: Column) -> Column:
    """64-bit SimHash of ``words``: each bit is the majority of that bit over the words' hashes."""
    codes = F.transform(words, lambda word: F.xxhash64(word))
    bit = lambda code, at: F.call_function("shiftright", code, at).bitwiseAND(F.lit(1).cast("long"))
    ones = lambda at: F.aggregate(codes, F.lit(0).cast("long"), lambda total, code: total + bit(code, at))
    majority = lambda at: (2 * ones(at) > F.size(words)).cast("long")
    return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"),
                       lambda code, at: code.bitwiseOR(F.call_function("shiftleft", majority(at), at)))


def blocks(print_: Column, with_neighbours: bool) -> Column:
    """The blocks of a fingerprint as ``block`` and ``value``, if asked with all values one bit away."""
    parts = []
    for block in range(BITS // BLOCK_BITS):
        value = F.shiftrightunsigned(print_, block * BLOCK_BITS).bitwiseAND(F.lit(2 ** BLOCK_BITS - 1).cast("long"))
        for flip in [0, *(1 << i for i in range(BLOCK_BITS))] if with_neighbours else [0]:
            parts.append(F.struct(F.lit(block).alias("block"), value.bitwiseXOR(F.lit(flip).cast("long")).alias("value")))
    return F.array(*parts)


def weighted_overlap(a: Column, b: Column) -> Column:
    """Size of the intersection of two lists in which repeats count."""
    count = lambda items, item: F.size(F.filter(items, lambda x: x == item))
    return F.aggregate(F.array_intersect(a, b), F.lit(0), lambda total, s: total + F.least(count(a, s), count(b, s)))


def find_benchmark_passages(docs: DataFrame, items: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``n_words`` and ``similarity`` of each benchmark item found in a document.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Windows as
    long as an item are laid over a document wherever the two have a five-word
    shingle in common; elsewhere their similarity is 0. Fingerprints of windows and
    items of one length meet if a block of theirs differs in one bit at most, which
    finds all pairs that differ in up to 15 of 64 bits. Those are confirmed by the
    similarity of their shingles, weighted by how often each occurs: shared weight
    over joint weight must reach ``percent`` / 100. The best window of each document
    and item is returned, the first of equals, with ``start`` counted in words from 0.

    Only letters and digits count as words. Items of fewer than five words, null or
    empty texts and rows without ``doc_id`` match nothing. Rows that repeat an id give
    one result. Other columns are not used.
    """
    words = words_of(F.col("text"))
    items = stored(items.select("item_id", words.alias("words")).where(F.size("words") >= SHINGLE).distinct()
                   .select("item_id", F.size("words").alias("length"), fingerprint(F.col("words")).alias("item_print"),
                           shingles_of(F.col("words")).alias("item_shingles")), "benchmark-items")
    anchors = small_side(stored(items.select("length", F.posexplode("item_shingles").alias("item_at", "shingle")).distinct(),
                                "benchmark-shingles"))
    named = docs.where("doc_id is not null").select("doc_id", words.alias("words"))
    hits = (named.select("doc_id", F.size("words").alias("n"), F.posexplode(shingles_of(F.col("words"))).alias("at", "shingle"))
            .join(anchors, "shingle"))
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("item_at"), F.col("n") - F.col("length")))
    laid = stored(hits.groupBy("doc_id").agg(F.collect_set(F.struct(start.alias("start"), "length")).alias("laid")), "laid-windows")
    windows = (named.join(small_side(laid), "doc_id").select("doc_id", "words", F.explode("laid").alias("window"))
               .select("doc_id", "window.*", F.slice("words", F.col("window.start") + 1, F.col("window.length")).alias("words"))
               .select("doc_id", "start", "length", F.size("words").alias("n_words"),
                       fingerprint(F.col("words")).alias("print"), shingles_of(F.col("words")).alias("shingles")))
    windows = stored(windows, "window-fingerprints")

    key = ["length", "block", "value"]
    near = (windows.select("*", F.inline(blocks(F.col("print"), False)))
            .join(items.select("*", F.inline(blocks(F.col("item_print"), True))), key)
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .dropDuplicates(["doc_id", "start", "length", "item_id", "item_print"]))
    shared = weighted_overlap(F.col("shingles"), F.col("item_shingles"))
    joint = F.size("shingles") + F.size("item_shingles") - F.col("shared")
    found = near.withColumn("shared", shared).withColumn("joint", joint).where(100 * F.col("shared") >= percent * F.col("joint"))
    best = F.max(F.struct((F.col("shared") / F.col("joint")).alias("similarity"), (-F.col("start")).alias("before"), "n_words"))
    return (found.groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", (-F.col("best.before")).alias("start"), "best.n_words", "best.similarity"))
