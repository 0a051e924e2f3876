"""Turns a folder's documents into packed training sequences, one stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadbook.llm.decontamination import find_benchmark_passages
from spreadbook.llm.language_id import UNDETERMINED, identify_language, language_profiles
from spreadbook.llm.line_dedup import drop_recurring_lines
from spreadbook.llm.near_duplicates import near_duplicates
from spreadbook.llm.packing import pack, tokenised_pieces
from spreadbook.llm.queries import table, tokenizer_file
from spreadbook.llm.storage import small_side, stored

LEAST_SHARE_OF_MEDIAN = 0.5


def least_language_score(judged: DataFrame) -> float:
    """Half the median ``score`` of all documents with a ``lang``, to four decimals of the score.

    Clean texts of a few words still score above it; random letters and other languages
    in the same script score below it.
    """
    counts = judged.where("lang is not null").groupBy(F.round("score", 4).alias("score")).agg(F.count("*").alias("n"))
    median = counts.agg(F.percentile("score", 0.5, F.col("n"))).first()[0]
    return LEAST_SHARE_OF_MEDIAN * (median or 0.0)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those far from every language that ``lang`` names."""
    profiles = stored(language_profiles(docs), "language-profiles")
    text = F.xxhash64("text")
    judged = identify_language(docs.select("text", "lang"), profiles).select(text.alias("_text"), "lang", "lang_pred", "score")
    judged = stored(judged, "judged-languages")
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_language_score(judged))
    rejected = stored(judged.where(~known).select("_text").distinct(), "rejected-texts")
    return docs.join(small_side(rejected), text == F.col("_text"), "left_anti")


def cut_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines and passages that recur across documents; a document of which nothing is left goes."""
    cut = drop_recurring_lines(docs).where("n_dropped + n_passages = 0 or trim(text) <> ''")
    changed = F.when(F.col("n_dropped") + F.col("n_passages") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of every group of exact and near copies.

    Rows that repeat both ``doc_id`` and text count once; different texts under one
    ``doc_id`` are compared like those of different documents.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    repeated = small_side(stored(rows.groupBy("_row").count().where("count > 1").select("_row"), "repeated-rows"))
    once = stored(rows.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]), "rows-once")
    rows = rows.join(repeated, "_row", "left_anti").unionByName(once)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = (groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("first"))
            .select(F.col("first._row").alias("_row")))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    leaks = find_benchmark_passages(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the documents' tokens in sequences of 2048, with the token ids of every piece."""
    return pack(tokenised_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"), with_ids=True))


STAGES = [
    ("language", keep_known_languages),
    ("recurring lines", cut_recurring_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each one's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
