"""Corpus jobs over a folder of tables: each reads its whole table and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadbook.llm.decontamination import find_benchmark_passages
from spreadbook.llm.language_id import identify_language, language_profiles
from spreadbook.llm.license_scan import scan_licenses
from spreadbook.llm.line_dedup import drop_recurring_lines
from spreadbook.llm.near_duplicates import near_duplicates
from spreadbook.llm.packing import pack, tokenised_pieces
from spreadbook.llm.quality_classifier import score_quality
from spreadbook.llm.storage import stored
from spreadbook.llm.token_counts import count_tokens
from spreadbook.llm.top_k_search import top_k
from spreadbook.llm.toxicity import score_toxicity
from spreadbook.llm.url_filters import Rule, judge_urls

URL_RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"),
             Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]

LICENSE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> F.Column:
    """A fixed random part of the documents, from 0."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others, components as floor(64 x)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = table(spark, root, "embeddings").where(finite).select("vec_id", scaled.alias("vector"))
    return top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from labels of four fifths of them."""
    docs = table(spark, root, "documents").select("doc_id", "text").withColumn("held_out", fold(5) == 0)
    return score_toxicity(docs, table(spark, root, "labels"), docs.where("not held_out"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from labels of four fifths of them."""
    docs = table(spark, root, "documents").select("doc_id", "text").withColumn("held_out", fold(5) == 0)
    return score_quality(docs, table(spark, root, "labels"), docs.where("not held_out"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces placed in sequences of 2048 tokens."""
    return pack(tokenised_pieces(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken")))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of exact and near copies among all documents."""
    return near_duplicates(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))


def documents_without_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents with lines and passages that recur across documents cut out."""
    return drop_recurring_lines(table(spark, root, "documents")).select(
        "doc_id", "text", "n_lines", "n_dropped", "n_passages")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("word_bpe_49k.json"), split_words=True)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by profiles of two thirds of the labelled ones."""
    docs = table(spark, root, "documents").withColumn("held_out", fold(3) == 1)
    profiles = stored(language_profiles(docs.where("not held_out")), "language-profiles")
    return identify_language(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for the url of every page."""
    return judge_urls(table(spark, root, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document, with the places of three plain phrases."""
    found = scan_licenses(table(spark, root, "documents"), LICENSE_PHRASES)
    words, named = F.col("places.word"), F.array_distinct("places.label")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(words).cast("long").alias("first_word"),
        F.array_max(words).cast("long").alias("last_word"), F.array_join(F.array_sort(named), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, F.col("finds.label"))), ",").alias("labels"), "score")
