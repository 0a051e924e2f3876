"""Removal of lines that recur across documents, found by a tree of line templates, and of long passages inside lines."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadbook.llm.batches import release_memory
from spreadbook.llm.passages import cut_recurring_passages
from spreadbook.llm.storage import Scratch, small_side, stored

VARIABLE = "<*>"
DIGIT = re.compile(r"\d")
LINE_KEYS = ["leaf", "line"]


def template_tokens(line: str) -> list[str]:
    """The words of a line, with a placeholder for each that holds a digit."""
    words = line.split()
    return [VARIABLE if DIGIT.search(w) else w for w in words] if DIGIT.search(line) else words


def signed_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def lines_in_tree(docs: DataFrame, min_tokens: int, depth: int) -> DataFrame:
    """Each line's place in the tree: ``doc_id``, its position ``at``, the hash of its leaf and its own hash ``line``.

    The path to a leaf is the number of tokens, then the first ``depth`` tokens.
    """
    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                for at, line in enumerate(text.split("\n")):
                    tokens = template_tokens(line)
                    if len(tokens) >= min_tokens:
                        leaf = signed_hash(f"{len(tokens)} {' '.join(tokens[:depth])}")
                        rows.append((doc_id, at, leaf, signed_hash(" ".join(tokens))))
            yield pd.DataFrame(rows, columns=["doc_id", "at", "leaf", "line"])
        release_memory()

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    return named.mapInPandas(placed, "doc_id long, at int, leaf long, line long")


def with_tokens(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """``lines`` plus their ``tokens``, read from the document and position in ``example``."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            tokens = [template_tokens(text) for text in frame.pop("text")]
            yield frame.assign(tokens=tokens)

    at = lines.select(*LINE_KEYS, "n_docs", "example.*")
    found = docs.select("doc_id", "text").join(small_side(at), "doc_id").select(
        *LINE_KEYS, "n_docs", F.get(F.split("text", "\n"), F.col("at")).alias("text"))
    return found.mapInPandas(read, "leaf long, line long, n_docs long, tokens array<string>").dropDuplicates(LINE_KEYS)


def leaf_templates(lines: DataFrame, depth: int, constant_share: float) -> DataFrame:
    """One template a leaf: ``leaf`` and the map ``constants`` from position to token.

    A position is constant if one token holds it in at least ``constant_share`` of
    the leaf's lines, weighted by their documents. A template needs constants in at
    least half of the positions after the first ``depth``.
    """
    total = lines.groupBy("leaf").agg(F.sum("n_docs").alias("total"))
    tokens = (lines.join(total, "leaf")
              .select("leaf", "total", "n_docs", F.size("tokens").alias("n"), F.posexplode("tokens").alias("at", "token"))
              .groupBy("leaf", "at", "token", "total", "n").agg(F.sum("n_docs").alias("docs")))
    constants = (tokens.where(F.col("docs") >= constant_share * F.col("total")).groupBy("leaf", "n")
                 .agg(F.map_from_entries(F.collect_list(F.struct("at", "token"))).alias("constants"),
                      F.count_if(F.col("at") >= depth).alias("later")))
    return constants.where(2 * F.col("later") >= F.greatest(F.col("n") - depth, F.lit(0))).select("leaf", "constants")


def recurring_lines(docs: DataFrame, min_docs: int = 3, min_tokens: int = 3, depth: int = 3,
                    constant_share: float = 0.8, store: Callable[[DataFrame, str], DataFrame] = stored) -> DataFrame:
    """Lines to drop: ``doc_id`` and ``at``, the line's position in its text from 0.

    A line belongs to its leaf's template if it has all the template's constants,
    else it is a template of its own. A template found in ``min_docs`` documents or
    more stays in the one with the smallest id and is dropped from the others. ``store``
    keeps the intermediate tables that the result reads.
    """
    placed = store(lines_in_tree(docs, min_tokens, depth), "placed-lines")
    lines = store(placed.groupBy(*LINE_KEYS, "doc_id").agg(F.min("at").alias("at")).groupBy(*LINE_KEYS)
                   .agg(F.count("*").alias("n_docs"), F.min(F.struct("doc_id", "at")).alias("example")), "distinct-lines")
    varied = (lines.groupBy("leaf").agg(F.count("*").alias("n_lines"), F.sum("n_docs").alias("total"))
              .where((F.col("n_lines") > 1) & (F.col("total") >= min_docs)).select("leaf"))
    read = store(with_tokens(store(lines.join(varied, "leaf"), "varied-lines"), docs), "varied-line-tokens")
    fits = F.forall(F.map_entries("constants"), lambda c: F.get("tokens", c["key"]) == c["value"])
    varying = (read.join(leaf_templates(read, depth, constant_share), "leaf").where(fits)
               .select(*LINE_KEYS, F.lit(0).cast("long").alias("template")))
    named = (lines.where(F.col("n_docs") >= min_docs).select(*LINE_KEYS, F.col("line").alias("template"))
             .unionByName(varying).groupBy(*LINE_KEYS).agg(F.min_by("template", F.abs("template")).alias("template")))
    known = store(placed.join(small_side(store(named, "line-templates")), LINE_KEYS), "recurring-lines")
    recurring = (known.groupBy("leaf", "template", "doc_id").agg(F.lit(1).alias("one"))
                 .groupBy("leaf", "template").agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"))
                 .where(F.col("n_docs") >= min_docs))
    recurring = small_side(store(recurring, "recurring-templates"))
    return known.join(recurring, ["leaf", "template"]).where("doc_id <> first_doc").select("doc_id", "at")


def drop_recurring_lines(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` with recurring lines and passages cut out of ``text``, plus ``n_lines``, ``n_dropped`` and ``n_passages``.

    ``limits`` are those of :func:`recurring_lines`. Lines end at line breaks. From the lines
    that are left, :func:`cut_recurring_passages` takes out long passages that recur inside
    otherwise different lines. All other text and columns stay
    as they are. Null texts stay null and have 0 lines; rows without ``doc_id`` stay
    whole; rows that repeat a ``doc_id`` count as one document and lose the same
    lines. Input columns named like a new one are replaced.
    """
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped", "n_passages")]
    with Scratch() as scratch:
        dropped = (recurring_lines(docs, store=scratch.stored, **limits).groupBy(F.col("doc_id").alias("_doc"))
                   .agg(F.collect_set("at").alias("_dropped")))
        lines = F.split("text", "\n")
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_dropped"))
        text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(
            F.array_join(F.transform(left, lambda at: F.get("_lines", at)), "\n"))
        joined = docs.select(*others).join(dropped, F.col("doc_id") == F.col("_doc"), "left").withColumn("_lines", lines)
        rest = joined.select(*[text.alias(c) if c == "text" else c for c in others],
                             F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines")).alias("n_lines"),
                             F.coalesce(F.size("_dropped"), F.lit(0)).alias("n_dropped"))
        rest = stored(rest, "documents-without-lines")
    return cut_recurring_passages(rest)
