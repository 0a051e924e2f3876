"""Licence statements in documents, found by ordered signatures.

Hundreds of patterns would be slow on every text, so each has a keyword and runs
only where that occurs, in texts that speak of licences at all. Patterns match whole
words that carry their number in the text, which gives every find its place. Where
finds overlap, one that lies inside another of the same or a higher priority is
dropped: "GNU Lesser General Public License" is no find of the plain one.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadbook.llm.license_rules import ANCHORS, CONFIDENCE, Signature, signatures

# Words are runs of letters, digits and all characters beyond ASCII.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = "array<struct<anchor:string,keyword:string,rules:array<struct<pattern:string,label:string,priority:int>>>>"
RUN = 256  # finds whose order is worked through at once
PLACES = "array<struct<word:int,label:string>>"
FIND = "struct<first_word:int,after:int,order:int,label:string,priority:int>"


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str], rules: Iterable[Signature] | None = None) -> DataFrame:
    """The licences that each document speaks of.

    ``docs`` holds ``doc_id`` and ``text``; a null text counts as empty, repeated rows
    are scanned each, and other columns are ignored. ``phrases`` maps plain phrases,
    in lower case, to labels; every place of a phrase counts, whatever the
    signatures find there. Only A-Z are compared without regard to case.

    Adds ``n_words``; ``places``, an array of (``word``, ``label``) for every phrase
    found, words numbered from 0; ``finds``, an array of (``first_word``,
    ``last_word``, ``label``, ``priority``) for the signatures that remain; and
    ``score``, how sure the surest one is, from 0 to 1. Arrays are empty where nothing
    is found.
    """
    ordered = sorted(rules or signatures(), key=lambda r: (r.anchor, r.keyword))
    text = F.coalesce("text", F.lit(""))
    anchors = dict.fromkeys([*ANCHORS, *(r.anchor for r in ordered), *(p.split()[0] for p in phrases if not any(a in p for a in ANCHORS))])
    anchors = F.filter(F.array(*map(F.lit, anchors)), lambda a: F.contains("words", a))
    spaced = F.translate(text, CAPITALS + SEPARATORS, SMALL + " " * len(SEPARATORS))
    n_words = F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + (F.col("words") != "").cast("int")
    numbered = F.transform(F.split("words", " "), lambda word, at: F.concat(at.cast("string"), F.lit("#"), word))
    marked = F.when(F.size("anchors") > 0, F.concat(F.lit(" "), F.array_join(numbered, " "), F.lit(" ")))
    found = (docs.select("doc_id", F.trim(F.regexp_replace(spaced, "  +", " ")).alias("words"))
             .select("doc_id", "words", n_words.cast("long").alias("n_words"), anchors.alias("anchors"))
             .select("doc_id", "n_words", "anchors", marked.alias("marked"))
             .withColumn("places", _places(phrases)).withColumn("all", F.array_sort(_matches(ordered))).drop("marked", "anchors")
             .withColumn("finds", _outermost("all")))
    sure = F.create_map(*[F.lit(v) for pair in CONFIDENCE.items() for v in pair])
    return found.select(
        "doc_id", "n_words", F.coalesce("places", F.array().cast(PLACES)).alias("places"),
        F.transform("finds", lambda f: F.struct(
            f["first_word"].alias("first_word"), (-f["after"]).alias("last_word"), f["label"].alias("label"),
            f["priority"].alias("priority"))).alias("finds"),
        F.coalesce(F.element_at(sure, F.array_max(F.transform("finds", lambda f: f["priority"]))), F.lit(0.0)).alias("score"))


def _numbered(pattern: str) -> str:
    """A pattern over words as one over numbered words."""
    return pattern.replace(" ", r" \d+#")


def _places(phrases: Mapping[str, str]) -> Column:
    def places(phrase: str, label: str) -> Column:
        starts = F.regexp_extract_all("marked", F.lit(rf"(?<= )(\d+)#(?={_numbered(phrase)} )"), F.lit(1))
        return F.transform(starts, lambda at: F.struct(at.cast("int").alias("word"), F.lit(label).alias("label")))

    return F.concat(*[places(phrase, label) for phrase, label in phrases.items()]) if phrases else F.lit(None).cast(PLACES)


def _matches(rules: list[Signature]) -> Column:
    """All matches as (first word, minus last word, minus priority, label, priority), so that sorting puts outer ones first."""
    by_keyword = [{"anchor": anchor, "keyword": "#" + keyword, "rules": [
        {"pattern": rf"(?<= )\d+#{_numbered(r.pattern)}(?= )", "label": r.label, "priority": r.priority} for r in group]}
        for (anchor, keyword), group in groupby(rules, key=lambda r: (r.anchor, r.keyword))]
    by_keyword = F.from_json(F.lit(json.dumps(by_keyword)), RULES)
    tried = F.flatten(F.transform(F.filter(by_keyword, lambda k: F.array_contains("anchors", k["anchor"]) & F.contains("marked", k["keyword"])), lambda k: k["rules"]))

    def matches(rule: Column) -> Column:
        def find(match: Column) -> Column:
            first = F.substring_index(match, "#", 1).cast("int")
            length = F.length(match) - F.length(F.replace(match, F.lit("#"), F.lit("")))
            return F.struct(first.alias("first_word"), (1 - first - length).cast("int").alias("after"),
                            (-rule["priority"]).cast("int").alias("order"), rule["label"].alias("label"),
                            rule["priority"].cast("int").alias("priority"))

        return F.transform(F.regexp_extract_all("marked", rule["pattern"], F.lit(0)), find)

    return F.flatten(F.transform(tried, matches))


def _outermost(column: str) -> Column:
    """Finds that no earlier one of at least their priority reaches around.

    One pass in order keeps, for each priority, the last word reached by finds of that
    priority or above. It goes run by run, so that a text full of finds does not copy
    all earlier ones for each.
    """
    levels = sorted(CONFIDENCE)
    reaches = [f"reach{p}" for p in levels]
    none = F.from_json(F.lit("[]"), f"array<{FIND}>")

    def step(so_far: Column, find: Column) -> Column:
        last = -find["after"]
        reach = F.element_at(F.array(*[so_far[r] for r in reaches]), find["priority"])
        return F.struct(
            *[F.when(find["priority"] >= p, F.greatest(so_far[r], last)).otherwise(so_far[r]).alias(r) for p, r in zip(levels, reaches)],
            F.when(reach >= last, so_far["kept"]).otherwise(F.concat(so_far["kept"], F.array(find))).alias("kept"))

    def add_run(so_far: Column, run: Column) -> Column:
        begin = F.struct(*[so_far[r].alias(r) for r in reaches], none.alias("kept"))
        return F.aggregate(run, begin, step, lambda end: F.struct(
            *[end[r].alias(r) for r in reaches], F.concat(so_far["runs"], F.array(end["kept"])).alias("runs")))

    starts = F.sequence(F.lit(1), F.greatest(F.size(column), F.lit(1)), F.lit(RUN))
    begin = F.struct(*[F.lit(-1).alias(r) for r in reaches], F.from_json(F.lit("[]"), f"array<array<{FIND}>>").alias("runs"))
    runs = F.transform(starts, lambda at: F.slice(F.coalesce(F.col(column), none), at, F.lit(RUN)))
    return F.aggregate(runs, begin, add_run, lambda end: F.flatten(end["runs"]))
