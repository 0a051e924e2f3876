"""Landed JSON answers that ingestion can't use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ITEMS = "array<variant>"


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _catalog(answer: Column) -> Column:
    """An array of objects."""
    return F.forall(F.try_variant_get(answer, "$", ITEMS), lambda item: F.coalesce(_kind(item).startswith("OBJECT"), F.lit(False)))


def _listing(answer: Column) -> Column:
    """An object whose data is an array."""
    return _kind(F.try_variant_get(answer, "$.data", "variant")).startswith("ARRAY")


def _odds(answer: Column) -> Column:
    """An object whose data is an object, or that names an error."""
    data, error = (F.try_variant_get(answer, f"$.{name}", "variant") for name in ("data", "error_code"))
    named = (_kind(error) == "STRING") & (F.try_variant_get(answer, "$.error_code", "string") != "")
    return F.coalesce(_kind(data).startswith("OBJECT"), F.lit(False)) | named


# Source: id column, landing time and what a usable answer is.
SOURCES = {"sport_catalog": ("pull_id", "requested_at", _catalog), "event_listings": ("listing_id", "landed_at", _listing),
           "odds_snapshots": ("snapshot_id", "landed_at", _odds)}


def quarantined_bodies(source: str, landed: DataFrame) -> DataFrame:
    """Rows of a landed table whose ``body`` can't be used, each id once, with the reason.

    ``not_json``: the body isn't exactly one JSON value (it is null, empty, cut off or
    followed by more). ``no_content``: it isn't what the source sends. An answer that
    names an error is one, though it has no odds.
    """
    id_column, landed_at, usable = SOURCES[source]
    # A parser stops at the end of the first value. Inside both brackets only a single whole value is valid.
    listed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    answer = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"answer":'), "body", F.lit("}"))), "$.answer", "variant")
    single = F.coalesce((F.size(F.try_variant_get(listed, "$", ITEMS)) == 1) & answer.isNotNull(), F.lit(False))
    reason = F.when(~single, "not_json").when(~F.coalesce(usable(answer), F.lit(False)), "no_content")
    return (landed.dropDuplicates([id_column]).withColumn("reason", reason).where("reason is not null")
            .select(F.lit(source).alias("source"), F.col(id_column).alias("id"), "sport_key", F.col(landed_at).alias("landed_at"), "reason", "body"))
