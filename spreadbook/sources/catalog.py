"""Catalog responses: the sports list and per-league team lists.

Each landed response body is a JSON array. A body that is not an array gives no
rows; :mod:`spreadbook.sources.quarantine` lists those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadbook.functions.text import is_json_array
from spreadbook.sources.landed import PARTICIPANTS_BODY, SPORTS_BODY


def _responses(catalog: DataFrame, endpoint: str) -> DataFrame:
    # Exact duplicate deliveries count once.
    return catalog.where(F.col("endpoint") == endpoint).dropDuplicates()


def ingest_sports(catalog: DataFrame) -> DataFrame:
    """One row per league listed by each sports-list pull (bronze sports)."""
    pulls = _responses(catalog, "sports").where(is_json_array(F.col("body")))
    return (
        pulls.select("pull_id", "requested_at",
                     F.inline(F.from_json("body", SPORTS_BODY)))
        .select(
            "pull_id", "requested_at",
            F.col("key").alias("sport_key"), F.col("group").alias("group_name"),
            "title", "description", "active", "has_outrights")
    )


def ingest_participants(catalog: DataFrame) -> DataFrame:
    """One row per team of each team-list pull, tagged with the league asked for."""
    pulls = _responses(catalog, "participants").where(is_json_array(F.col("body")))
    return (
        pulls.select("pull_id", "sport_key", "requested_at",
                     F.inline(F.from_json("body", PARTICIPANTS_BODY)))
        .select("pull_id", "sport_key", "requested_at",
                F.col("id").alias("participant_id"), "full_name")
    )


_ATTRS = ["title", "group_name", "description", "active", "has_outrights"]


def current_sports_state(sports: DataFrame) -> DataFrame:
    """Each league's attributes from its latest listing pull (ties: greatest pull id), in mergeable form."""
    order = F.struct("requested_at", "pull_id")
    return (
        sports.groupBy("sport_key")
        .agg(F.max_by(F.struct(*_ATTRS, "requested_at", "pull_id"), order).alias("latest"),
             F.min("requested_at").alias("first_listed"),
             F.count_distinct("pull_id").alias("pulls"))
    )


def merge_current_sports(state: DataFrame, new_sports: DataFrame) -> DataFrame:
    """Upsert a batch of bronze sports rows (from pulls not yet merged) into the state.

    A league's attributes are replaced only by a pull that is later (ties: greater
    pull id) than the stored one; the first listing time and the pull count combine.
    """
    batch = current_sports_state(new_sports)
    both = state.unionByName(batch)
    order = F.struct(F.col("latest.requested_at"), F.col("latest.pull_id"))
    return (
        both.groupBy("sport_key")
        .agg(F.max_by("latest", order).alias("latest"),
             F.min("first_listed").alias("first_listed"),
             F.sum("pulls").alias("pulls"))
    )


def current_sports_from_state(state: DataFrame) -> DataFrame:
    return state.select("sport_key", *[F.col(f"latest.{a}").alias(a) for a in _ATTRS],
                        "first_listed", F.col("pulls").cast("bigint").alias("pulls"))
