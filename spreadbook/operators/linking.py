"""Record linkage between score-page games and odds-source events.

A score row links to an event when the event's probe kickoff equals the game's
kickoff and one of the team's names equals the event's home or away team.  The
disjunction (three names x two sides) is written as one equi-join of exploded
names, which Spark can hash- or sort-merge, instead of six unioned joins or a
nested-loop ``OR`` join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadbook.config import DEFAULT_CONFIG, LakeConfig
from spreadbook.functions.text import iso_utc

EVENT_TEAM_COLUMNS = (
    "sport_key", "event_id", "event_start", "query_date", "team", "team_name", "season")


def link_events(scores: DataFrame, teams: DataFrame, events: DataFrame,
                cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Alias-aware links of covered score rows to bronze events, with the side matched."""
    named = (
        scores.where(F.col("kickoff_datetime") >= F.lit(cfg.odds_coverage_start))
        .select("sport_key", "team", "season", "kickoff_datetime")
        .join(teams.select("sport_key", "team", "aliases"), ["sport_key", "team"])
        .select("sport_key", "team", "season", "kickoff_datetime",
                F.explode(F.array_distinct("aliases")).alias("name")))
    sides = events.select(
        "sport_key", F.col("id").alias("event_id"), F.col("query_date").alias("kickoff_datetime"),
        F.explode(F.array(
            F.struct(F.lit("home").alias("side"), F.col("home_team").alias("name")),
            F.struct(F.lit("away").alias("side"), F.col("away_team").alias("name")))).alias("s"),
    ).select("sport_key", "event_id", "kickoff_datetime", "s.side", "s.name")
    linked = named.join(sides, ["sport_key", "kickoff_datetime", "name"])
    return (
        linked.groupBy("sport_key", "event_id", "kickoff_datetime", "team", "name", "season")
        .agg(F.min("side").alias("matched_side"))
        .select("sport_key", "event_id",
                F.col("kickoff_datetime").alias("event_start"),
                iso_utc(F.col("kickoff_datetime")).alias("query_date"),
                "team", F.col("name").alias("team_name"), "season", "matched_side"))


def build_event_teams(links: DataFrame, corrections: DataFrame) -> DataFrame:
    """Silver event teams: automatic links plus hand corrections, no repeated rows.

    Corrections only add rows; a correction that differs from a linked row in
    any column stays beside it.
    """
    auto = links.select(*EVENT_TEAM_COLUMNS)
    return auto.unionByName(corrections.select(*EVENT_TEAM_COLUMNS)).distinct()


SCORE_EVENT_COLUMNS = (
    "sport_key", "event_id", "team", "season", "kickoff_datetime", "home_team", "away_team",
    "home_score", "away_score", "overtime", "week_no")


def build_event_scores(scores: DataFrame, event_teams: DataFrame,
                       cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Silver event scores: the home team's page row, or the greater code at a neutral site."""
    e = event_teams.select(
        "sport_key", "event_id", F.col("event_start").alias("kickoff_datetime"),
        "season", "team", "team_name")
    s = scores.select("sport_key", "kickoff_datetime", "season", "team", "is_home_team",
                      "opponent", "team_score", "opponent_score", "overtime", "week_no")
    joined = s.join(e, ["sport_key", "kickoff_datetime", "season", "team"])
    top_code = F.max("team").over(Window.partitionBy("sport_key", "event_id"))
    neutral = F.col("week_no").isin(list(cfg.neutral_weeks)) & (F.col("team") == F.col("top_code"))
    return (
        joined.withColumn("top_code", top_code)
        .where(F.col("is_home_team") | neutral)
        .select("sport_key", "event_id", "team", "season", "kickoff_datetime",
                F.col("team_name").alias("home_team"), F.col("opponent").alias("away_team"),
                F.col("team_score").alias("home_score"),
                F.col("opponent_score").alias("away_score"), "overtime", "week_no")
        .distinct())
