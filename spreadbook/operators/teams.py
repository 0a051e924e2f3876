"""Team lookup and the score-page manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadbook.config import DEFAULT_CONFIG, LakeConfig


def team_lookup(aliases: DataFrame) -> DataFrame:
    """Silver teams: one row per (sport_key, team code) with its alias list.

    ``aliases`` holds the current odds-source name then the former names, nulls
    left out, in that order.  Names are kept exactly as given.
    """
    rows = aliases.dropDuplicates()
    names = F.array_compact(F.array("sports_odds_name", "alt_name_1", "alt_name_2"))
    picked = rows.groupBy("sport_key", "sports_ref_name").agg(
        F.min(F.struct("sports_odds_name", "alt_name_1", "alt_name_2")).alias("r"))
    return picked.select(
        "sport_key", F.col("sports_ref_name").alias("team"),
        "r.sports_odds_name", "r.alt_name_1", "r.alt_name_2",
    ).withColumn("aliases", names)


def page_grid(teams: DataFrame, cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every team code of every league for each season of the manifest range."""
    seasons = F.explode(F.sequence(F.lit(cfg.first_season), F.lit(cfg.last_season)))
    return (
        teams.select("sport_key", "team").distinct()
        .select("sport_key", "team", seasons.alias("season"))
        .withColumn("path", F.format_string("/teams/%s/%d.htm", F.col("team"), F.col("season"))))


def missing_score_pages(grid: DataFrame, pages: DataFrame) -> DataFrame:
    """Manifest pages with no successful fetch, and fetched pages outside the manifest."""
    key = ["sport_key", "team", "season"]
    fetches = pages.groupBy(*key).agg(
        F.count_if(F.col("http_status") == 200).alias("ok"),
        F.count_if(F.col("http_status") != 200).alias("failed_fetches"))
    manifest = grid.select(*key).distinct().withColumn("in_grid", F.lit(True))
    both = manifest.join(fetches, key, "full_outer")
    ok = F.coalesce(F.col("ok"), F.lit(0)) > 0
    issue = (F.when(F.col("in_grid").isNotNull() & ~ok, "not_fetched")
              .when(F.col("in_grid").isNull() & ok, "not_in_lookup"))
    return both.select(
        *key, issue.alias("issue"),
        F.coalesce(F.col("failed_fetches"), F.lit(0)).cast("bigint").alias("failed_fetches"),
    ).where(F.col("issue").isNotNull())
