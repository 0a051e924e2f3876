"""Betting-market reports over the gold team-game table and silver event odds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadbook.config import DEFAULT_CONFIG, LakeConfig
from spreadbook.operators.markets import closing


def ats_standings(team_games: DataFrame) -> DataFrame:
    """Straight-up and against-the-spread records per team and season."""
    m, ats = F.col("team_margin"), F.col("team_margin_ats")
    return (
        team_games.groupBy("sport_key", "season", "team")
        .agg(F.count(F.lit(1)).alias("games"),
             F.count_if(m > 0).alias("wins"), F.count_if(m < 0).alias("losses"),
             F.count_if(m == 0).alias("ties"), F.count(ats).alias("ats_games"),
             F.count_if(ats > 0).alias("ats_wins"), F.count_if(ats < 0).alias("ats_losses"),
             F.count_if(ats == 0).alias("ats_pushes"))
        .withColumn("ats_win_rate", F.try_divide(F.col("ats_wins").cast("double"),
                                                 F.col("ats_games"))))


def over_under_summary(team_games: DataFrame) -> DataFrame:
    """How often games went over, under or landed on the closing total."""
    home = team_games.where(F.col("is_home"))
    t, line = F.col("total_score"), F.col("over_points")
    lined = line.isNotNull()
    return home.groupBy("sport_key", "season").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(lined).alias("lined"),
        F.count_if(lined & (t > line)).alias("overs"),
        F.count_if(lined & (t < line)).alias("unders"),
        F.count_if(lined & (t == line)).alias("pushes"),
        F.avg(t.cast("double")).alias("mean_total"))


def home_cover_by_spread(team_games: DataFrame) -> DataFrame:
    """Home cover and push rates for each closing home spread value."""
    rows = team_games.where(F.col("is_home") & F.col("team_margin_ats").isNotNull())
    return (
        rows.groupBy("sport_key", F.col("team_spread").alias("home_spread"))
        .agg(F.count(F.lit(1)).alias("games"),
             F.count_if(F.col("team_win_ats") == 1).alias("covers"),
             F.count_if(F.col("team_margin_ats") == 0).alias("pushes"))
        .withColumn("cover_rate", F.col("covers") / F.col("games")))


def favorite_win_rate(team_games: DataFrame) -> DataFrame:
    """How often the spread favourite won outright, per league and season."""
    rows = team_games.where(F.col("is_home") & F.col("team_spread").isNotNull()
                            & (F.col("team_spread") != 0))
    home_fav = F.col("team_spread") < 0
    margin = F.col("team_score") - F.col("opponent_score")
    fav_won = F.when(home_fav, margin > 0).otherwise(margin < 0)
    dog_won = F.when(home_fav, margin < 0).otherwise(margin > 0)
    return rows.groupBy("sport_key", "season").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(fav_won).alias("favorite_wins"),
        F.count_if(dog_won).alias("underdog_wins"), F.count_if(margin == 0).alias("ties"),
        F.count_if(home_fav).alias("home_favorites"))


def moneyline_calibration(team_games: DataFrame, event_odds: DataFrame,
                          cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Home win chances implied by closing moneylines, in tenths, against actual home wins.

    The bookmaker's margin is taken out; games without two positive prices are left out.
    """
    prices = event_odds.select("sport_key", "event_id", closing(event_odds, "home_h2h", cfg).alias("home_price"),
                               closing(event_odds, "away_h2h", cfg).alias("away_price"))
    home, away = 1 / F.col("home_price"), 1 / F.col("away_price")
    rows = (
        team_games.where("is_home and team_win is not null").select("sport_key", "event_id", "team_win")
        .join(prices.where("home_price > 0 and away_price > 0"), ["sport_key", "event_id"])
        .withColumn("implied", F.round(home / (home + away), 9)))
    tenth = F.least(F.floor(F.col("implied") * 10) + 1, F.lit(10)).cast("int")
    return rows.groupBy("sport_key", tenth.alias("bin")).agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("team_win") == 1).alias("home_wins"),
        F.avg("implied").alias("mean_implied"), F.avg((F.col("team_win") == 1).cast("double")).alias("home_win_rate"),
        F.avg((F.col("implied") - F.col("team_win")) ** 2).alias("brier"))


def _quantile_rows(df: DataFrame, keys: list[str], value: str, ps: list[float],
                   accuracy: int) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch, merged map-side) per group."""
    agg = df.groupBy(*keys).agg(
        F.percentile_approx(value, ps, accuracy).alias("qs"),
        F.count(F.lit(1)).alias("rows"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("qs").alias("v"))
    return agg.select(*keys, F.inline(pairs), "rows").select(
        *keys, F.col("p").cast("double").alias("p"), F.col("v").cast("double").alias("value"),
        "rows")


def margin_quantiles(team_games: DataFrame) -> DataFrame:
    """Approximate deciles of the home margin against the spread, per league and season."""
    rows = team_games.where(F.col("is_home") & F.col("team_margin_ats").isNotNull())
    ps = [round(0.1 * k, 1) for k in range(1, 10)]
    return _quantile_rows(rows, ["sport_key", "season"], "team_margin_ats", ps, 10000)


def closing_spread_quantiles(event_odds: DataFrame, cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate quartiles and exact extremes of closing home spreads per league."""
    rows = event_odds.select(
        "sport_key", closing(event_odds, "home_spread_point", cfg).alias("spread")
    ).where(F.col("spread").isNotNull())
    q = _quantile_rows(rows, ["sport_key"], "spread", [0.25, 0.5, 0.75], 10000)
    ext = rows.groupBy("sport_key").agg(
        F.min("spread").alias("lo"), F.max("spread").alias("hi"),
        F.count(F.lit(1)).alias("rows"))
    ends = ext.select("sport_key", F.inline(F.array(
        F.struct(F.lit(0.0).alias("p"), F.col("lo").alias("value")),
        F.struct(F.lit(1.0).alias("p"), F.col("hi").alias("value")))), "rows")
    return q.unionByName(ends)


def team_name_history(event_teams: DataFrame, scores: DataFrame) -> DataFrame:
    """Names each source used for a team and season: the odds name beside the page spelling.

    The score source's spelling of team T is the opponent cell on the page row of
    the other team U of the same event.
    """
    r = event_teams.select("sport_key", "event_id", "season", "event_start", "team", "team_name")
    other = event_teams.select("sport_key", "event_id", F.col("team").alias("other"))
    pairs = r.join(other, ["sport_key", "event_id"]).where(F.col("other") != F.col("team"))
    page = scores.select("sport_key", "season", F.col("kickoff_datetime").alias("event_start"),
                         F.col("team").alias("other"), F.col("opponent").alias("score_name"))
    named = pairs.join(page, ["sport_key", "season", "event_start", "other"])
    return (
        named.groupBy("sport_key", "season", "team", F.col("team_name").alias("odds_name"),
                      "score_name")
        .agg(F.count_distinct("event_id").alias("games")))
