"""Gold tables: team games, rolling form, home-versus-away matchups, model examples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadbook.config import DEFAULT_CONFIG, LakeConfig
from spreadbook.operators.markets import closing

TEAM_GAME_COLUMNS = (
    "sport_key", "event_id", "team", "season", "team_name", "opponent", "is_home", "week_no",
    "event_start", "overtime", "team_score", "opponent_score", "team_win", "team_margin",
    "team_margin_abs", "team_win_ats", "team_margin_ats", "team_margin_ats_abs",
    "opponent_win_ats", "total_score", "over_win", "team_spread", "team_spread_abs",
    "team_spread_price", "team_spread_prob", "opponent_spread", "opponent_spread_price",
    "over_points", "over_price", "under_points", "under_price", "over_margin",
    "over_margin_abs")


def _score_int(text: Column) -> Column:
    """Score text to integer through double, so '24.0' is 24 and junk is null."""
    return text.try_cast("double").cast("int")


def _flag(cond: Column) -> Column:
    return cond.cast("int")


def training_table(event_odds: DataFrame, event_scores: DataFrame, event_teams: DataFrame,
                   cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Two rows per played regular-season game, from each team's side.

    Both joins use the event key, so Spark can shuffle each input once by
    (sport_key, event_id) and join without further exchanges.
    """
    games = (
        event_odds.select(
            "sport_key", "event_id",
            closing(event_odds, "home_spread_point", cfg).alias("home_spread"),
            closing(event_odds, "home_spread_price", cfg).alias("home_spread_price"),
            closing(event_odds, "away_spread_point", cfg).alias("away_spread"),
            closing(event_odds, "away_spread_price", cfg).alias("away_spread_price"),
            closing(event_odds, "over_total_point", cfg).alias("over_points"),
            closing(event_odds, "over_total_price", cfg).alias("over_price"),
            closing(event_odds, "under_total_point", cfg).alias("under_points"),
            closing(event_odds, "under_total_price", cfg).alias("under_price"))
        .join(event_scores.where(F.col("home_score").isNotNull()
                                 & (F.col("home_score") != "Canceled"))
              .select("sport_key", "event_id", "home_team", "away_team", "home_score",
                      "away_score", "overtime", "week_no"),
              ["sport_key", "event_id"])
        .withColumn("home_score", _score_int(F.col("home_score")))
        .withColumn("away_score", _score_int(F.col("away_score"))))
    rows = games.join(
        event_teams.select("sport_key", "event_id", "team", "team_name", "event_start", "season"),
        ["sport_key", "event_id"])
    home = F.col("team_name") == F.col("home_team")

    def pick(h: str, a: str) -> Column:
        return F.when(home, F.col(h)).otherwise(F.col(a))

    side = rows.select(
        "sport_key", "event_id", "team", "season", "team_name",
        pick("away_team", "home_team").alias("opponent"),
        home.alias("is_home"), "week_no", "event_start", "overtime",
        pick("home_score", "away_score").alias("team_score"),
        pick("away_score", "home_score").alias("opponent_score"),
        pick("home_spread", "away_spread").alias("team_spread"),
        pick("home_spread_price", "away_spread_price").alias("team_spread_price"),
        pick("away_spread", "home_spread").alias("opponent_spread"),
        pick("away_spread_price", "home_spread_price").alias("opponent_spread_price"),
        "over_points", "over_price", "under_points", "under_price")
    side = side.where(F.col("week_no").isNotNull()
                      & ~F.col("week_no").isin(list(cfg.playoff_weeks)))
    score, opp = F.col("team_score"), F.col("opponent_score")
    total = score + opp
    ats = score + F.col("team_spread") - opp
    return side.withColumns({
        "team_win": _flag(score > opp),
        "team_margin": score - opp,
        "team_margin_abs": F.abs(score - opp),
        "team_win_ats": _flag(score + F.col("team_spread") > opp),
        "team_margin_ats": ats,
        "team_margin_ats_abs": F.abs(ats),
        "opponent_win_ats": _flag(opp + F.col("opponent_spread") > score),
        "total_score": total,
        "over_win": _flag(total > F.col("over_points")),
        "team_spread_abs": F.abs("team_spread"),
        "team_spread_prob": F.lit(1.0) - F.try_divide(F.lit(1.0), F.col("team_spread_price")),
        "over_margin": F.col("over_points") - total,
        "over_margin_abs": F.abs(F.col("over_points") - total),
    }).select(*TEAM_GAME_COLUMNS)


def order_team_games(team_games: DataFrame) -> DataFrame:
    """Team games in start order: the order the rolling form follows."""
    return team_games.orderBy("event_start", "event_id", "team_name")


def form_columns(cfg: LakeConfig = DEFAULT_CONFIG) -> list[str]:
    return [f"{m}_window_{n}" for n in cfg.form_windows for m in cfg.form_metrics]


def rolling_form(team_games: DataFrame, cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each team's mean of five metrics over its previous 3, 5 and 7 games.

    A window is null unless all of its earlier games exist and are non-null.  All
    fifteen windows share partitioning and order, so they run in one shuffle and
    one sort.  A team's history is small, so partitioning by team does not skew.
    """
    order = Window.partitionBy("sport_key", "team").orderBy("event_start", "event_id", "team_name")
    cols = {}
    for n in cfg.form_windows:
        w = order.rowsBetween(-n, -1)
        for m in cfg.form_metrics:
            v = F.col(m).cast("double")
            cols[f"{m}_window_{n}"] = F.when(F.count(v).over(w) == n, F.avg(v).over(w))
    return team_games.withColumns(cols)


def build_matchups(form: DataFrame, cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per game: the home row with the away row's form prefixed ``opponent_``.

    The away row is found by event and by its team name equal to the home row's
    opponent, so a game whose sources spell the away team differently drops out.
    """
    windows = form_columns(cfg)
    away = form.where(~F.col("is_home")).select(
        "sport_key", "event_id", F.col("team_name").alias("opponent"),
        *[F.col(c).alias(f"opponent_{c}") for c in windows])
    return form.where(F.col("is_home")).join(away, ["sport_key", "event_id", "opponent"])


def model_examples(matchups: DataFrame, cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Label, the eight form features and the season split; complete cases only."""
    cols = ["sport_key", "event_id", "season", cfg.label, *cfg.model_features]
    return matchups.select(*cols).dropna().withColumn(
        "split", F.when(F.col("season") == cfg.holdout_season, "test").otherwise("train"))
