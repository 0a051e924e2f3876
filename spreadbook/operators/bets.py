"""Weekly bet records of the cover model over the holdout season, and what they would have earned."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadbook.config import DEFAULT_CONFIG, LakeConfig
from spreadbook.operators.svm import LOCAL_ROWS, fit_along_grid, fit_linear_svms

RECORD = ["sport_key", "season", "week", "event_id", "home_team", "away_team", "spread", "odds", "margin", "output"]
RESULT = ["team_score", "opponent_score", "opponent_spread", "opponent_spread_price"]


def bet_records(matchups: DataFrame, calibration: DataFrame, cfg: LakeConfig = DEFAULT_CONFIG,
                local_rows: int = LOCAL_ROWS) -> DataFrame:
    """One record per game of the holdout season, scored as it would have been before its week.

    The model of a week is fitted with the league's best C on all earlier seasons and
    the holdout season's earlier weeks, with those rows' own means and scales. Games
    without a whole week number, label or feature take no part. ``calibration`` holds
    ``best_c``, ``a`` and ``b`` per league. A game before which nothing was played has
    a null margin. Besides :data:`RECORD` come the columns that settle a bet.

    A league's weeks are refitted one after another in one task, each fit starting from
    the week before. Leagues of more than ``local_rows`` games are fitted by passes over
    their rows in Spark.
    """
    feats, d = list(cfg.model_features), len(cfg.model_features)
    games = matchups.withColumn("week", F.expr("try_cast(week_no as int)")).where(F.col("week_no").rlike(r"^\s*\d+\s*$"))
    games = games.dropna(subset=[cfg.label, *feats, "week"]).join(calibration.select("sport_key", "best_c", "a", "b"), "sport_key")
    games = games.where(F.col("season") <= cfg.holdout_season).withColumn("x", F.array(*[F.col(f).cast("double") for f in feats]))
    games = games.withColumn("y", F.when(F.col(cfg.label) == 1, 1.0).otherwise(-1.0)).checkpoint(eager=True)
    # Earlier seasons count as week -1.
    rows = games.select("sport_key", "best_c", "y", "x", F.when(F.col("season") == cfg.holdout_season, F.col("week")).otherwise(-1).alias("week"))
    sizes = rows.groupBy("sport_key").count()
    small = F.broadcast(sizes.where(F.col("count") <= local_rows).select("sport_key"))
    schema = "sport_key string, week int, mean array<double>, scale array<double>, theta array<double>"
    # refits take long for the size of their rows, so leagues are dealt to all cores by number, not by size
    tasks = 4 * rows.sparkSession.sparkContext.defaultParallelism
    dealt = rows.join(small, "sport_key", "left_semi").repartition(tasks, "sport_key")
    models = dealt.groupBy("sport_key").applyInPandas(_weekly_fits, schema)
    if sizes.where(F.col("count") > local_rows).count():
        models = models.unionByName(_fits_by_passes(rows.join(small, "sport_key", "left_anti"), d))
    models = models.checkpoint(eager=True)
    margin = F.element_at("theta", -1)
    for i in range(d):
        margin = margin + F.col("theta")[i] * (F.col("x")[i] - F.col("mean")[i]) / F.col("scale")[i]
    scored = games.where(F.col("season") == cfg.holdout_season).join(models, ["sport_key", "week"], "left").withColumn("margin", margin)
    return scored.select(
        "sport_key", "season", "week", "event_id", F.col("team_name").alias("home_team"), F.col("opponent").alias("away_team"),
        F.col("team_spread").cast("double").alias("spread"), F.col("team_spread_price").cast("double").alias("odds"), "margin",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("a") * F.col("margin") + F.col("b")))).alias("output"), *RESULT)


def _weekly_fits(league: pd.DataFrame) -> pd.DataFrame:
    """One model for each week of the holdout season."""
    league = league.sort_values("week", kind="stable")
    weeks, x, y = league["week"].to_numpy(), np.stack(league["x"].to_numpy()), league["y"].to_numpy()
    c, found, start, before = float(league["best_c"].iloc[0]), [], None, None
    for week in np.unique(weeks[weeks >= 0]):
        n = int((weeks < week).sum())
        if n == 0:
            continue
        mean, scale = x[:n].mean(axis=0), x[:n].std(axis=0)
        scale = np.where(scale > 1e-12 * np.maximum(1.0, np.abs(mean)), scale, 1.0)
        if start is not None:  # last week's plane, measured on this week's scale
            weights = start[:-1] / before[1]
            start = np.r_[weights * scale, start[-1] + weights @ (mean - before[0])]
        start, before = fit_along_grid((x[:n] - mean) / scale, y[:n], [c], start=start)[c], (mean, scale)
        found.append((league["sport_key"].iloc[0], int(week), list(mean), list(scale), list(start)))
    return pd.DataFrame(found, columns=["sport_key", "week", "mean", "scale", "theta"])


def _fits_by_passes(rows: DataFrame, d: int) -> DataFrame:
    """The same models for large leagues: every week's earlier rows are a set of their own."""
    weeks = rows.where("week >= 0").select("sport_key", F.col("week").alias("fold_key")).distinct()
    earlier = rows.join(F.broadcast(weeks), "sport_key").where("week < fold_key")
    moments = earlier.groupBy("sport_key", "fold_key", "best_c").agg(
        F.array(*[F.avg(F.col("x")[i]) for i in range(d)]).alias("mean"),
        F.array(*[F.stddev_pop(F.col("x")[i]) for i in range(d)]).alias("spread"))
    flat = F.zip_with("spread", "mean", lambda s, m: F.when(s > 1e-12 * F.greatest(F.lit(1.0), F.abs(m)), s).otherwise(1.0))
    moments = moments.withColumn("scale", flat).checkpoint(eager=True)
    x = F.array(*[(F.col("x")[i] - F.col("mean")[i]) / F.col("scale")[i] for i in range(d)])
    fits = []
    for (c,) in moments.select("best_c").distinct().collect():
        of_c = earlier.join(F.broadcast(moments.where(F.col("best_c") == c).drop("best_c")), ["sport_key", "fold_key"])
        theta = fit_linear_svms(of_c.select("sport_key", F.col("fold_key").cast("long").alias("fold_key"), "y", x.alias("x")), [c], d)
        fits += [(k[0], int(k[1]), [float(v) for v in t]) for k, t in theta.items()]
    fitted = rows.sparkSession.createDataFrame(fits, "sport_key string, fold_key int, theta array<double>")
    return moments.join(fitted, ["sport_key", "fold_key"]).select("sport_key", F.col("fold_key").alias("week"), "mean", "scale", "theta")


def backtest(records: DataFrame) -> DataFrame:
    """Weekly results of betting one unit wherever a record promises a gain at closing prices.

    The home side is worth a bet if output * price > 1, the away side if
    (1 - output) * price > 1; of two, the better one is taken, at equality the home side.
    A side with a null output, price or spread isn't bet on. A push returns the stake. The
    bankroll is all profit so far, and the drawdown how far it lies below its highest point,
    at least 0. Weeks without bets have rows too.
    """
    away_spread, away_odds = F.col("opponent_spread").cast("double"), F.col("opponent_spread_price").cast("double")
    home = F.when(F.col("spread").isNotNull(), F.col("output") * F.col("odds"))
    away = F.when(away_spread.isNotNull(), (1 - F.col("output")) * away_odds)
    home, away = F.coalesce(home, F.lit(0.0)), F.coalesce(away, F.lit(0.0))
    on_home = (home > 1) & (home >= away)
    on_away = (away > 1) & ~on_home
    score, other = F.col("team_score"), F.col("opponent_score")
    lead = F.when(on_home, score + F.col("spread") - other).when(on_away, other + away_spread - score)
    price = F.when(on_home, F.col("odds")).otherwise(away_odds)
    profit = F.when(lead > 0, price - 1).when(lead < 0, -1.0).otherwise(0.0)
    weeks = records.withColumns({"lead": lead, "profit": profit}).groupBy("sport_key", "season", "week").agg(
        F.count("*").alias("games"), F.count("lead").alias("bets"), F.count_if(F.col("lead") > 0).alias("wins"),
        F.count_if(F.col("lead") < 0).alias("losses"), F.count_if(F.col("lead") == 0).alias("pushes"), F.sum("profit").alias("profit"))
    so_far = Window.partitionBy("sport_key", "season").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    weeks = weeks.withColumn("bankroll", F.sum("profit").over(so_far))
    return weeks.withColumn("drawdown", F.greatest(F.lit(0.0), F.max("bankroll").over(so_far)) - F.col("bankroll"))
