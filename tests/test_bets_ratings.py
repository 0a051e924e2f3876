"""Bet records, their backtest and power ratings on seasons made up for the tests."""

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from spreadbook.config import DEFAULT_CONFIG as CFG
from spreadbook.operators import bets


def season(spark, n=260, flip=None):
    """Matchups of two seasons; ``flip`` turns one game's result round."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(n):
        x = rng.normal(size=8)
        won = int(x[0] + rng.normal() > 0) ^ (i == flip)
        year, week = (2023, str(1 + i % 9)) if i < n // 2 else (2024, str(1 + i % 6))
        rows.append(("lg", f"e{i}", year, "Final" if i % 50 == 49 else week, f"h{i}", f"a{i}", won, 20 + won, 20, -0.5, 1.9, 0.5, 1.9, *map(float, x)))
    names = ("sport_key string, event_id string, season int, week_no string, team_name string, opponent string, team_win_ats int, "
             "team_score int, opponent_score int, team_spread double, team_spread_price double, opponent_spread double, opponent_spread_price double, ")
    return spark.createDataFrame(rows, names + ", ".join(f"{f} double" for f in CFG.model_features)), rows


CALIBRATION = [("lg", 0.1, -1.0, 0.1)]


def test_a_games_own_result_never_changes_its_record(spark):
    calibration = spark.createDataFrame(CALIBRATION, "sport_key string, best_c double, a double, b double")
    flipped = 200
    one, other = ({r["event_id"]: r["margin"] for r in bets.bet_records(season(spark, flip=f)[0], calibration).collect()} for f in (None, flipped))
    assert one[f"e{flipped}"] == pytest.approx(other[f"e{flipped}"], abs=1e-9)
    assert any(abs(one[e] - other[e]) > 1e-4 for e in one)


def test_leagues_are_refitted_by_several_tasks(spark, monkeypatch):
    def task_number(league):
        at = [float(TaskContext.get().partitionId())]
        return pd.DataFrame({"sport_key": league["sport_key"].iloc[0], "week": league["week"].unique(),
                             "mean": [[0.0] * 8], "scale": [[1.0] * 8], "theta": [[0.0] * 8 + at]}, index=[0])

    monkeypatch.setattr(bets, "_weekly_fits", task_number)
    leagues = spark.range(12).select(F.concat(F.lit("lg"), "id").alias("sport_key"))
    matchups = season(spark, n=40)[0].where("season = 2024 and week_no = '1'").drop("sport_key").crossJoin(leagues)
    calibration = leagues.selectExpr("sport_key", "0.1D best_c", "-1D a", "0D b")
    found = bets.bet_records(matchups, calibration).select("sport_key", "margin").distinct().collect()
    assert len(found) == 12 and len({r["margin"] for r in found}) > 3


def test_backtest_of_a_hand_computed_season(spark):
    # week, output, spread, odds, away spread, away odds, home score, away score
    rows = [(1, 0.6, -3.0, 2.0, 3.0, 1.8, 24, 20),    # home bet, wins 1.0
            (1, 0.6, -4.0, 2.0, 4.0, 1.8, 24, 20),    # home bet, push
            (2, 0.2, -3.0, 2.0, 3.0, 1.9, 24, 20),    # away bet, loses
            (2, 0.5, -3.0, 2.5, 3.0, 2.5, 21, 20),    # equal products: home bet, loses
            (3, 0.5, -3.0, 1.9, 3.0, 1.9, 24, 20),    # no side worth a bet
            (3, None, -3.0, 9.0, 3.0, 9.0, 24, 20),   # no output
            (5, 0.1, -3.0, 2.0, None, 9.0, 24, 20),   # away side has no spread
            (5, 0.1, -3.0, 2.0, 3.0, 2.5, 22, 20),    # away bet, wins 1.5
            (6, 0.9, None, 2.0, 3.0, 9.9, 22, 20)]    # home side has no spread; away product 0.99
    records = spark.createDataFrame([("lg", 2024, *r) for r in rows],
                                    "sport_key string, season int, week int, output double, spread double, odds double, opponent_spread double, "
                                    "opponent_spread_price double, team_score int, opponent_score int")
    found = [tuple(r)[2:] for r in bets.backtest(records).orderBy("week").collect()]
    assert found == [(1, 2, 2, 1, 0, 1, 1.0, 1.0, 0.0), (2, 2, 2, 0, 2, 0, -2.0, -1.0, 2.0), (3, 2, 0, 0, 0, 0, 0.0, -1.0, 2.0),
                     (5, 2, 1, 1, 0, 0, 1.5, 0.5, 0.5), (6, 1, 0, 0, 0, 0, 0.0, 0.5, 0.5)]
