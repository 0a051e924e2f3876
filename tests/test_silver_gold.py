import datetime as dt

import pytest
from pyspark.sql import functions as F

from spreadbook.operators import games, linking, markets, teams

T = dt.datetime
K = T(2021, 9, 12, 17, 0)


def test_alias_link_uses_former_name_and_corrections_only_add(spark):
    aliases = spark.createDataFrame(
        [("lg", "New Name", "aaa", "Old Name", "Older Name"), ("lg", "Bees", "bbb", None, None),
         ("lg", "Bees", "bbb", None, None)],
        "sport_key string, sports_odds_name string, sports_ref_name string, "
        "alt_name_1 string, alt_name_2 string")
    lookup = teams.team_lookup(aliases)
    assert {r["team"]: r["aliases"] for r in lookup.collect()} == {
        "aaa": ["New Name", "Old Name", "Older Name"], "bbb": ["Bees"]}
    scores = spark.createDataFrame([("lg", "aaa", 2021, K), ("lg", "bbb", 2021, K)],
                                   "sport_key string, team string, season int, "
                                   "kickoff_datetime timestamp")
    events = spark.createDataFrame([("lg", "e1", K, "Older Name", "Bees")],
                                   "sport_key string, id string, query_date timestamp, "
                                   "home_team string, away_team string")
    links = linking.link_events(scores, lookup, events).collect()
    got = sorted((r["team"], r["team_name"], r["matched_side"], r["query_date"]) for r in links)
    assert got == [("aaa", "Older Name", "home", "2021-09-12T17:00:00Z"),
                   ("bbb", "Bees", "away", "2021-09-12T17:00:00Z")]
    corr = spark.createDataFrame(
        [("e1", "lg", K, "2021-09-12T17:00:00Z", "bbb", "Bees", 2021),
         ("e1", "lg", K + dt.timedelta(hours=1), "2021-09-12T18:00:00Z", "bbb", "Bees", 2021)],
        "event_id string, sport_key string, event_start timestamp, query_date string, "
        "team string, team_name string, season int")
    et = linking.build_event_teams(linking.link_events(scores, lookup, events), corr)
    assert et.count() == 3


def test_neutral_site_takes_greater_code_and_other_neutral_games_drop(spark):
    scores = spark.createDataFrame([
        ("lg", K, 2021, "aaa", False, "Z Team", "20", "17", False, "SuperBowl"),
        ("lg", K, 2021, "zzz", False, "A Team", "17", "20", False, "SuperBowl"),
        ("lg", K, 2021, "ccc", False, "D Team", "3", "7", False, "5"),
        ("lg", K, 2021, "ddd", False, "C Team", "7", "3", False, "5"),
    ], "sport_key string, kickoff_datetime timestamp, season int, team string, "
       "is_home_team boolean, opponent string, team_score string, opponent_score string, "
       "overtime boolean, week_no string")
    et = spark.createDataFrame([
        ("lg", "sb", K, "x", "aaa", "A Team", 2021), ("lg", "sb", K, "x", "zzz", "Z Team", 2021),
        ("lg", "g5", K, "x", "ccc", "C Team", 2021), ("lg", "g5", K, "x", "ddd", "D Team", 2021),
    ], "sport_key string, event_id string, event_start timestamp, query_date string, "
       "team string, team_name string, season int")
    rows = linking.build_event_scores(scores, et).collect()
    assert [(r["event_id"], r["team"], r["home_team"], r["away_team"]) for r in rows] == [
        ("sb", "zzz", "Z Team", "A Team")]


def odds_rows(spark, rows):
    return spark.createDataFrame(rows, "sport_key string, event_id string, home_team string, "
                                       "away_team string, bookmaker_key string, market_key string, "
                                       "outcome_name string, outcome_price double, "
                                       "outcome_point double, days_back int, error string")


def test_pivot_means_and_error_only_event(spark):
    odds = odds_rows(spark, [
        ("lg", "e", "H", "A", "kestrel", "spreads", "H", 1.9, -3.0, 0, None),
        ("lg", "e", "H", "A", "kestrel", "spreads", "H", 1.8, -4.0, 0, None),
        ("lg", "e", "H", "A", "fairway", "spreads", "H", 1.8, -9.0, 0, None),
        ("lg", "e", "H", "A", "kestrel", "spreads", "h", 1.8, -9.0, 0, None),
        ("lg", "e", "H", "A", "kestrel", "totals", "Over", 1.9, 44.5, 1, None),
        ("lg", "bad", None, None, None, None, None, None, None, 0, "RATE_LIMITED"),
    ])
    out = {r["event_id"]: r for r in markets.build_event_odds(odds).collect()}
    assert out["e"]["home_spread_point_kestrel_db0"] == pytest.approx(-3.5)
    assert out["e"]["home_spread_price_kestrel_db0"] == pytest.approx(1.85)
    assert out["e"]["over_total_point_kestrel_db1"] == 44.5
    assert out["e"]["home_spread_point_kestrel_db1"] is None
    assert all(v is None for k, v in out["bad"].asDict().items()
               if k not in ("sport_key", "event_id"))
    assert len(out["e"]) == 42
    long_form = markets.event_odds_all_books(odds).where(F.col("bookmaker_key") == "fairway")
    assert long_form.first()["mean_point"] == -9.0


def wide(spark, **vals):
    odds_cols = [name for name, _, _ in markets.event_odds_measures()]
    row = {c: None for c in odds_cols}
    row.update(vals)
    return spark.createDataFrame([tuple(["lg", "e"] + [row[c] for c in odds_cols])],
                                 "sport_key string, event_id string, "
                                 + ", ".join(f"{c} double" for c in odds_cols))


def team_game(spark, home_score, away_score, spread, price, total):
    eo = wide(spark, home_spread_point_kestrel_db1=spread, home_spread_price_kestrel_db0=price,
              away_spread_point_kestrel_db0=-spread, away_spread_price_kestrel_db0=price,
              over_total_point_kestrel_db0=total)
    es = spark.createDataFrame([("lg", "e", "hhh", 2021, K, "Home", "Away", home_score,
                                 away_score, False, "3")],
                               "sport_key string, event_id string, team string, season int, "
                               "kickoff_datetime timestamp, home_team string, away_team string, "
                               "home_score string, away_score string, overtime boolean, "
                               "week_no string")
    et = spark.createDataFrame([("lg", "e", K, "x", "hhh", "Home", 2021),
                                ("lg", "e", K, "x", "aaa", "Away", 2021)],
                               "sport_key string, event_id string, event_start timestamp, "
                               "query_date string, team string, team_name string, season int")
    return {r["team"]: r for r in games.training_table(eo, es, et).collect()}


def test_team_game_metrics(spark):
    g = team_game(spark, "24.0", "20", -3.5, 2.0, 47.5)
    h, a = g["hhh"], g["aaa"]
    assert (h["team_win"], h["team_margin"], h["team_win_ats"], h["team_margin_ats"]) == (1, 4, 1, 0.5)
    assert (h["over_win"], h["over_margin"], h["team_spread_prob"]) == (0, 3.5, 0.5)
    assert h["is_home"] and not a["is_home"]
    assert a["team_spread"] == 3.5 and a["opponent"] == "Home" and a["team_margin"] == -4
    assert h["team_margin"] + a["team_margin"] == 0


def test_push_is_not_a_cover_and_zero_price_is_null(spark):
    g = team_game(spark, "23", "20", -3.0, 0.0, None)
    assert g["hhh"]["team_win_ats"] == 0 and g["aaa"]["team_win_ats"] == 0
    assert g["hhh"]["opponent_win_ats"] == 0
    assert g["hhh"]["team_spread_prob"] is None and g["hhh"]["over_win"] is None


def test_cancelled_game_is_dropped(spark):
    assert team_game(spark, "Canceled", "Canceled", -3.0, 1.9, 40.0) == {}


def test_rolling_form_uses_only_earlier_complete_windows(spark):
    vals = [1, 0, 1, 1, None, 0]
    rows = []
    for i, v in enumerate(vals):
        start = T(2021, 9, 1) + dt.timedelta(days=7 * i)
        rows.append(("lg", f"e{i}", "aaa", "A", start, v))
        rows.append(("lg", f"f{i}", "bbb", "B", start + dt.timedelta(hours=1), 1))
    df = spark.createDataFrame(rows, "sport_key string, event_id string, team string, "
                                     "team_name string, event_start timestamp, team_win_ats int")
    for m in ("team_win", "team_margin_ats_abs", "over_win", "over_margin_abs"):
        df = df.withColumn(m, F.lit(1))
    out = games.rolling_form(df).where(F.col("team") == "aaa").orderBy("event_start").collect()
    got = [r["team_win_ats_window_3"] for r in out]
    assert got[:3] == [None, None, None] and got[5] is None
    assert got[3] == pytest.approx(2 / 3) and got[4] == pytest.approx(2 / 3)
