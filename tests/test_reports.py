import datetime as dt

import pytest

from spreadbook.operators import markets, reports

GAMES = """sport_key string, season int, team string, is_home boolean, team_score int, opponent_score int, team_margin int,
 team_margin_ats double, team_win_ats int, team_spread double, total_score int, over_points double"""


@pytest.fixture(scope="module")
def team_games(spark):
    """Four home games and an away row: a cover, a push, a home underdog that loses but covers, and one without lines."""
    return spark.createDataFrame([
        ("lg", 2021, "aaa", True, 24, 20, 4, 1.0, 1, -3.0, 44, 40.5),
        ("lg", 2021, "aaa", True, 23, 20, 3, 0.0, 0, -3.0, 43, 43.0),
        ("lg", 2021, "aaa", True, 10, 13, -3, 4.0, 1, 7.0, 23, 40.0),
        ("lg", 2021, "aaa", True, 7, 7, 0, None, None, None, 14, None),
        ("lg", 2021, "aaa", False, 20, 24, -4, -1.0, 0, 3.0, 44, 40.5)], GAMES)


def values(df, *columns):
    return sorted(tuple(row[c] for c in columns) for row in df.collect())


def test_standings_count_pushes_apart_and_leave_games_without_a_spread_out(team_games):
    found = reports.ats_standings(team_games)
    assert values(found, "games", "wins", "losses", "ties") == [(5, 2, 2, 1)]
    assert values(found, "ats_games", "ats_wins", "ats_losses", "ats_pushes", "ats_win_rate") == [(4, 2, 1, 1, 0.5)]
    unlined = reports.ats_standings(team_games.where("team_spread is null"))
    assert values(unlined, "ats_games", "ats_win_rate") == [(0, None)]


def test_totals_and_spreads_are_counted_once_a_game(team_games):
    totals = reports.over_under_summary(team_games)
    assert values(totals, "games", "lined", "overs", "unders", "pushes", "mean_total") == [(4, 3, 1, 1, 1, 31.0)]
    covers = reports.home_cover_by_spread(team_games)
    assert values(covers, "home_spread", "games", "covers", "pushes", "cover_rate") == [(-3.0, 2, 1, 1, 0.5), (7.0, 1, 1, 0, 1.0)]
    favorites = reports.favorite_win_rate(team_games)
    assert values(favorites, "games", "favorite_wins", "underdog_wins", "ties", "home_favorites") == [(3, 3, 0, 0, 2)]


def test_quantiles_of_margins_and_closing_spreads(spark, team_games):
    deciles = values(reports.margin_quantiles(team_games), "p", "value", "rows")
    assert len(deciles) == 9 and deciles[0] == (0.1, 0.0, 3) and deciles[4] == (0.5, 1.0, 3) and deciles[8] == (0.9, 4.0, 3)
    odds = spark.createDataFrame([("lg", None, -7.0), ("lg", -3.0, 9.0), ("lg", 2.0, None), ("lg", None, None)],
                                 "sport_key string, home_spread_point_kestrel_db0 double, home_spread_point_kestrel_db1 double")
    assert values(reports.closing_spread_quantiles(odds), "p", "value", "rows") == [
        (0.0, -7.0, 3), (0.25, -7.0, 3), (0.5, -3.0, 3), (0.75, 2.0, 3), (1.0, 2.0, 3)]


def test_team_names_pair_each_team_with_its_opponents_page(spark):
    start = dt.datetime(2021, 9, 12, 17)
    linked = spark.createDataFrame([("lg", "e", 2021, start, "aaa", "Ants"), ("lg", "e", 2021, start, "bbb", "Bees")],
                                   "sport_key string, event_id string, season int, event_start timestamp, team string, team_name string")
    pages = spark.createDataFrame([("lg", 2021, start, "aaa", "The Bees"), ("lg", 2020, start, "bbb", "Old Ants")],
                                  "sport_key string, season int, kickoff_datetime timestamp, team string, opponent string")
    assert values(reports.team_name_history(linked, pages), "team", "odds_name", "score_name", "games") == [("bbb", "Bees", "The Bees", 1)]


def test_lines_close_on_the_day_and_open_a_week_before(spark):
    names = [name for name, _, _ in markets.event_odds_measures()]
    quoted = {"home_spread_point_kestrel_db0": -3.5, "home_spread_point_kestrel_db1": -9.0, "home_spread_point_kestrel_db7": -2.0,
              "over_total_point_kestrel_db1": 44.0, "over_total_point_kestrel_db7": 45.5}
    odds = spark.createDataFrame([("lg", "e", *map(quoted.get, names))],
                                 "sport_key string, event_id string, " + ", ".join(f"{n} double" for n in names))
    assert values(markets.closing_lines(odds), "home_spread", "over_points", "under_points") == [(-3.5, 44.0, None)]
    assert values(markets.line_movement(odds), "open_spread", "close_spread", "spread_move", "total_move") == [(-2.0, -3.5, -1.5, -1.5)]


def test_bookmakers_are_compared_on_home_spreads_and_margins_need_both_sides(spark):
    books = spark.createDataFrame([
        ("lg", "e", "kestrel", "spreads", "home", 0, 1.6, -3.0), ("lg", "e", "fairway", "spreads", "home", 0, 2.0, -4.5),
        ("lg", "e", "kestrel", "spreads", "away", 0, 2.5, 3.0), ("lg", "e", "kestrel", "totals", "over", 0, 2.0, 40.0),
        ("lg", "e", "kestrel", "totals", "under", 1, 2.0, 40.0), ("lg", "f", "kestrel", "h2h", "home", 0, 0.0, None),
        ("lg", "f", "kestrel", "h2h", "away", 0, 2.0, None)],
        "sport_key string, event_id string, bookmaker_key string, market_key string, side string, days_back int, "
        "mean_price double, mean_point double")
    assert values(markets.bookmaker_disagreement(books), "event_id", "days_back", "gap") == [("e", 0, 1.5)]
    (event, market, overround), = values(markets.closing_overround(books), "event_id", "market_key", "overround")
    assert (event, market) == ("e", "spreads") and overround == pytest.approx(0.025)


def test_moneyline_calibration_takes_each_closing_price_and_drops_unpriced_games(spark):
    played = spark.createDataFrame(
        [("lg", "a", True, 1), ("lg", "a", False, 0), ("lg", "b", True, 0), ("lg", "c", True, 1), ("lg", "d", True, None)],
        "sport_key string, event_id string, is_home boolean, team_win int")
    prices = spark.createDataFrame(
        [("lg", "a", None, 2.0, 2.0, 3.0), ("lg", "b", 2.0, None, 2.0, None), ("lg", "c", 0.0, 2.0, 2.0, 2.0),
         ("lg", "d", 2.0, 2.0, 2.0, 2.0)],
        "sport_key string, event_id string, home_h2h_kestrel_db0 double, home_h2h_kestrel_db1 double, "
        "away_h2h_kestrel_db0 double, away_h2h_kestrel_db1 double")
    row, = reports.moneyline_calibration(played, prices).collect()
    assert (row["bin"], row["games"], row["home_wins"], row["home_win_rate"]) == (6, 2, 1, 0.5)
    assert row["mean_implied"] == pytest.approx(0.5) and row["brier"] == pytest.approx(0.25)
