"""Which games, prices and kickoffs count: small tables worked out by hand."""

import datetime as dt

from spreadbook.config import DEFAULT_CONFIG as CFG
from spreadbook.operators import games, linking, markets, teams
from spreadbook.sources import listings

COVERED = dt.datetime(2021, 9, 12, 17)
EARLY = dt.datetime(2020, 6, 5, 23, 59)
FIRST = dt.datetime(2020, 6, 6)
SCORES = ("sport_key string, kickoff_datetime timestamp, season int, team string, is_home_team boolean, opponent string, "
          "team_score string, opponent_score string, overtime boolean, week_no string")
LINKS = ("sport_key string, event_id string, event_start timestamp, query_date string, team string, team_name string, season int")


def form_rows(spark, rows):
    """Form rows as (event, team name, opponent, is home, season, label), every window equal to ``base``."""
    windows = games.form_columns(CFG)
    fields = [("sport_key", "string"), ("event_id", "string"), ("team_name", "string"), ("opponent", "string"), ("is_home", "boolean"),
              ("season", "int"), ("team_win_ats", "int"), *((w, "double") for w in windows)]
    return spark.createDataFrame([("lg", *r[:6], *([r[6]] * len(windows))) for r in rows], ", ".join(f"{n} {t}" for n, t in fields))


def test_home_page_gives_the_score_of_an_ordinary_game(spark):
    scores = spark.createDataFrame([("lg", COVERED, 2021, "aaa", True, "B Team", "24", "20", True, "3"),
                                    ("lg", COVERED, 2021, "bbb", False, "A Team", "20", "24", True, "3")], SCORES)
    links = spark.createDataFrame([("lg", "g", COVERED, "x", "aaa", "A Team", 2021), ("lg", "g", COVERED, "x", "bbb", "B Team", 2021)], LINKS)
    found = [(r["team"], r["home_team"], r["away_team"], r["home_score"], r["away_score"]) for r in linking.build_event_scores(scores, links).collect()]
    assert found == [("aaa", "A Team", "B Team", "24", "20")]


def test_only_covered_kickoffs_are_probed_and_linked(spark):
    scores = spark.createDataFrame([("lg", k, 2021, "aaa", True, "B", "1", "0", False, "3") for k in (EARLY, FIRST, COVERED, COVERED, None)], SCORES)
    manual = spark.createDataFrame([("lg", EARLY - dt.timedelta(1)), ("new", COVERED)], "sport_key string, kickoff_datetime timestamp")
    found = {tuple(r) for r in listings.event_starts(scores, manual).collect()}
    assert found == {("lg", FIRST), ("lg", COVERED), ("lg", EARLY - dt.timedelta(1)), ("new", COVERED)}
    lookup = spark.createDataFrame([("lg", "aaa", ["A"])], "sport_key string, team string, aliases array<string>")
    events = spark.createDataFrame([("lg", "old", EARLY, "A", "B"), ("lg", "now", FIRST, "A", "B")],
                                   "sport_key string, id string, query_date timestamp, home_team string, away_team string")
    assert [r["event_id"] for r in linking.link_events(scores, lookup, events).collect()] == ["now"]


def test_moneyline_prices_are_pivoted_by_side(spark):
    rows = [("lg", "e", "H", "A", "kestrel", "h2h", name, price, None, 0, None) for name, price in (("H", 1.5), ("A", 2.6), ("A", 2.8), ("Draw", 9.0))]
    odds = spark.createDataFrame(rows, "sport_key string, event_id string, home_team string, away_team string, bookmaker_key string, "
                                       "market_key string, outcome_name string, outcome_price double, outcome_point double, days_back int, error string")
    found = markets.build_event_odds(odds).first()
    assert (found["home_h2h_kestrel_db0"], round(found["away_h2h_kestrel_db0"], 9)) == (1.5, 2.7)
    assert found["home_spread_price_kestrel_db0"] is None and found["home_h2h_kestrel_db1"] is None


def test_playoff_games_are_no_team_games(spark):
    odds = spark.createDataFrame([("lg", e) for e in "abc"], "sport_key string, event_id string")
    for name, *_ in markets.event_odds_measures():
        odds = odds.selectExpr("*", f"1.0D as {name}")
    scores = spark.createDataFrame(
        [("lg", e, "hhh", 2021, COVERED, "Home", "Away", "7", "3", False, week) for e, week in (("a", "18"), ("b", "Wild Card"), ("c", None))],
        "sport_key string, event_id string, team string, season int, kickoff_datetime timestamp, home_team string, away_team string, "
        "home_score string, away_score string, overtime boolean, week_no string")
    links = spark.createDataFrame([("lg", e, COVERED, "x", "hhh", "Home", 2021) for e in "abc"], LINKS)
    assert [r["event_id"] for r in games.training_table(odds, scores, links).collect()] == ["a"]


def test_examples_join_both_sides_and_are_complete(spark):
    form = form_rows(spark, [("g1", "H", "A", True, 2023, 1, 0.25), ("g1", "A", "H", False, 2023, 0, 0.75),
                             ("g2", "H", "A", True, 2024, 0, 0.5), ("g2", "A", "H", False, 2024, 1, 0.5),
                             ("g3", "H", "A", True, 2024, 0, 0.5), ("g3", "A", "H", False, 2024, 1, None),
                             ("g4", "H", "A", True, 2024, 0, 0.5), ("g4", "Other", "H", False, 2024, 1, 0.5)])
    matchups = games.build_matchups(form)
    assert {r["event_id"] for r in matchups.collect()} == {"g1", "g2", "g3"}
    found = {r["event_id"]: r for r in games.model_examples(matchups).collect()}
    assert {e: (r["split"], r["team_win_ats"]) for e, r in found.items()} == {"g1": ("train", 1), "g2": ("test", 0)}
    assert (found["g1"]["team_win_ats_window_3"], found["g1"]["opponent_team_win_ats_window_3"]) == (0.25, 0.75)


def test_team_games_come_in_start_order_and_pages_for_every_season(spark):
    rows = [("b", COVERED, "Z"), ("b", COVERED, "A"), ("a", COVERED, "M"), ("z", FIRST, "M")]
    ordered = games.order_team_games(spark.createDataFrame(rows, "event_id string, event_start timestamp, team_name string"))
    assert [(r["event_id"], r["team_name"]) for r in ordered.collect()] == [("z", "M"), ("a", "M"), ("b", "A"), ("b", "Z")]
    grid = teams.page_grid(spark.createDataFrame([("lg", "aaa"), ("lg", "aaa")], "sport_key string, team string")).collect()
    assert sorted((r["season"], r["path"]) for r in grid) == [(y, f"/teams/aaa/{y}.htm") for y in range(2018, 2025)]
