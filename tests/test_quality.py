"""Audits on small hand-made tables."""

import datetime as dt

import pytest

from spreadbook.operators import evaluation, quality
from spreadbook.operators.games import form_columns
from spreadbook.sources import listings, pages

K = dt.datetime(2021, 9, 12, 17)
HOUR = dt.timedelta(hours=1)
LINKS = ("sport_key string, event_id string, team string, event_start timestamp, query_date string, "
         "team_name string, season int")


def values(df, *columns):
    return sorted(tuple(row[c] for c in columns) for row in df.collect())


def link(event, team, start=K, name="Name"):
    return "lg", event, team, start, "q", name, 2021


def test_unlinked_games_are_covered_played_and_without_a_link(spark):
    games = spark.createDataFrame(
        [("lg", t, 2021, "1", k, "X", s) for t, k, s in [
            ("aaa", K, "7"), ("bbb", K, "7"), ("ccc", K, None), ("bbb", K + HOUR, "Canceled"), ("bbb", dt.datetime(2019, 9, 1), "7")]],
        "sport_key string, team string, season int, week_no string, kickoff_datetime timestamp, opponent string, team_score string")
    teams = spark.createDataFrame([("lg", "bbb")], "sport_key string, team string")
    found = quality.unlinked_games(games, spark.createDataFrame([link("e", "aaa")], LINKS), teams)
    assert values(found, "team", "kickoff_datetime", "in_lookup") == [("bbb", K, True), ("ccc", K, False)]


def test_unmatched_events_tell_how_far_the_start_is_off(spark):
    events = spark.createDataFrame(
        [("lg", "e", K, "H", "A", K), ("lg", "f", K - dt.timedelta(seconds=90), "H", "A", K)],
        "sport_key string, id string, commence_time timestamp, home_team string, away_team string, query_date timestamp")
    found = quality.unmatched_events(events, spark.createDataFrame([link("e", "aaa")], LINKS))
    assert values(found, "id", "minutes_off") == [("f", -1)]


def test_names_outside_the_lookup_are_counted_by_event(spark):
    listed = spark.createDataFrame([("lg", "e", K, "Ants", "Wasps"), ("lg", "e", K, "Ants", "Wasps"), ("lg", "f", K + HOUR, "Wasps", None)],
                                   "sport_key string, id string, commence_time timestamp, home_team string, away_team string")
    teams = spark.createDataFrame([("lg", ["Ants", "Old Ants"]), ("other", ["Wasps"])], "sport_key string, aliases array<string>")
    assert values(quality.alias_conflicts(listed, teams), "name", "events", "first_seen", "last_seen") == [("Wasps", 2, K, K + HOUR)]


def test_corrections_conflict_with_links_before_each_other(spark):
    links = spark.createDataFrame([link("e", "aaa"), link("f", "aaa")], LINKS)
    fixes = spark.createDataFrame([link("e", "aaa"), link("e", "aaa"), link("f", "aaa", name="Other"),
                                   link("g", "bbb"), link("g", "bbb", K + HOUR)], LINKS)
    found = quality.correction_conflicts(links, fixes)
    assert values(found, "event_id", "event_start", "conflict") == [
        ("f", K, "linked"), ("g", K, "correction"), ("g", K + HOUR, "correction")]


def test_events_need_two_rows_of_two_teams(spark):
    rows = [link("ok", "aaa"), link("ok", "bbb"), link("one", "aaa"), link("same", "aaa"), link("same", "aaa", K + HOUR)]
    found = quality.games_missing_team_rows(spark.createDataFrame(rows, LINKS))
    assert values(found, "event_id", "team_rows", "distinct_teams", "distinct_starts") == [("one", 1, 1, 1), ("same", 2, 1, 2)]


def test_coverage_is_complete_with_quotes_at_every_look_back(spark):
    rows = [("lg", "e", "quotes")] * 4 + [("lg", "f", s) for s in ("quotes", "error", "none", "none")]
    found = quality.odds_coverage(spark.createDataFrame(rows, "sport_key string, event_id string, status string"))
    assert values(found, "event_id", "quoted", "errored", "missing", "complete") == [("e", 4, 0, 0, True), ("f", 1, 1, 2, False)]


def test_late_landings_count_whole_days_once_an_id(spark):
    day = dt.timedelta(days=1)
    rows = [(1, "lg", K, K + day), (1, "lg", K, K + day), (2, "lg", K, K + day - dt.timedelta(seconds=1)), (3, "lg", K + HOUR, K + HOUR + day * 1.5)]
    landed = "{} bigint, sport_key string, captured_at timestamp, landed_at timestamp"
    found = quality.late_landings(spark.createDataFrame(rows, landed.format("snapshot_id")),
                                  spark.createDataFrame(rows[2:3], landed.format("listing_id")))
    assert values(found, "source", "delay_days", "rows", "latest_capture") == [("odds_snapshots", 1, 2, K + HOUR)]


def test_failed_snapshots_are_counted_by_month_once_an_id(spark):
    failed, good = '{"message": "slow down", "error_code": "BUSY", "details_url": "x"}', '{"timestamp": "2021-09-12T17:00:00Z", "data": {"id": "e"}}'
    rows = [(1, "lg", "e", K, K, failed), (1, "lg", "e", K, K, failed), (2, "lg", "e", K + HOUR, K, failed), (3, "lg", "f", K, K, good)]
    found = quality.error_responses(spark.createDataFrame(
        rows, "snapshot_id bigint, sport_key string, event_id string, captured_at timestamp, landed_at timestamp, body string"))
    assert values(found, "error_code", "month", "failures", "events") == [("BUSY", dt.date(2021, 9, 1), 2, 1)]


def test_probe_windows_lie_around_the_kickoff(spark):
    found = listings.probe_windows(spark.createDataFrame([("lg", K)], "sport_key string, kickoff_datetime timestamp"))
    assert values(found, "query_date", "narrow_from", "narrow_to", "wide_from", "wide_to") == [(
        "2021-09-12T17:00:00Z", "2021-09-12T16:50:00Z", "2021-09-12T17:10:00Z", "2021-09-12T15:20:00Z", "2021-09-12T18:40:00Z")]


def test_season_records_leave_playoffs_and_unplayed_points_out(spark):
    rows = [("1", "W", "24", "20"), ("2", "L", "3", "7"), ("3", None, "Canceled", None), ("4", None, "9", "9"), ("Division", "W", "50", "0")]
    found = pages.team_season_records(spark.createDataFrame(
        [("lg", 2021, "aaa", *r) for r in rows],
        "sport_key string, season int, team string, week_no string, w_or_l string, team_score string, opponent_score string"))
    assert values(found, "wins", "losses", "ties", "canceled", "points_for", "points_against") == [(1, 1, 0, 1, 27, 27)]


@pytest.mark.parametrize("reports, expected", [
    ([("aaa", "24", "20"), ("bbb", "20.0", "24")], (2, 2, "agree")),
    ([("aaa", "24", "20"), ("bbb", "24", "20")], (2, 2, "conflict")),
    ([("aaa", "24", "20"), ("aaa", "24", "21"), ("bbb", "20", "24")], (2, 3, "conflict")),
    ([("aaa", "24", "20"), ("bbb", None, "24")], (2, 2, "one_sided")),
    ([("aaa", None, "20"), ("bbb", None, None)], (2, 2, "no_result")),
    ([("aaa", "24", "20"), ("aaa", "24.0", "20")], (1, 1, "unpaired")),
    ([("aaa", "Canceled", None)], (1, 1, "canceled")),
])
def test_results_on_both_pages_are_reconciled(spark, reports, expected):
    pages = spark.createDataFrame([("lg", t, 2021, K, own, other) for t, own, other in reports],
                                  "sport_key string, team string, season int, kickoff_datetime timestamp, team_score string, opponent_score string")
    links = spark.createDataFrame([link("e", "aaa"), link("e", "aaa", name="Again"), link("e", "bbb")], LINKS)
    assert values(quality.reconcile_scores(links, pages), "teams", "reports", "status") == [expected]


def test_features_are_screened_on_their_own_rows(spark):
    form = [c for c in form_columns()] + [f"opponent_{c}" for c in form_columns()]
    rows = [(2020, 1, 3.0, 1.0), (2020, 0, 1.0, 1.0), (2021, 0, 3.0, 1.0), (2021, 1, None, 1.0), (2021, None, 9.0, 1.0), (2024, 0, 9.0, 1.0)]
    matchups = spark.createDataFrame([("lg", season, label, spread, *[rest] * len(form)) for season, label, spread, rest in rows],
                                     "sport_key string, season int, team_win_ats int, team_spread_abs double, "
                                     + ", ".join(f"{c} double" for c in form))
    found = {r["feature"]: r for r in evaluation.screen_features(matchups).collect()}
    spread, constant = found["team_spread_abs"], found["opponent_over_win_window_5"]
    assert len(found) == 31 and (spread["rows"], spread["missing"], spread["auc"]) == (3, 1, 0.75)
    assert spread["correlation"] == pytest.approx(0.5)
    assert (constant["rows"], constant["missing"], constant["correlation"], constant["auc"]) == (4, 0, None, 0.5)
