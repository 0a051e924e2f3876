# Listings, events and odds snapshots below are made up for the tests.
import datetime as dt
import json

from pyspark.sql import functions as F

from spreadbook.sources import listings, odds
from spreadbook.sources.landed import LANDED_SCHEMAS

T = dt.datetime


def iso(t):
    return t.strftime("%Y-%m-%dT%H:%M:%SZ")


def listing(lid, captured, events, landed=None):
    body = json.dumps({"timestamp": iso(captured), "previous_timestamp": iso(captured),
                       "next_timestamp": iso(captured),
                       "data": [{"id": i, "commence_time": iso(c), "home_team": h,
                                 "away_team": a} for i, c, h, a in events]})
    return (lid, "lg", captured, landed or captured, body)


def starts(spark, *times):
    return spark.createDataFrame([("lg", t) for t in times],
                                 "sport_key string, kickoff_datetime timestamp")


def test_narrow_window_wins_and_wide_is_fallback(spark):
    probe = T(2021, 9, 12, 18, 0)
    lst = spark.createDataFrame([
        listing(1, T(2021, 9, 12, 12), [("a", T(2021, 9, 12, 18, 10), "H", "A"),
                                         ("b", T(2021, 9, 12, 19, 0), "H2", "A2")]),
        listing(2, T(2021, 9, 19, 12), [("c", T(2021, 9, 19, 19, 40), "H", "A"),
                                         ("d", T(2021, 9, 19, 19, 41), "H2", "A2")]),
        listing(2, T(2021, 9, 19, 12), [("c", T(2021, 9, 19, 19, 40), "H", "A"),
                                         ("d", T(2021, 9, 19, 19, 41), "H2", "A2")]),
    ], LANDED_SCHEMAS["event_listings"])
    m = listings.match_events_tolerant(starts(spark, probe, T(2021, 9, 19, 18)), lst).collect()
    got = sorted((r["id"], r["tier"]) for r in m)
    assert got == [("a", "narrow"), ("c", "wide")]


def test_listing_in_force_is_latest_at_or_before_probe(spark):
    probe = T(2021, 9, 12, 18, 0)
    lst = spark.createDataFrame([
        listing(1, T(2021, 9, 10, 12), [("old", probe, "H", "A")]),
        listing(2, T(2021, 9, 11, 12), [("mid", probe, "H", "A")]),
        listing(3, T(2021, 9, 12, 18, 1), [("late", probe, "H", "A")]),
    ], LANDED_SCHEMAS["event_listings"])
    m = listings.match_events_tolerant(starts(spark, probe), lst).collect()
    assert [(r["id"], r["listing_captured_at"]) for r in m] == [("mid", T(2021, 9, 11, 12))]


def test_latest_probe_per_event_keeps_ties(spark):
    lst = spark.createDataFrame([
        listing(1, T(2021, 9, 12, 17), [("e", T(2021, 9, 12, 18, 5), "H", "A")]),
        listing(2, T(2021, 9, 12, 17), [("e", T(2021, 9, 12, 18, 5), "H", "A")]),
    ], LANDED_SCHEMAS["event_listings"])
    ev = listings.ingest_event_listings(
        starts(spark, T(2021, 9, 12, 18, 0), T(2021, 9, 12, 18, 5)), lst).collect()
    assert [(r["id"], r["query_date"]) for r in ev] == [("e", T(2021, 9, 12, 18, 5))]


def test_unreadable_listing_is_quarantined(spark):
    lst = spark.createDataFrame([(9, "lg", T(2021, 1, 1), T(2021, 1, 1), "{broken")],
                                LANDED_SCHEMAS["event_listings"])
    assert listings.flatten_events(lst).count() == 0
    assert listings.listing_quarantine(lst).count() == 1


def snapshot(sid, captured, books=None, error=None, event="e"):
    if error:
        body = json.dumps({"message": "made up for the test", "error_code": error})
    else:
        body = json.dumps({"timestamp": iso(captured), "data": {
            "id": event.upper(), "sport_key": "lg", "commence_time": iso(T(2021, 9, 12, 18)),
            "home_team": "H", "away_team": "A", "bookmakers": books or []}})
    return (sid, "lg", event, captured, captured, body)


def book(key, point):
    return {"key": key, "title": key, "last_update": "2021-09-12T10:00:00Z", "markets": [
        {"key": "h2h", "outcomes": [{"name": "H", "price": 1.9}, {"name": "A", "price": 2.0}]},
        {"key": "spreads", "outcomes": [{"name": "H", "price": 1.9, "point": point},
                                        {"name": "A", "price": 1.9, "point": -point}]},
        {"key": "totals", "outcomes": [{"name": "Over", "price": 1.9, "point": 44.5},
                                       {"name": "Under", "price": 1.9, "point": 44.5}]}]}


def test_flatten_counts_and_positions(spark):
    snaps = spark.createDataFrame([
        snapshot(1, T(2021, 9, 12, 17), [book("kestrel", -3), book("fairway", -2)]),
        snapshot(2, T(2021, 9, 12, 17), []),
        snapshot(3, T(2021, 9, 12, 17), error="EVENT_NOT_FOUND"),
        snapshot(1, T(2021, 9, 12, 17), [book("kestrel", -3), book("fairway", -2)]),
    ], LANDED_SCHEMAS["odds_snapshots"])
    rows = odds.flatten_odds(snaps).collect()
    assert len(rows) == 12
    h2h = [r for r in rows if r["market_key"] == "h2h"]
    assert all(r["outcome_point"] is None for r in h2h)
    assert {r["payload_event_id"] for r in rows} == {"E"}
    assert max(r["bookmaker_pos"] for r in rows) == 1


def test_asof_snapshot_choice_and_error_rows(spark):
    events = spark.createDataFrame(
        [("lg", "e", T(2021, 9, 12, 18, 0)), ("lg", "x", T(2021, 9, 12, 18, 0))],
        "sport_key string, id string, commence_time timestamp")
    snaps = spark.createDataFrame([
        snapshot(1, T(2021, 9, 11, 17, 55), [book("kestrel", -3)]),
        snapshot(2, T(2021, 9, 12, 18, 5), [book("kestrel", -4)]),
        snapshot(3, T(2021, 9, 12, 17, 55), [book("kestrel", -3.5), book("other", 9)]),
        snapshot(4, T(2021, 9, 8, 18, 0), error="RATE_LIMITED"),
        snapshot(5, T(2021, 9, 12, 17, 0), error="RATE_LIMITED", event="x"),
    ], LANDED_SCHEMAS["odds_snapshots"])
    grid = odds.lookback_grid(events)
    got = {(r["event_id"], r["days_back"]): (r["status"], r["snapshot_id"], r["error_code"])
           for r in odds.odds_asof(grid, snaps).collect()}
    assert got[("e", 0)] == ("quotes", 3, None)
    assert got[("e", 1)] == ("quotes", 1, None)
    assert got[("e", 3)] == ("error", 4, "RATE_LIMITED")
    assert got[("e", 7)] == ("none", None, None)
    hist = odds.ingest_odds_history(events, snaps)
    errs = {(r["event_id"], r["days_back"]): r["error"]
            for r in hist.where(F.col("error").isNotNull()).collect()}
    assert errs == {("e", 3): "RATE_LIMITED", ("e", 7): "NO_SNAPSHOT",
                    ("x", 0): "RATE_LIMITED", ("x", 1): "NO_SNAPSHOT",
                    ("x", 3): "NO_SNAPSHOT", ("x", 7): "NO_SNAPSHOT"}
    day0 = hist.where((F.col("event_id") == "e") & (F.col("days_back") == 0)).collect()
    assert len(day0) == 6 and {r["bookmaker_key"] for r in day0} == {"kestrel"}
    assert all(r["event_id"] == "e" for r in day0)


def test_an_empty_latest_listing_is_the_one_in_force(spark):
    import datetime as dt

    from spreadbook.sources.landed import LANDED_SCHEMAS
    from spreadbook.sources.listings import match_events_tolerant

    kickoff = dt.datetime(2021, 9, 12, 17)
    event = ('{"id": "e", "sport_key": "lg", "sport_title": "", "commence_time": "2021-09-12T17:00:00Z", '
             '"home_team": "H", "away_team": "A"}')
    body = '{{"timestamp": "2021-09-12T12:00:00Z", "previous_timestamp": null, "next_timestamp": null, "data": [{}]}}'
    early, late = dt.datetime(2021, 9, 12, 12), dt.datetime(2021, 9, 12, 16)
    rows = [(1, "lg", early, early, body.format(event)), (2, "lg", late, late, body.format(""))]
    starts = spark.createDataFrame([("lg", kickoff)], "sport_key string, kickoff_datetime timestamp")
    listings = spark.createDataFrame(rows, LANDED_SCHEMAS["event_listings"])
    assert match_events_tolerant(starts, listings).count() == 0
    assert match_events_tolerant(starts, listings.where("listing_id = 1")).count() == 1
