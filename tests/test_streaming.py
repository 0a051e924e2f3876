import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from spreadbook.sources import odds
from spreadbook.sources.landed import LANDED_SCHEMAS
from spreadbook.streaming import streams

T = dt.datetime


def body(point, when):
    # Made-up odds snapshot for the test.
    return json.dumps({"timestamp": when.strftime("%Y-%m-%dT%H:%M:%SZ"), "data": {
        "id": "e", "sport_key": "lg", "commence_time": "2021-09-12T18:00:00Z",
        "home_team": "H", "away_team": "A", "bookmakers": [{"key": "kestrel", "title": "K",
            "markets": [{"key": "spreads", "outcomes": [
                {"name": "H", "price": 1.9, "point": point},
                {"name": "A", "price": 1.9, "point": -point}]}]}]}})


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, LANDED_SCHEMAS["odds_snapshots"]).coalesce(1).write.parquet(
        f"{folder}/tmp_{name}")
    part = [f for f in os.listdir(f"{folder}/tmp_{name}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/tmp_{name}/{part}", f"{folder}/odds_snapshots_{name}.parquet")


def test_streamed_quotes_equal_batch_flatten_across_redeliveries_and_restart(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="sink-")
    first = [(1, "lg", "e", T(2021, 9, 10), T(2021, 9, 10), body(-3.0, T(2021, 9, 10))),
             (2, "lg", "e", T(2021, 9, 11), T(2021, 9, 11), body(-4.5, T(2021, 9, 11)))]
    # The second file redelivers snapshot 1 and brings a late, older snapshot 3.
    second = [first[0], (3, "lg", "e", T(2021, 9, 9), T(2021, 9, 20), body(-5.0, T(2021, 9, 9)))]
    land(spark, landing, "a", first)
    stream = streams.read_landed_stream(spark, landing, "odds_snapshots")
    streams.append_flattened(stream, f"{out}/q", f"{out}/ck", odds.flatten_odds)
    land(spark, landing, "b", second)
    stream = streams.read_landed_stream(spark, landing, "odds_snapshots")
    streams.append_flattened(stream, f"{out}/q", f"{out}/ck", odds.flatten_odds)
    got = spark.read.parquet(f"{out}/q")
    batch = odds.flatten_odds(spark.createDataFrame(first + second,
                                                    LANDED_SCHEMAS["odds_snapshots"]))
    assert got.count() == 6
    assert got.exceptAll(batch.select(*got.columns)).count() == 0
    latest = streams.latest_quotes(batch).where(F.col("outcome_name") == "H").first()
    assert latest["snapshot_id"] == 2 and latest["outcome_point"] == -4.5
    alerts = streams.line_alerts(streams.home_spread_points(batch)).orderBy("to_snapshot").collect()
    assert [(r["from_snapshot"], r["to_snapshot"]) for r in alerts] == [(3, 1), (1, 2)]


def test_merging_streams_go_on_from_their_folder(spark):
    landing, base = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="base-")
    failed = (4, "lg", "e", T(2021, 9, 9), T(2021, 9, 20), '{"error_code": "RATE_LIMITED"}')
    first = [(1, "lg", "e", T(2021, 9, 10), T(2021, 9, 10), body(-3.0, T(2021, 9, 10))),
             (2, "lg", "e", T(2021, 9, 11), T(2021, 9, 11), body(-4.5, T(2021, 9, 11)))]
    # The second file repeats snapshot 1 and brings two late ones.
    second = [first[0], (3, "lg", "e", T(2021, 9, 9), T(2021, 9, 20), body(-5.0, T(2021, 9, 9))), failed]
    for name, rows, pairs in (("a", first, [(1, 2)]), ("b", second, [(1, 2), (3, 1)])):
        land(spark, landing, name, rows)
        quotes = streams.upsert_latest_quotes(spark, landing, f"{base}/quotes").collect()
        assert sorted((r["outcome_name"], r["snapshot_id"]) for r in quotes) == [("A", 2), ("H", 2)]
        alerts = streams.stream_line_alerts(spark, landing, f"{base}/alerts").collect()
        assert sorted((r["from_snapshot"], r["to_snapshot"]) for r in alerts) == pairs
        errors = streams.stream_error_counts(spark, landing, f"{base}/errors").collect()
    assert [(r["hour"], r["failures"], r["snapshots"]) for r in errors] == [(T(2021, 9, 9), 1, 2)]


def test_a_table_stored_as_a_folder_streams_the_same(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="sink-")
    rows = [(i, "lg", "e", T(2021, 9, i), T(2021, 9, i), body(-3.0, T(2021, 9, i))) for i in range(1, 5)]
    frame = spark.createDataFrame(rows, LANDED_SCHEMAS["odds_snapshots"])
    frame.repartition(3).write.parquet(f"{landing}/odds_snapshots.parquet")
    stream = streams.read_landed_stream(spark, landing, "odds_snapshots")
    streams.append_flattened(stream, f"{out}/q", f"{out}/ck", odds.flatten_odds)
    assert spark.read.parquet(f"{out}/q").select("snapshot_id").distinct().count() == 4
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
