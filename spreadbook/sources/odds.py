"""Odds snapshots: flattening, the look-back grid and the as-of snapshot pick.

For each event and look-back the snapshot in force is the latest captured at or
before the target time (ties: greatest snapshot id).  The choice is made on ids and
times alone; only the bodies of chosen snapshots are parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadbook.config import DEFAULT_CONFIG, LakeConfig
from spreadbook.functions.text import is_json_object, iso_utc, parse_utc
from spreadbook.sources.landed import ODDS_BODY

QUOTE_COLUMNS = (
    "snapshot_id", "sport_key", "event_id", "payload_event_id", "captured_at",
    "commence_time", "home_team", "away_team", "bookmaker_pos", "market_pos", "outcome_pos",
    "bookmaker_key", "bookmaker_title", "bookmaker_last_update", "market_key",
    "market_last_update", "outcome_name", "outcome_price", "outcome_point")

BRONZE_ODDS_COLUMNS = (
    "sport_key", "timestamp", "previous_timestamp", "next_timestamp", "event_id",
    "payload_sport_key", "commence_time", "home_team", "away_team", "bookmaker_key",
    "bookmaker_title", "bookmaker_last_update", "market_key", "market_last_update",
    "outcome_name", "outcome_price", "outcome_point", "days_back", "commence_time_0", "error")

NO_SNAPSHOT = "NO_SNAPSHOT"


def unique_snapshots(snapshots: DataFrame) -> DataFrame:
    """Landed snapshots with repeated deliveries dropped (rows equal in snapshot_id are copies)."""
    return snapshots.dropDuplicates(["snapshot_id"])


def parse_snapshot(snapshots: DataFrame) -> DataFrame:
    """Adds the parsed body ``j``; unreadable bodies parse to null."""
    return snapshots.withColumn(
        "j", F.when(is_json_object(F.col("body")), F.from_json("body", ODDS_BODY)))


def snapshot_status(snapshots: DataFrame) -> DataFrame:
    """Light columns of each snapshot: whether it holds quotes or an error code."""
    j = F.col("j")
    return parse_snapshot(snapshots).select(
        "snapshot_id", "sport_key", "event_id", "captured_at", "landed_at",
        F.when(j["data"].isNotNull(), "quotes")
         .when(j["error_code"].isNotNull(), "error").otherwise("unreadable").alias("status"),
        j["error_code"].alias("error_code"))


def flatten_odds(snapshots: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every good snapshot once, one row per bookmaker, market and outcome.

    Works on a batch or a stream; on a stream the de-duplication by snapshot id is
    stateful, so a snapshot delivered again in a later micro-batch adds nothing.
    """
    source = unique_snapshots(snapshots) if dedupe else snapshots
    q = (parse_snapshot(source).where(F.col("j.data").isNotNull())
         .select("*", F.posexplode("j.data.bookmakers").alias("bookmaker_pos", "b"))
         .select("*", F.posexplode("b.markets").alias("market_pos", "m"))
         .select("*", F.posexplode("m.outcomes").alias("outcome_pos", "o")))
    return q.select(
        "snapshot_id", "sport_key", "event_id",
        F.col("j.data.id").alias("payload_event_id"), "captured_at",
        parse_utc(F.col("j.data.commence_time")).alias("commence_time"),
        F.col("j.data.home_team").alias("home_team"),
        F.col("j.data.away_team").alias("away_team"),
        F.col("bookmaker_pos").cast("int"), F.col("market_pos").cast("int"),
        F.col("outcome_pos").cast("int"),
        F.col("b.key").alias("bookmaker_key"), F.col("b.title").alias("bookmaker_title"),
        parse_utc(F.col("b.last_update")).alias("bookmaker_last_update"),
        F.col("m.key").alias("market_key"),
        parse_utc(F.col("m.last_update")).alias("market_last_update"),
        F.col("o.name").alias("outcome_name"), F.col("o.price").alias("outcome_price"),
        F.col("o.point").alias("outcome_point"))


def lookback_grid(events: DataFrame, cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each bronze event at every look-back: the as-of target time."""
    days = F.explode(F.array(*[F.lit(d) for d in cfg.lookbacks]))
    grid = events.select(
        "sport_key", F.col("id").alias("event_id"),
        F.col("commence_time").alias("commence_time_0"), days.alias("days_back"))
    target = F.col("commence_time_0") - F.make_dt_interval(F.col("days_back"))
    return grid.select(
        "sport_key", "event_id", F.col("days_back").cast("int"), "commence_time_0",
        target.alias("target"), iso_utc(target).alias("target_text"))


def snapshots_in_force(grid: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``grid`` plus ``snapshot_id`` and ``captured_at`` of the snapshot in force, null if there is none.

    An equi-join on the event with a range residual; an event fans out to its own
    snapshots only.
    """
    key = ["sport_key", "event_id"]
    taken = snapshots.select(*key, F.struct("captured_at", "snapshot_id").alias("taken"))
    best = (
        grid.select(*key, "days_back", "target").join(taken, key)
        .where(F.col("taken.captured_at") <= F.col("target"))
        .groupBy(*key, "days_back").agg(F.max("taken").alias("taken")))
    return grid.join(best, [*key, "days_back"], "left").select(*grid.columns, "taken.snapshot_id", "taken.captured_at")


def chosen_bodies(snapshots: DataFrame, chosen: DataFrame) -> DataFrame:
    """Snapshots that ``chosen`` names, each once, with the parsed body ``j``."""
    ids = chosen.select("snapshot_id").where(F.col("snapshot_id").isNotNull()).distinct()
    return parse_snapshot(unique_snapshots(
        snapshots.select("snapshot_id", "body").join(ids, "snapshot_id", "left_semi")))


def odds_asof(grid: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The snapshot in force at each grid target: its id, time, status and error code.

    A body with neither quotes nor an error code counts as no snapshot.
    """
    chosen = snapshots_in_force(grid.select("sport_key", "event_id", "days_back", "target"), snapshots)
    status = chosen_bodies(snapshots, chosen).select(
        "snapshot_id", F.when(F.col("j.data").isNotNull(), "quotes")
        .when(F.col("j.error_code").isNotNull(), "error").alias("status"),
        F.when(F.col("j.data").isNull(), F.col("j.error_code")).alias("error_code"))
    known = F.col("status").isNotNull()
    return chosen.join(status, "snapshot_id", "left").select(
        "sport_key", "event_id", "days_back", "target",
        F.when(known, F.col("snapshot_id")).alias("snapshot_id"),
        F.when(known, F.col("captured_at")).alias("captured_at"),
        F.coalesce("status", F.lit("none")).alias("status"), "error_code")


def ingest_odds_history(events: DataFrame, snapshots: DataFrame,
                        cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bronze odds: for each event and look-back, the quotes of the snapshot then in force.

    A failed snapshot gives one row carrying its error code; no snapshot gives one
    row with error ``NO_SNAPSHOT``.  Every row carries the requested event id.
    """
    chosen = snapshots_in_force(lookback_grid(events, cfg), snapshots)
    failed = F.col("j.data").isNull()

    def parts(items: str, wanted: tuple[str, ...] | None = None) -> Column:
        """The wanted elements of an array; of a failed snapshot, one null that carries its error on."""
        found = F.col(items) if wanted is None else F.filter(items, lambda x: x["key"].isin(*wanted))
        return F.explode(F.when(failed, F.array(F.lit(None))).otherwise(found))

    quotes = (
        chosen_bodies(snapshots, chosen)
        .select("snapshot_id", "j", parts("j.data.bookmakers", cfg.bookmakers).alias("b"))
        .select("*", parts("b.markets", cfg.markets).alias("m"))
        .select("*", parts("m.outcomes").alias("o"))
        .select(
            "snapshot_id", F.lit(True).alias("parsed"),
            parse_utc(F.col("j.timestamp")).alias("timestamp"),
            parse_utc(F.col("j.previous_timestamp")).alias("previous_timestamp"),
            parse_utc(F.col("j.next_timestamp")).alias("next_timestamp"),
            F.col("j.data.sport_key").alias("payload_sport_key"),
            parse_utc(F.col("j.data.commence_time")).alias("commence_time"),
            F.col("j.data.home_team").alias("home_team"),
            F.col("j.data.away_team").alias("away_team"),
            F.col("b.key").alias("bookmaker_key"), F.col("b.title").alias("bookmaker_title"),
            parse_utc(F.col("b.last_update")).alias("bookmaker_last_update"),
            F.col("m.key").alias("market_key"),
            parse_utc(F.col("m.last_update")).alias("market_last_update"),
            F.col("o.name").alias("outcome_name"), F.col("o.price").alias("outcome_price"),
            F.col("o.point").alias("outcome_point"),
            F.when(failed, F.coalesce("j.error_code", F.lit(NO_SNAPSHOT))).alias("error")))
    # A snapshot that was found but holds no wanted quote gives no row.
    rows = chosen.join(quotes, "snapshot_id", "left").where("parsed or snapshot_id is null")
    rows = rows.withColumn("error", F.when(F.col("snapshot_id").isNull(), NO_SNAPSHOT).otherwise(F.col("error")))
    return rows.select(*BRONZE_ODDS_COLUMNS)
