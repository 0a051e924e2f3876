"""Event listings: flattening, probe kickoffs and the tolerant interval match.

For each probe kickoff the listing in force is the league's latest snapshot
captured at or before the probe (an as-of lookup).  Its events are matched by
start time within a narrow window, falling back to a wide one only when the
narrow window is empty.  Both lookups are written as equi-joins on coarse time
keys with a range residual, so Spark never plans a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadbook.config import DEFAULT_CONFIG, LakeConfig
from spreadbook.functions.text import is_json_object, iso_utc, parse_utc
from spreadbook.sources.landed import LISTING_BODY

LISTED_EVENT_COLUMNS = (
    "listing_id", "sport_key", "captured_at", "landed_at", "input_date",
    "previous_timestamp", "next_timestamp", "id", "commence_time", "home_team", "away_team")


def unique_listings(listings: DataFrame) -> DataFrame:
    """Landed listings with repeated deliveries dropped (rows equal in listing_id are copies)."""
    return listings.dropDuplicates(["listing_id"])


def flatten_listing_rows(listings: DataFrame) -> DataFrame:
    """One row per listed event of each listing, with the envelope times (no de-duplication)."""
    parsed = listings.where(is_json_object(F.col("body"))).select(
        "listing_id", "sport_key", "captured_at", "landed_at",
        F.from_json("body", LISTING_BODY).alias("j"))
    return parsed.select(
        "listing_id", "sport_key", "captured_at", "landed_at",
        parse_utc(F.col("j.timestamp")).alias("input_date"),
        parse_utc(F.col("j.previous_timestamp")).alias("previous_timestamp"),
        parse_utc(F.col("j.next_timestamp")).alias("next_timestamp"),
        F.explode("j.data").alias("e"),
    ).select(
        *LISTED_EVENT_COLUMNS[:7],
        F.col("e.id").alias("id"),
        parse_utc(F.col("e.commence_time")).alias("commence_time"),
        F.col("e.home_team").alias("home_team"),
        F.col("e.away_team").alias("away_team"))


def flatten_events(listings: DataFrame) -> DataFrame:
    """Every listing once, flattened to one row per listed event."""
    return flatten_listing_rows(unique_listings(listings))


def listing_quarantine(listings: DataFrame) -> DataFrame:
    """Listings whose body is not a readable JSON object."""
    return unique_listings(listings).where(~is_json_object(F.col("body"))).select(
        "listing_id", "sport_key", "captured_at", "landed_at",
        F.lit("unreadable_body").alias("reason"))


def event_starts(scores: DataFrame, manual_kickoffs: DataFrame,
                 cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct probe kickoffs per league: covered score kickoffs plus manual ones."""
    from_scores = scores.where(
        F.col("kickoff_datetime") >= F.lit(cfg.odds_coverage_start)
    ).select("sport_key", "kickoff_datetime")
    manual = manual_kickoffs.select("sport_key", "kickoff_datetime")
    return from_scores.unionByName(manual).where(
        F.col("kickoff_datetime").isNotNull()).distinct()


def _minutes(n: int):
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(n))


def probe_windows(starts: DataFrame, cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """The listing request grid: ISO query time and narrow and wide bounds per probe."""
    k = F.col("kickoff_datetime")
    return starts.select(
        "sport_key", "kickoff_datetime",
        iso_utc(k).alias("query_date"),
        iso_utc(k - _minutes(cfg.narrow_minutes)).alias("narrow_from"),
        iso_utc(k + _minutes(cfg.narrow_minutes)).alias("narrow_to"),
        iso_utc(k - _minutes(cfg.wide_minutes)).alias("wide_from"),
        iso_utc(k + _minutes(cfg.wide_minutes)).alias("wide_to"))


def asof_capture(probes: DataFrame, captures: DataFrame) -> DataFrame:
    """For each (sport_key, probe), the greatest captured_at at or before the probe.

    Same-day captures are found by an equi-join on (sport_key, day); earlier days
    come from a running maximum over the small (sport_key, day) table, so the
    lookup needs no unbounded range join and no per-league single task.
    """
    def day(c):
        return F.date_trunc("day", c)

    caps = captures.select("sport_key", "captured_at").distinct().withColumn(
        "day", day(F.col("captured_at")))
    pr = probes.select("sport_key", "probe").distinct().withColumn("day", day(F.col("probe")))
    same_day = (
        pr.join(caps, ["sport_key", "day"])
        .where(F.col("captured_at") <= F.col("probe"))
        .groupBy("sport_key", "probe").agg(F.max("captured_at").alias("same_day")))
    day_max = caps.groupBy("sport_key", "day").agg(F.max("captured_at").alias("day_max"))
    days = (
        pr.select("sport_key", "day").unionByName(caps.select("sport_key", "day")).distinct()
        .join(day_max, ["sport_key", "day"], "left"))
    before = Window.partitionBy("sport_key").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = days.select("sport_key", "day", F.max("day_max").over(before).alias("prior_max"))
    return (
        pr.join(prior, ["sport_key", "day"])
        .join(same_day, ["sport_key", "probe"], "left")
        .select("sport_key", "probe",
                F.coalesce("same_day", "prior_max").alias("listing_captured_at"))
        .where(F.col("listing_captured_at").isNotNull()))


def listings_in_force(starts: DataFrame, listings: DataFrame) -> DataFrame:
    """Each probe kickoff's latest listing time, even if that listing names no event."""
    probes = starts.select("sport_key", F.col("kickoff_datetime").alias("probe"))
    return asof_capture(probes, listings.select("sport_key", "captured_at"))


def _tiered_matches(chosen: DataFrame, listings: DataFrame, cfg: LakeConfig) -> DataFrame:
    """Listed events of each probe's listing within the narrow window, else the wide one.

    Only listings that some probe in ``chosen`` needs are parsed.
    """
    needed = chosen.select("sport_key", F.col("listing_captured_at").alias("captured_at")).distinct()
    listed = flatten_events(listings.join(needed, ["sport_key", "captured_at"], "left_semi"))
    width = cfg.wide_minutes * 60
    probe_side = chosen.withColumn(
        "bucket", F.explode(F.sequence(
            F.floor(F.unix_seconds("probe") / width) - 1,
            F.floor(F.unix_seconds("probe") / width) + 1)))
    event_side = listed.withColumn(
        "bucket", F.floor(F.unix_seconds("commence_time") / width)
    ).withColumnRenamed("captured_at", "listing_captured_at")
    gap = F.abs(F.unix_seconds("commence_time") - F.unix_seconds("probe"))
    joined = (
        probe_side.join(event_side, ["sport_key", "listing_captured_at", "bucket"])
        .where(gap <= width)
        .withColumn("narrow", gap <= cfg.narrow_minutes * 60))
    per_probe = Window.partitionBy("sport_key", "probe")
    has_narrow = F.max("narrow").over(per_probe)
    return (
        joined.withColumn("has_narrow", has_narrow)
        .where(F.col("narrow") | ~F.col("has_narrow"))
        .withColumn("tier", F.when(F.col("has_narrow"), "narrow").otherwise("wide"))
        .drop("bucket", "narrow", "has_narrow"))


def match_events_tolerant(starts: DataFrame, listings: DataFrame,
                          cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per (sport_key, probe, event id) found by the narrow-then-wide match."""
    m = _tiered_matches(listings_in_force(starts, listings), listings, cfg)
    first = F.min(F.struct("commence_time", "home_team", "away_team", "tier"))
    return (
        m.groupBy("sport_key", "probe", "id")
        .agg(first.alias("m"), F.max("listing_captured_at").alias("listing_captured_at"))
        .select("sport_key", "probe", "id", "m.commence_time", "m.home_team", "m.away_team",
                "m.tier", "listing_captured_at"))


BRONZE_EVENT_COLUMNS = (
    "sport_key", "id", "commence_time", "home_team", "away_team", "input_date",
    "previous_timestamp", "next_timestamp", "event_start", "query_date",
    "query_commencetimefrom", "query_commencetimeto")


def probe_matches(chosen: DataFrame, listings: DataFrame,
                  cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Events matched to each probe of ``chosen`` (from :func:`listings_in_force`), with the query's bounds."""
    m = _tiered_matches(chosen, listings, cfg)
    half = F.when(F.col("tier") == "narrow", _minutes(cfg.narrow_minutes)).otherwise(
        _minutes(cfg.wide_minutes))
    return m.select(
        "sport_key", "id", "commence_time", "home_team", "away_team", "input_date",
        "previous_timestamp", "next_timestamp", "probe",
        (F.col("probe") - half).alias("query_commencetimefrom"),
        (F.col("probe") + half).alias("query_commencetimeto")).distinct()


def latest_matches(matches: DataFrame) -> DataFrame:
    """Bronze events: each event's rows from its latest probe only."""
    latest = Window.partitionBy("sport_key", "id").orderBy(F.col("probe").desc())
    return (
        matches.withColumn("r", F.rank().over(latest)).where(F.col("r") == 1)
        .withColumns({"event_start": F.col("probe"), "query_date": F.col("probe")})
        .select(*BRONZE_EVENT_COLUMNS))


def ingest_event_listings(starts: DataFrame, listings: DataFrame,
                          cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bronze events: tolerant matches, keeping each event's latest probe only."""
    return latest_matches(probe_matches(listings_in_force(starts, listings), listings, cfg))
