"""Audits of the landed data and the links: worklists for loaders and hand corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadbook.config import DEFAULT_CONFIG, LakeConfig
from spreadbook.sources.odds import snapshot_status, unique_snapshots


def unlinked_games(scores: DataFrame, event_teams: DataFrame, teams: DataFrame,
                   cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Covered, non-cancelled score games that no event link reaches."""
    games = scores.where((F.col("kickoff_datetime") >= F.lit(cfg.odds_coverage_start))
                         & ~F.col("team_score").eqNullSafe("Canceled"))
    linked = event_teams.select("sport_key", "team",
                                F.col("event_start").alias("kickoff_datetime"))
    missing = games.join(linked, ["sport_key", "team", "kickoff_datetime"], "left_anti")
    lookup = teams.select("sport_key", "team").distinct().withColumn("in_lookup", F.lit(True))
    return (
        missing.select("sport_key", "team", "season", "week_no", "kickoff_datetime", "opponent")
        .join(lookup, ["sport_key", "team"], "left")
        .withColumn("in_lookup", F.coalesce("in_lookup", F.lit(False))))


def unmatched_events(events: DataFrame, event_teams: DataFrame) -> DataFrame:
    """Bronze events that linked to no score-page team row."""
    linked = event_teams.select("sport_key", F.col("event_id").alias("id"))
    rest = events.join(linked, ["sport_key", "id"], "left_anti")
    off = (F.unix_micros("commence_time") - F.unix_micros("query_date")) / F.lit(60_000_000)
    return rest.select("sport_key", "id", "commence_time", "home_team", "away_team",
                       "query_date", F.when(off >= 0, F.floor(off)).otherwise(F.ceil(off))
                       .cast("bigint").alias("minutes_off"))


def alias_conflicts(listed: DataFrame, teams: DataFrame) -> DataFrame:
    """Odds-source team names that match no alias of the league's lookup."""
    names = listed.select("sport_key", "id", "commence_time", F.explode(
        F.array("home_team", "away_team")).alias("name")).where(F.col("name").isNotNull())
    known = teams.select("sport_key", F.explode("aliases").alias("name")).distinct()
    return (
        names.join(known, ["sport_key", "name"], "left_anti")
        .groupBy("sport_key", "name")
        .agg(F.count_distinct("id").alias("events"), F.min("commence_time").alias("first_seen"),
             F.max("commence_time").alias("last_seen")))


def correction_conflicts(links: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections that disagree with the automatic link or another correction."""
    cols = ["sport_key", "event_id", "team", "event_start", "query_date", "team_name", "season"]
    key = ["sport_key", "event_id", "team"]
    fix = corrections.select(*cols).distinct()
    auto = links.select(*cols).distinct()
    vals = ["event_start", "query_date", "team_name", "season"]

    def differs(a: str, b: str):
        out = F.lit(False)
        for v in vals:
            out = out | ~F.col(f"{a}.{v}").eqNullSafe(F.col(f"{b}.{v}"))
        return out

    f, g = fix.alias("f"), auto.alias("g")
    cond = [F.col(f"f.{k}").eqNullSafe(F.col(f"g.{k}")) for k in key]
    vs_link = (f.join(g, cond).where(differs("f", "g"))
               .select(*[F.col(f"f.{c}").alias(c) for c in cols]).distinct()
               .withColumn("conflict", F.lit("linked")))
    f2 = fix.alias("f2")
    cond2 = [F.col(f"f.{k}").eqNullSafe(F.col(f"f2.{k}")) for k in key]
    vs_fix = (f.join(f2, cond2).where(differs("f", "f2"))
              .select(*[F.col(f"f.{c}").alias(c) for c in cols]).distinct()
              .withColumn("conflict", F.lit("correction")))
    only_fix = vs_fix.alias("x").join(
        vs_link.alias("y"), [F.col(f"x.{c}").eqNullSafe(F.col(f"y.{c}")) for c in cols],
        "left_anti")
    return vs_link.unionByName(only_fix.select(*cols, "conflict"))


def games_missing_team_rows(event_teams: DataFrame) -> DataFrame:
    """Linked events without exactly two team rows for two different teams."""
    return (
        event_teams.groupBy("sport_key", "event_id")
        .agg(F.count(F.lit(1)).alias("team_rows"), F.count_distinct("team").alias("distinct_teams"),
             F.count_distinct("event_start").alias("distinct_starts"))
        .where((F.col("team_rows") != 2) | (F.col("distinct_teams") != 2)))


def reconcile_scores(event_teams: DataFrame, scores: DataFrame) -> DataFrame:
    """Whether both teams' pages report the same result, per linked event.

    ``status`` is the first that applies: ``canceled``, ``unpaired`` (not two teams),
    ``no_result``, ``one_sided`` (only one team's page has a result), ``conflict`` or ``agree``.
    """
    number = lambda c: F.coalesce(F.col(c).try_cast("double").cast("string"), F.col(c))
    links = event_teams.select("sport_key", "event_id", "team", "season", F.col("event_start").alias("kickoff_datetime"))
    reports = (
        links.join(scores, ["sport_key", "team", "season", "kickoff_datetime"])
        .select("sport_key", "event_id", "team", number("team_score").alias("own"), number("opponent_score").alias("other"))
        .distinct())
    whole = F.col("own").isNotNull() & F.col("other").isNotNull()
    by_team = reports.groupBy("sport_key", "event_id", "team").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(whole).alias("results"),
        F.count_if(F.col("own") == "Canceled").alias("canceled"),
        F.min(F.when(whole, F.struct("own", "other"))).alias("result"))
    sides = by_team.groupBy("sport_key", "event_id").agg(
        F.count(F.lit(1)).cast("int").alias("teams"), F.sum("reports").cast("int").alias("reports"),
        F.sum("canceled").alias("canceled"), F.count_if(F.col("results") > 0).alias("reporting"),
        F.max("results").alias("most"), F.min_by("result", "team").alias("a"), F.max_by("result", "team").alias("b"))
    same = (F.col("most") == 1) & (F.col("a.own") == F.col("b.other")) & (F.col("a.other") == F.col("b.own"))
    status = (F.when(F.col("canceled") > 0, "canceled").when(F.col("teams") != 2, "unpaired")
              .when(F.col("reporting") == 0, "no_result").when(F.col("reporting") == 1, "one_sided")
              .when(same, "agree").otherwise("conflict"))
    return sides.select("sport_key", "event_id", "teams", "reports", status.alias("status"))


def odds_coverage(asof: DataFrame) -> DataFrame:
    """Per event, how many look-backs got quotes, errors or no snapshot."""
    s = F.col("status")
    return (
        asof.groupBy("sport_key", "event_id")
        .agg(F.count_if(s == "quotes").cast("int").alias("quoted"),
             F.count_if(s == "error").cast("int").alias("errored"),
             F.count_if(s == "none").cast("int").alias("missing"))
        .withColumn("complete", F.col("quoted") == 4))


def error_responses(snapshots: DataFrame) -> DataFrame:
    """Failed odds snapshots by league, error code and capture month."""
    st = snapshot_status(unique_snapshots(snapshots)).where(F.col("error_code").isNotNull())
    return (
        st.groupBy("sport_key", "error_code",
                   F.trunc(F.to_date("captured_at"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("event_id").alias("events")))


def duplicate_deliveries(snapshots: DataFrame, listings: DataFrame) -> DataFrame:
    """Ids landed on more than one row, and whether all copies are identical."""

    def dupes(df: DataFrame, source: str, id_col: str) -> DataFrame:
        # Copies are counted on the id alone; only repeated ids are compared whole.
        counts = (df.groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("copies"))
                  .where(F.col("copies") > 1))
        repeated = df.join(counts.select(F.col("id").alias(id_col)), id_col, "left_semi")
        exact = repeated.groupBy(F.col(id_col).alias("id")).agg(
            F.count_distinct(F.struct(*df.columns)).alias("variants"))
        return counts.join(exact, "id").select(
            F.lit(source).alias("source"), "id", "copies",
            (F.col("variants") == 1).alias("identical"))

    return dupes(snapshots, "odds_snapshots", "snapshot_id").unionByName(
        dupes(listings, "event_listings", "listing_id"))


def late_landings(snapshots: DataFrame, listings: DataFrame) -> DataFrame:
    """Rows that landed a day or more after capture, by source, league and whole days late."""

    def late(df: DataFrame, source: str, id_col: str) -> DataFrame:
        one = df.dropDuplicates([id_col])
        secs = F.unix_micros("landed_at") - F.unix_micros("captured_at")
        days = F.floor(secs / F.lit(86_400_000_000))
        days = F.when(secs >= 0, days).otherwise(F.ceil(secs / F.lit(86_400_000_000)))
        return (
            one.select("sport_key", "captured_at", days.cast("int").alias("delay_days"))
            .where(F.col("delay_days") >= 1)
            .groupBy("sport_key", "delay_days")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("captured_at").alias("latest_capture"))
            .select(F.lit(source).alias("source"), "sport_key", "delay_days", "rows",
                    "latest_capture"))

    return late(snapshots.select("snapshot_id", "sport_key", "captured_at", "landed_at"),
                "odds_snapshots", "snapshot_id").unionByName(
        late(listings.select("listing_id", "sport_key", "captured_at", "landed_at"),
             "event_listings", "listing_id"))

