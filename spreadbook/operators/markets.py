"""Market summaries over bronze odds: the silver pivot and its long-form relatives.

The pivot is one grouped aggregation of conditional means keyed by event, so it
takes a single shuffle with map-side partial aggregation, whatever its width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadbook.config import DEFAULT_CONFIG, LakeConfig


def event_odds_measures(cfg: LakeConfig = DEFAULT_CONFIG) -> list[tuple[str, Column, str]]:
    """(column name, row condition, value column) of every pivoted measure, in order."""
    book = cfg.priced_bookmaker
    out: list[tuple[str, Column, str]] = []
    is_book = F.col("bookmaker_key") == book
    for n in cfg.lookbacks:
        at = is_book & (F.col("days_back") == n)
        home = F.col("outcome_name") == F.col("home_team")
        away = F.col("outcome_name") == F.col("away_team")
        spreads = at & (F.col("market_key") == "spreads")
        h2h = at & (F.col("market_key") == "h2h")
        totals = at & (F.col("market_key") == "totals")
        over = F.col("outcome_name") == "Over"
        under = F.col("outcome_name") == "Under"
        out += [
            (f"home_spread_price_{book}_db{n}", spreads & home, "outcome_price"),
            (f"home_spread_point_{book}_db{n}", spreads & home, "outcome_point"),
            (f"away_spread_price_{book}_db{n}", spreads & away, "outcome_price"),
            (f"away_spread_point_{book}_db{n}", spreads & away, "outcome_point"),
            (f"home_h2h_{book}_db{n}", h2h & home, "outcome_price"),
            (f"away_h2h_{book}_db{n}", h2h & away, "outcome_price"),
            (f"over_total_price_{book}_db{n}", totals & over, "outcome_price"),
            (f"over_total_point_{book}_db{n}", totals & over, "outcome_point"),
            (f"under_total_price_{book}_db{n}", totals & under, "outcome_price"),
            (f"under_total_point_{book}_db{n}", totals & under, "outcome_point"),
        ]
    return out


def build_event_odds(odds: DataFrame, cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Silver event odds: one row per event, mean price and point per measure.

    Events whose rows are all errors still get a row, with every measure null.
    """
    aggs = [F.avg(F.when(cond, F.col(value))).alias(name)
            for name, cond, value in event_odds_measures(cfg)]
    return odds.groupBy("sport_key", "event_id").agg(*aggs)


def closing(event_odds: DataFrame, measure: str, cfg: LakeConfig = DEFAULT_CONFIG) -> Column:
    """A measure from the day-of snapshot, else the day before."""
    book = cfg.priced_bookmaker
    return F.coalesce(F.col(f"{measure}_{book}_db0"), F.col(f"{measure}_{book}_db1"))


CLOSING_MEASURES = (
    ("home_spread", "home_spread_point"), ("home_spread_price", "home_spread_price"),
    ("away_spread", "away_spread_point"), ("away_spread_price", "away_spread_price"),
    ("over_points", "over_total_point"), ("over_price", "over_total_price"),
    ("under_points", "under_total_point"), ("under_price", "under_total_price"),
)


def closing_lines(event_odds: DataFrame, cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per event, each closing spread and total measure, chosen on its own."""
    return event_odds.select(
        "sport_key", "event_id",
        *[closing(event_odds, m, cfg).alias(name) for name, m in CLOSING_MEASURES])


def event_odds_all_books(odds: DataFrame) -> DataFrame:
    """Long-form mean price and point per event, bookmaker, market, side and look-back."""
    name = F.col("outcome_name")
    market = F.col("market_key")
    side = (
        F.when(market.isin("h2h", "spreads") & (name == F.col("home_team")), "home")
        .when(market.isin("h2h", "spreads") & (name == F.col("away_team")), "away")
        .when((market == "totals") & (name == "Over"), "over")
        .when((market == "totals") & (name == "Under"), "under"))
    rows = odds.where(F.col("error").isNull()).withColumn("side", side).where(
        F.col("side").isNotNull())
    return (
        rows.groupBy("sport_key", "event_id", "bookmaker_key", "market_key", "side", "days_back")
        .agg(F.avg("outcome_price").alias("mean_price"),
             F.avg(F.when(market != "h2h", F.col("outcome_point"))).alias("mean_point"),
             F.count(F.lit(1)).alias("quotes")))


def line_movement(event_odds: DataFrame, cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """How the home spread and the total moved from seven days out to the close."""
    book = cfg.priced_bookmaker
    far = max(cfg.lookbacks)
    return event_odds.select(
        "sport_key", "event_id",
        F.col(f"home_spread_point_{book}_db{far}").alias("open_spread"),
        closing(event_odds, "home_spread_point", cfg).alias("close_spread"),
        F.col(f"over_total_point_{book}_db{far}").alias("open_total"),
        closing(event_odds, "over_total_point", cfg).alias("close_total"),
    ).select(
        "sport_key", "event_id", "open_spread", "close_spread",
        (F.col("close_spread") - F.col("open_spread")).alias("spread_move"),
        "open_total", "close_total",
        (F.col("close_total") - F.col("open_total")).alias("total_move"))


def bookmaker_disagreement(all_books: DataFrame, first: str = "kestrel",
                           second: str = "fairway") -> DataFrame:
    """Gap between two bookmakers' home spread points per event and look-back."""
    home = all_books.where((F.col("market_key") == "spreads") & (F.col("side") == "home"))
    key = ["sport_key", "event_id", "days_back"]
    a = home.where(F.col("bookmaker_key") == first).select(
        *key, F.col("mean_point").alias(f"{first}_point"))
    b = home.where(F.col("bookmaker_key") == second).select(
        *key, F.col("mean_point").alias(f"{second}_point"))
    return a.join(b, key).withColumn("gap", F.col(f"{first}_point") - F.col(f"{second}_point"))


def closing_overround(all_books: DataFrame) -> DataFrame:
    """Summed implied probabilities of both sides minus one, at the close."""
    close = all_books.where((F.col("days_back") == 0) & (F.col("mean_price") > 0))
    first = F.col("side").isin("home", "over")
    paired = close.groupBy("sport_key", "event_id", "bookmaker_key", "market_key").agg(
        F.max(F.when(first, F.col("mean_price"))).alias("p1"),
        F.max(F.when(~first, F.col("mean_price"))).alias("p2"))
    return paired.where(F.col("p1").isNotNull() & F.col("p2").isNotNull()).select(
        "sport_key", "event_id", "bookmaker_key", "market_key",
        (F.lit(1.0) / F.col("p1") + F.lit(1.0) / F.col("p2") - F.lit(1.0)).alias("overround"))
