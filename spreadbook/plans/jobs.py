"""Runnable jobs: each takes a SparkSession and the folder of landed tables.

Every job reads the landed tables under ``root`` and returns a lazy DataFrame,
except where a step must materialise (model fitting, streams, table builds).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadbook.operators import bets, evaluation, games, markets, model, quality, ratings, reports
from spreadbook.operators import teams as team_ops
from spreadbook.plans.lake import Lake
from spreadbook.session import work_root
from spreadbook.sources import listings, odds, pages, quarantine
from spreadbook.sources.landed import LANDED_SCHEMAS, landed_path


# Bronze
def ingest_sports(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).sports_table


def ingest_participants(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).participants


def team_lookup(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).teams


def score_page_rows(spark: SparkSession, root: str) -> DataFrame:
    return pages.score_page_rows(Lake(spark, root).landed("score_pages"))


def ingest_score_pages(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).scores


def quarantined_pages(spark: SparkSession, root: str) -> DataFrame:
    return pages.quarantined_pages(Lake(spark, root).landed("score_pages"))


def quarantined_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Unusable answers of the first load and the later one, stored with their bodies and returned without."""
    path = f"{work_root(spark)}/quarantined-bodies-{uuid.uuid4().hex}"
    for source in quarantine.SOURCES:
        schema = LANDED_SCHEMAS[source]
        landed = spark.read.schema(schema).parquet(landed_path(root, source), landed_path(root, f"later_{source}"))
        quarantine.quarantined_bodies(source, landed).write.mode("append").parquet(path)
    return spark.read.parquet(path).drop("body")


def team_season_records(spark: SparkSession, root: str) -> DataFrame:
    return pages.team_season_records(Lake(spark, root).scores)


def page_grid(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return team_ops.page_grid(lake.teams, lake.cfg)


def missing_score_pages(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return team_ops.missing_score_pages(team_ops.page_grid(lake.teams, lake.cfg),
                                        lake.landed("score_pages"))


def event_starts(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).starts


def probe_windows(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return listings.probe_windows(lake.starts, lake.cfg)


def flatten_events(spark: SparkSession, root: str) -> DataFrame:
    return listings.flatten_events(Lake(spark, root).landed("event_listings"))


def match_events_tolerant(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return listings.match_events_tolerant(lake.starts, lake.landed("event_listings"), lake.cfg)


def ingest_event_listings(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).events


def lookback_grid(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).lookbacks


def odds_asof(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).odds_asof


def flatten_odds(spark: SparkSession, root: str) -> DataFrame:
    return odds.flatten_odds(Lake(spark, root).landed("odds_snapshots"))


def ingest_odds_history(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).odds


# Silver
def link_events(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).links


def build_event_teams(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).event_teams


def build_event_scores(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).event_scores


def build_event_odds(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).event_odds


def closing_lines(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return markets.closing_lines(lake.event_odds, lake.cfg)


def event_odds_all_books(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).all_books


def line_movement(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return markets.line_movement(lake.event_odds, lake.cfg)


def bookmaker_disagreement(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    first, second = lake.cfg.bookmakers[:2]
    return markets.bookmaker_disagreement(lake.all_books, first, second)


def closing_overround(spark: SparkSession, root: str) -> DataFrame:
    return markets.closing_overround(Lake(spark, root).all_books)


# Gold
def training_table(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).team_games


def rolling_form(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).form


def build_matchups(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).matchups


def model_examples(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).examples


# Reports
def ats_standings(spark: SparkSession, root: str) -> DataFrame:
    return reports.ats_standings(Lake(spark, root).team_games)


def over_under_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.over_under_summary(Lake(spark, root).team_games)


def home_cover_by_spread(spark: SparkSession, root: str) -> DataFrame:
    return reports.home_cover_by_spread(Lake(spark, root).team_games)


def favorite_win_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.favorite_win_rate(Lake(spark, root).team_games)


def moneyline_calibration(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return reports.moneyline_calibration(lake.team_games, lake.event_odds, lake.cfg)


def margin_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.margin_quantiles(Lake(spark, root).team_games)


def closing_spread_quantiles(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return reports.closing_spread_quantiles(lake.event_odds, lake.cfg)


def team_name_history(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return reports.team_name_history(lake.event_teams, lake.scores)


def team_power_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.team_power_ratings(Lake(spark, root).team_games)


# Audits
def unlinked_games(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return quality.unlinked_games(lake.scores, lake.event_teams, lake.teams, lake.cfg)


def unmatched_events(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return quality.unmatched_events(lake.events, lake.event_teams)


def alias_conflicts(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return quality.alias_conflicts(listings.flatten_events(lake.landed("event_listings")),
                                   lake.teams)


def correction_conflicts(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return quality.correction_conflicts(lake.links, lake.landed("link_corrections"))


def games_missing_team_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.games_missing_team_rows(Lake(spark, root).event_teams)


def reconcile_scores(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return quality.reconcile_scores(lake.event_teams, lake.scores)


def odds_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.odds_coverage(Lake(spark, root).odds_asof)


def error_responses(spark: SparkSession, root: str) -> DataFrame:
    return quality.error_responses(Lake(spark, root).landed("odds_snapshots"))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return quality.duplicate_deliveries(lake.landed("odds_snapshots"),
                                        lake.landed("event_listings"))


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return quality.late_landings(lake.landed("odds_snapshots"), lake.landed("event_listings"))


# Evaluation of the market's price as a score
def _scored(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.scored_home_rows(Lake(spark, root).team_games)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.roc_auc(_scored(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.roc_curve(_scored(spark, root))


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.score_histogram(_scored(spark, root))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.threshold_sweep(_scored(spark, root))


def roc_auc_binned(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.roc_auc_binned(_scored(spark, root))


# Model
def screen_features(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return evaluation.screen_features(lake.keep(lake.matchups), lake.cfg)


def season_folds(spark: SparkSession, root: str) -> DataFrame:
    return model.season_folds(Lake(spark, root).examples)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return model.standardize(lake.examples, lake.cfg)


def _cover_model(spark: SparkSession, root: str, **options) -> model.CoverModel:
    """The cover model fitted to the landed tables as they are now."""
    work_root(spark)
    lake = Lake(spark, root)
    return model.CoverModel(spark, lake.examples, lake.cfg, **options)


def linear_svm(spark: SparkSession, root: str) -> DataFrame:
    return _cover_model(spark, root, c_grid=(1.0,), seasons_left_out=False).coefficients(1.0)


def grid_search(spark: SparkSession, root: str) -> DataFrame:
    return _cover_model(spark, root).grid_search()


def cover_model(spark: SparkSession, root: str) -> DataFrame:
    return _cover_model(spark, root).holdout_margins()


def predict_probability(spark: SparkSession, root: str) -> DataFrame:
    return _cover_model(spark, root).predict_probability()


def probability_calibration(spark: SparkSession, root: str) -> DataFrame:
    return _cover_model(spark, root).calibration()


def _bet_records(spark: SparkSession, root: str) -> DataFrame:
    """The holdout season's bet records, stored under the session's work folder."""
    path = f"{work_root(spark)}/bet-records-{uuid.uuid4().hex}"
    lake = Lake(spark, root)
    matchups = lake.keep(lake.matchups)
    calibration = model.CoverModel(spark, games.model_examples(matchups, lake.cfg), lake.cfg).calibration()
    bets.bet_records(matchups, calibration, lake.cfg).write.parquet(path)
    return spark.read.parquet(path)


def weekly_bet_sheet(spark: SparkSession, root: str) -> DataFrame:
    return _bet_records(spark, root).select(*bets.RECORD)


def backtest_bets(spark: SparkSession, root: str) -> DataFrame:
    return bets.backtest(_bet_records(spark, root))


def holdout_auc(spark: SparkSession, root: str) -> DataFrame:
    preds = _cover_model(spark, root).holdout_margins()
    return evaluation.auc_by(preds, ["sport_key"], label="trues", score="margin")


def _holdout_scores(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated holdout probabilities as ``score`` with their ``label``."""
    found = _cover_model(spark, root).predict_probability().where("probability is not null")
    return found.select("sport_key", F.col("trues").alias("label"), F.col("probability").alias("score"))


def holdout_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.threshold_sweep(_holdout_scores(spark, root))


def holdout_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.roc_curve(_holdout_scores(spark, root).checkpoint(eager=True))


def holdout_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    found = evaluation.score_histogram(_holdout_scores(spark, root).checkpoint(eager=True))
    return found.withColumnRenamed("label", "trues")
