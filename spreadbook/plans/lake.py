"""The lake over one landed root: every Bronze, Silver and Gold table as a lazy plan.

Each property is a DataFrame built from the landed tables under ``root`` by the
operators.  Tables that later steps build on are materialised once with a
reliable checkpoint in the session's checkpoint directory: downstream plans then
start from a compact scan instead of re-inlining (and re-optimising) every
upstream step, and a lost executor costs a re-read, not a recomputation of the
whole lineage.  Set ``materialize=False`` for a purely lazy plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadbook.config import DEFAULT_CONFIG, LakeConfig
from spreadbook.operators import games, linking, markets, teams
from spreadbook.session import use_utc, work_root
from spreadbook.sources import catalog, listings, odds, pages
from spreadbook.sources.landed import read_landed


class Lake:
    def __init__(self, spark: SparkSession, root: str, cfg: LakeConfig = DEFAULT_CONFIG,
                 sports: list[str] | None = None, materialize: bool = True):
        use_utc(spark)
        self.spark = spark
        self.root = root
        self.cfg = cfg
        self.sports = list(sports) if sports else None
        self.materialize = materialize
        if materialize:
            work_root(spark)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise a table that several later steps read."""
        return df.checkpoint(eager=True) if self.materialize else df

    @cached_property
    def of_sports(self) -> Column:
        """Whether a row is of the lake's leagues; made once, as thousands of names take long to hand to Spark."""
        return F.lit(True) if self.sports is None else F.col("sport_key").isin(self.sports)

    def landed(self, table: str) -> DataFrame:
        df = read_landed(self.spark, self.root, table)
        return df if table == "sport_catalog" else df.where(self.of_sports)

    # Bronze
    @cached_property
    def sports_table(self) -> DataFrame:
        return catalog.ingest_sports(self.landed("sport_catalog")).where(self.of_sports)

    @cached_property
    def participants(self) -> DataFrame:
        return catalog.ingest_participants(self.landed("sport_catalog")).where(self.of_sports)

    @cached_property
    def scores(self) -> DataFrame:
        return self.keep(pages.ingest_score_pages(self.landed("score_pages"), self.cfg))

    @cached_property
    def starts(self) -> DataFrame:
        return self.keep(listings.event_starts(self.scores, self.landed("manual_kickoffs"), self.cfg))

    @cached_property
    def events(self) -> DataFrame:
        return self.keep(listings.ingest_event_listings(self.starts, self.landed("event_listings"), self.cfg))

    @cached_property
    def lookbacks(self) -> DataFrame:
        return odds.lookback_grid(self.events, self.cfg)

    @cached_property
    def odds_asof(self) -> DataFrame:
        return self.keep(odds.odds_asof(self.lookbacks, self.landed("odds_snapshots")))

    @cached_property
    def odds(self) -> DataFrame:
        return self.keep(odds.ingest_odds_history(self.events, self.landed("odds_snapshots"), self.cfg))

    # Silver
    @cached_property
    def teams(self) -> DataFrame:
        return self.keep(teams.team_lookup(self.landed("team_aliases")))

    @cached_property
    def links(self) -> DataFrame:
        return self.keep(linking.link_events(self.scores, self.teams, self.events, self.cfg))

    @cached_property
    def event_teams(self) -> DataFrame:
        return self.keep(linking.build_event_teams(self.links, self.landed("link_corrections")))

    @cached_property
    def event_scores(self) -> DataFrame:
        return self.keep(linking.build_event_scores(self.scores, self.event_teams, self.cfg))

    @cached_property
    def event_odds(self) -> DataFrame:
        return self.keep(markets.build_event_odds(self.odds, self.cfg))

    @cached_property
    def all_books(self) -> DataFrame:
        return markets.event_odds_all_books(self.odds)

    # Gold
    @cached_property
    def team_games(self) -> DataFrame:
        return self.keep(games.training_table(self.event_odds, self.event_scores, self.event_teams, self.cfg))

    @cached_property
    def form(self) -> DataFrame:
        return self.keep(games.rolling_form(self.team_games, self.cfg))

    @cached_property
    def matchups(self) -> DataFrame:
        return games.build_matchups(self.form, self.cfg)

    @cached_property
    def examples(self) -> DataFrame:
        return games.model_examples(self.matchups, self.cfg)
