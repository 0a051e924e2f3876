"""Parameters of the lake: what the pipeline would otherwise hard-code."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class LakeConfig:
    # Bookmakers and markets requested from the odds history.
    bookmakers: tuple[str, ...] = ("kestrel", "fairway")
    markets: tuple[str, ...] = ("h2h", "spreads", "totals")
    # The single bookmaker whose quotes are pivoted into the silver event odds.
    priced_bookmaker: str = "kestrel"
    # Days before the start at which odds are looked up.
    lookbacks: tuple[int, ...] = (0, 1, 3, 7)
    # Event-listing match windows around a probe kickoff, in minutes.
    narrow_minutes: int = 10
    wide_minutes: int = 100
    # Odds history begins here; score kickoffs before it are not probed.
    odds_coverage_start: dt.datetime = dt.datetime(2020, 6, 6, tzinfo=dt.timezone.utc)
    # Score pages give US Eastern wall times.
    page_time_zone: str = "America/New_York"
    # Months whose games belong to the previous season.
    rollover_months: tuple[str, ...] = ("January", "February")
    # Playoff rounds, dropped from the team-game table.
    playoff_weeks: tuple[str, ...] = ("Wild Card", "Division", "Conf. Champ.", "SuperBowl")
    # Rounds played at a neutral site: the greater team code is taken as home.
    neutral_weeks: tuple[str, ...] = ("SuperBowl",)
    # Rolling form: metrics and window lengths.
    form_metrics: tuple[str, ...] = (
        "team_win", "team_win_ats", "team_margin_ats_abs", "over_win", "over_margin_abs")
    form_windows: tuple[int, ...] = (3, 5, 7)
    # Model features, label and season holdout.
    model_features: tuple[str, ...] = (
        "team_win_ats_window_3", "team_win_ats_window_7",
        "team_margin_ats_abs_window_3", "team_margin_ats_abs_window_7",
        "opponent_team_win_ats_window_3", "opponent_team_win_ats_window_7",
        "opponent_team_margin_ats_abs_window_3", "opponent_team_margin_ats_abs_window_7")
    label: str = "team_win_ats"
    holdout_season: int = 2024
    c_grid: tuple[float, ...] = (0.001, 0.003, 0.01, 0.03, 0.1, 0.3, 1.0)
    # Seasons of the score-page manifest.
    first_season: int = 2018
    last_season: int = 2024


DEFAULT_CONFIG = LakeConfig()
