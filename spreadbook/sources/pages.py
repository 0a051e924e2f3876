"""Team-season schedule pages (HTML) to bronze score rows.

The games are the second ``<table>`` of a page once HTML comments are removed.
Tables, rows and cells are cut out with regular expressions and higher-order
array functions, so parsing runs inside the JVM, page by page, with no shuffle.
Cells are identified by position; an empty cell is meaningful and kept as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadbook.config import DEFAULT_CONFIG, LakeConfig
from spreadbook.functions.text import clean_cell

_COMMENT = r"(?s)<!--.*?-->"
_TABLE = r"(?is)<table\b.*?</table>"
_ROW = r"(?is)<tr\b.*?</tr>"
_CELL = r"(?is)<(t[dh])\b[^>]*>(.*?)</t[dh]>"

# Names of the 25 cells of a games-table row, in page order.
CELL_NAMES = (
    "week_no", "kickoff_day_of_week", "kickoff_date", "kickoff_time", "data_set",
    "w_or_l", "overtime", "win_loss_record", "is_home_team", "opponent",
    "team_score", "opponent_score",
    "team_first_downs", "team_total_yards", "team_pass_yards", "team_rush_yards",
    "team_turnovers",
    "team_first_downs_d", "team_total_yards_d", "team_pass_yards_d", "team_rush_yards_d",
    "team_turnovers_d",
    "expected_points_offense", "expected_points_defense", "expected_points_special_teams",
)
ROW_CELLS = len(CELL_NAMES)
_DOUBLE_FROM = CELL_NAMES.index("team_first_downs")

SCORE_COLUMNS = ("sport_key",) + CELL_NAMES + (
    "season", "team", "kickoff_datetime", "kickoff_timezone")


def page_tables(html: Column) -> Column:
    """The page's tables outside HTML comments, in document order."""
    return F.regexp_extract_all(F.regexp_replace(html, _COMMENT, ""), F.lit(_TABLE), 0)


def _body_rows(table: Column) -> Column:
    """Rows of a table that are not made only of header cells, as (tags, cells)."""
    rows = F.transform(
        F.regexp_extract_all(table, F.lit(_ROW), 0),
        lambda r: F.struct(
            F.regexp_extract_all(r, F.lit(_CELL), 1).alias("tags"),
            F.regexp_extract_all(r, F.lit(_CELL), 2).alias("raw")))
    return F.filter(rows, lambda x: ~F.forall(x["tags"], lambda t: F.lower(t) == "th"))


def score_page_rows(pages: DataFrame) -> DataFrame:
    """Every body row of each successful page's games table as cleaned cell text."""
    ok = pages.where(F.col("http_status") == 200).select(
        "page_id", "sport_key", "team", "season", "fetched_at",
        page_tables(F.col("html")).alias("tables"))
    exploded = ok.where(F.size("tables") >= 2).select(
        "page_id", "sport_key", "team", "season", "fetched_at",
        F.posexplode(_body_rows(F.get(F.col("tables"), 1))).alias("pos", "row"))
    return exploded.select(
        "page_id", "sport_key", "team", "season", "fetched_at",
        (F.col("pos") + 1).cast("int").alias("row_number"),
        F.transform("row.raw", clean_cell).alias("cells"),
        F.size("row.raw").cast("int").alias("cell_count"))


def latest_successful_pages(pages: DataFrame) -> DataFrame:
    """Per (sport_key, team, season) the latest successful fetch (ties: greatest page id).

    The choice is made on the light columns only; the pages themselves are then
    semi-joined by page id, so the HTML is shuffled at most once.
    """
    winners = (
        pages.where(F.col("http_status") == 200)
        .groupBy("sport_key", "team", "season")
        .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
        .select("page_id")
    )
    return pages.join(winners, "page_id", "left_semi")


def _kickoff_utc(date: Column, time: Column, season: Column, cfg: LakeConfig) -> Column:
    rollover = F.lit(False)
    for month in cfg.rollover_months:
        rollover = rollover | date.contains(month)
    year = F.when(rollover, season + 1).otherwise(season)
    clock = F.trim(F.replace(time, F.lit("ET"), F.lit("")))
    local = F.try_to_timestamp(
        F.concat(date, F.lit(" "), year.cast("string"), F.lit(" "), clock),
        F.lit("MMMM d yyyy h:mma"))
    return F.to_utc_timestamp(local, cfg.page_time_zone)


def name_score_rows(rows: DataFrame, cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Name the 25 cells of each page row, derive flags and the UTC kickoff."""
    c = F.col("cells")
    named = []
    for i, name in enumerate(CELL_NAMES):
        cell = F.get(c, i)
        if name == "overtime":
            cell = cell.isNotNull()
        elif name == "is_home_team":
            cell = cell.isNull()
        elif i >= _DOUBLE_FROM:
            cell = cell.try_cast("double")
        named.append(cell.alias(name))
    out = rows.select("sport_key", "season", "team", *named)
    out = out.where(
        ~F.col("opponent").eqNullSafe("Bye Week") & ~F.col("kickoff_date").eqNullSafe("Playoffs"))
    out = out.withColumns({
        "kickoff_datetime": _kickoff_utc(
            F.col("kickoff_date"), F.col("kickoff_time"), F.col("season"), cfg),
        "kickoff_timezone": F.lit("UTC"),
    })
    return out.select(*SCORE_COLUMNS)


def ingest_score_pages(pages: DataFrame, cfg: LakeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bronze scores: one row per team game of each team-season's latest good fetch."""
    rows = score_page_rows(latest_successful_pages(pages))
    return name_score_rows(rows.where(F.col("cell_count") == ROW_CELLS), cfg)


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Pages and page rows that ingestion sets aside, with the reason."""
    keys = ["page_id", "sport_key", "team", "season", "fetched_at"]
    refused = pages.where(F.col("http_status") != 200).select(
        *keys, F.lit("http_status").alias("reason"), F.lit(None).cast("int").alias("row_number"))
    no_table = (
        pages.where(F.col("http_status") == 200)
        .where(F.size(page_tables(F.col("html"))) < 2)
        .select(*keys, F.lit("no_games_table").alias("reason"),
                F.lit(None).cast("int").alias("row_number")))
    bad_rows = (
        score_page_rows(pages).where(F.col("cell_count") != ROW_CELLS)
        .select(*keys, F.lit("cell_count").alias("reason"), "row_number"))
    return refused.unionByName(no_table).unionByName(bad_rows)


def team_season_records(scores: DataFrame) -> DataFrame:
    """Regular-season standings from the score pages alone, all seasons."""
    regular = scores.where(F.col("week_no").rlike("^[0-9]+$"))
    played = F.col("w_or_l").isNotNull()
    return (
        regular.groupBy("sport_key", "season", "team")
        .agg(
            F.count_if(F.col("w_or_l") == "W").alias("wins"),
            F.count_if(F.col("w_or_l") == "L").alias("losses"),
            F.count_if(F.col("w_or_l") == "T").alias("ties"),
            F.count_if(F.col("team_score") == "Canceled").alias("canceled"),
            F.sum(F.when(played, F.col("team_score").try_cast("double"))).alias("pf"),
            F.sum(F.when(played, F.col("opponent_score").try_cast("double"))).alias("pa"))
        .select("sport_key", "season", "team", "wins", "losses", "ties", "canceled",
                F.col("pf").cast("bigint").alias("points_for"),
                F.col("pa").cast("bigint").alias("points_against"))
    )
