"""Declared schemas of the landed tables, and readers that apply them.

Every landed table is read with an explicit schema, so that a change in the
files fails loudly instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


LANDED_SCHEMAS: dict[str, StructType] = {
    "sport_catalog": _schema(
        ("pull_id", LongType()), ("endpoint", StringType()), ("sport_key", StringType()),
        ("requested_at", TimestampType()), ("body", StringType())),
    "team_aliases": _schema(
        ("sport_key", StringType()), ("sports_odds_name", StringType()),
        ("sports_ref_name", StringType()), ("alt_name_1", StringType()),
        ("alt_name_2", StringType())),
    "score_pages": _schema(
        ("page_id", LongType()), ("sport_key", StringType()), ("team", StringType()),
        ("season", IntegerType()), ("path", StringType()), ("fetched_at", TimestampType()),
        ("http_status", IntegerType()), ("html", StringType())),
    "event_listings": _schema(
        ("listing_id", LongType()), ("sport_key", StringType()), ("captured_at", TimestampType()),
        ("landed_at", TimestampType()), ("body", StringType())),
    "odds_snapshots": _schema(
        ("snapshot_id", LongType()), ("sport_key", StringType()), ("event_id", StringType()),
        ("captured_at", TimestampType()), ("landed_at", TimestampType()), ("body", StringType())),
    "link_corrections": _schema(
        ("event_id", StringType()), ("sport_key", StringType()), ("event_start", TimestampType()),
        ("query_date", StringType()), ("team", StringType()), ("team_name", StringType()),
        ("season", IntegerType())),
    "manual_kickoffs": _schema(
        ("sport_key", StringType()), ("kickoff_datetime", TimestampType())),
}

# JSON payloads. Times stay text here and are parsed as UTC by the operators.
SPORTS_BODY = ArrayType(_schema(
    ("key", StringType()), ("group", StringType()), ("title", StringType()),
    ("description", StringType()), ("active", BooleanType()), ("has_outrights", BooleanType())))

PARTICIPANTS_BODY = ArrayType(_schema(("id", StringType()), ("full_name", StringType())))

LISTING_BODY = _schema(
    ("timestamp", StringType()), ("previous_timestamp", StringType()),
    ("next_timestamp", StringType()),
    ("data", ArrayType(_schema(
        ("id", StringType()), ("sport_key", StringType()), ("sport_title", StringType()),
        ("commence_time", StringType()), ("home_team", StringType()),
        ("away_team", StringType())))))

OUTCOME = _schema(("name", StringType()), ("price", DoubleType()), ("point", DoubleType()))
MARKET = _schema(("key", StringType()), ("last_update", StringType()),
                 ("outcomes", ArrayType(OUTCOME)))
BOOKMAKER = _schema(("key", StringType()), ("title", StringType()),
                    ("last_update", StringType()), ("markets", ArrayType(MARKET)))
ODDS_BODY = _schema(
    ("timestamp", StringType()), ("previous_timestamp", StringType()),
    ("next_timestamp", StringType()), ("error_code", StringType()), ("message", StringType()),
    ("data", _schema(
        ("id", StringType()), ("sport_key", StringType()), ("sport_title", StringType()),
        ("commence_time", StringType()), ("home_team", StringType()),
        ("away_team", StringType()), ("bookmakers", ArrayType(BOOKMAKER)))))


def landed_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan one landed table under ``root`` with its declared schema."""
    return spark.read.schema(LANDED_SCHEMAS[table]).parquet(landed_path(root, table))
