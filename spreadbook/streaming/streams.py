"""Streams over landed files: flattening, latest quotes, line alerts, error counts.

Landed files are read as a stream in landing (modification-time) order with the
declared schema.  Repeated deliveries are dropped by stateful de-duplication on
the landed id, and sinks are exactly-once: the file sink's commit log, or
keyed merges numbered by micro-batch.  Each job runs over what has landed since its
last run (``availableNow``) and keeps its table and checkpoint under ``base``: give the
same folder again to go on, with no loss or duplicates, or none to start anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spreadbook.session import use_utc
from spreadbook.sources import listings, odds
from spreadbook.sources.landed import LANDED_SCHEMAS
from spreadbook.streaming.tables import MergedTable, run_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_landed_stream(spark: SparkSession, root: str, table: str,
                       max_files: int | None = None) -> DataFrame:
    """A stream of one landed table: the files in its folder ``{table}.parquet``, or the
    files of that name (``{table}*.parquet``) if it is not a folder."""
    use_utc(spark)
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith(
            "HDFSBackedStateStoreProvider"):
        # De-duplication state grows with the landed ids; keep it off the heap.
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    folder = f"{root.rstrip('/')}/{table}.parquet"
    files = spark.read.schema(LANDED_SCHEMAS[table]).parquet(f"{root.rstrip('/')}/{table}*.parquet").inputFiles()
    in_folder = any(f.rsplit("/", 1)[0].endswith(f"/{table}.parquet") for f in files)
    reader = spark.readStream.schema(LANDED_SCHEMAS[table])
    if not in_folder:
        reader = reader.option("pathGlobFilter", f"{table}*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder if in_folder else root)


def _run(query) -> None:
    q = query.trigger(availableNow=True).start()
    q.awaitTermination()


def append_flattened(stream: DataFrame, out: str, checkpoint: str, flatten) -> None:
    """Flatten a de-duplicated stream into an append-only Parquet table (exactly once)."""
    _run(flatten(stream).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).outputMode("append"))


def _appended(spark: SparkSession, root: str, table: str, flatten, base: str) -> DataFrame:
    stream = read_landed_stream(spark, root, table)
    append_flattened(stream, f"{base}/rows", f"{base}/checkpoint", flatten)
    return spark.read.schema(flatten(stream).schema).parquet(f"{base}/rows")


def stream_flatten_odds(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Quotes table fed by a stream of landed odds snapshots, each snapshot once."""
    return _appended(spark, root, "odds_snapshots", odds.flatten_odds, base or run_dir(spark, "stream_flatten_odds"))


def stream_event_listings(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Listed-events table fed by a stream of landed listings, each listing once."""
    return _appended(spark, root, "event_listings", listings.flatten_events, base or run_dir(spark, "stream_event_listings"))


def _merged(stream: DataFrame, table: MergedTable, base: str) -> DataFrame:
    """The table after merging the changed rows of a streamed aggregate into it."""
    _run(stream.writeStream.outputMode("update").option("checkpointLocation", f"{base}/checkpoint")
         .foreachBatch(lambda batch, number: table.merge(number, batch)))
    return table.current()


QUOTE_KEY = ["sport_key", "event_id", "bookmaker_key", "market_key", "outcome_name"]


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Per quote key, the quote of the latest snapshot (ties: greatest id, then first position)."""
    order = F.struct(F.col("captured_at"), F.col("snapshot_id"), -F.col("bookmaker_pos"),
                     -F.col("market_pos"), -F.col("outcome_pos"))
    pick = F.max_by(F.struct("outcome_price", "outcome_point", "captured_at", "snapshot_id"), order)
    return quotes.groupBy(*QUOTE_KEY).agg(pick.alias("q")).select(
        *QUOTE_KEY, "q.outcome_price", "q.outcome_point", "q.captured_at", "q.snapshot_id")


def upsert_latest_quotes(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Latest quotes kept current as snapshots land; older arrivals never replace newer quotes."""
    base = base or run_dir(spark, "upsert_latest_quotes")
    latest = latest_quotes(odds.flatten_odds(read_landed_stream(spark, root, "odds_snapshots"), dedupe=False))
    return _merged(latest, MergedTable(spark, f"{base}/latest", latest.schema, QUOTE_KEY), base)


LINE_KEY = ["sport_key", "event_id", "bookmaker_key"]
ALERT_SCHEMA = ("sport_key string, event_id string, bookmaker_key string, from_snapshot long, to_snapshot long, "
                "from_point double, to_point double, to_captured_at timestamp")


def home_spread_points(quotes: DataFrame) -> DataFrame:
    """Per snapshot and bookmaker, the home side's spread point (first such outcome)."""
    home = quotes.where((F.col("market_key") == "spreads")
                        & (F.col("outcome_name") == F.col("home_team")))
    return home.groupBy(*LINE_KEY, "snapshot_id", "captured_at").agg(
        F.min_by("outcome_point", F.struct("bookmaker_pos", "market_pos", "outcome_pos"))
        .alias("point"))


def line_alerts(points: DataFrame) -> DataFrame:
    """Consecutive snapshots of an event and bookmaker whose home spread moved a point or more."""
    seq = Window.partitionBy(*LINE_KEY).orderBy("captured_at", "snapshot_id")
    pairs = points.select(
        *LINE_KEY, F.lag("snapshot_id").over(seq).alias("from_snapshot"),
        F.col("snapshot_id").alias("to_snapshot"), F.lag("point").over(seq).alias("from_point"),
        F.col("point").alias("to_point"), F.col("captured_at").alias("to_captured_at"))
    return pairs.where(F.col("from_point").isNotNull() & F.col("to_point").isNotNull()
                       & (F.abs(F.col("to_point") - F.col("from_point")) >= 1))


def stream_line_alerts(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Line alerts kept current as snapshots land: touched event-bookmaker series are redone."""
    base = base or run_dir(spark, "stream_line_alerts")
    stream = read_landed_stream(spark, root, "odds_snapshots")
    seen = home_spread_points(odds.flatten_odds(stream, dedupe=False))
    points = MergedTable(spark, f"{base}/points", seen.schema, LINE_KEY)
    alerts = MergedTable(spark, f"{base}/alerts", StructType.fromDDL(ALERT_SCHEMA), LINE_KEY)

    def merge(batch: DataFrame, number: int) -> None:
        new = home_spread_points(odds.flatten_odds(batch)).checkpoint(eager=True)
        series = points.current(number, new).unionByName(new).dropDuplicates([*LINE_KEY, "snapshot_id"])
        points.merge(number, series)
        alerts.merge(number, line_alerts(points.current(of=new)), new)

    _run(stream.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(merge))
    return alerts.current()


def error_counts(status: DataFrame) -> DataFrame:
    """Failed and total snapshots per league and UTC hour of capture."""
    return status.groupBy("sport_key", F.date_trunc("hour", "captured_at").alias("hour")).agg(
        F.count_if(F.col("status") == "error").alias("failures"),
        F.count(F.lit(1)).alias("snapshots"))


def stream_error_counts(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Hourly failure counts per league, each snapshot once, late rows included."""
    base = base or run_dir(spark, "stream_error_counts")
    once = read_landed_stream(spark, root, "odds_snapshots").dropDuplicates(["snapshot_id"])
    counts = error_counts(odds.snapshot_status(once))
    table = MergedTable(spark, f"{base}/counts", counts.schema, ["sport_key", "hour"])
    return _merged(counts, table, base).where(F.col("failures") >= 1)
