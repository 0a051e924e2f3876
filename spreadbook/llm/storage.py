"""Intermediate tables in the shared work folder, and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadbook.session import work_root

BROADCAST_ROWS = 500_000
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}  # a batch of long texts is held several times over


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation. The
    shuffle files of the write are deleted after it, as nothing reads them again.
    """
    return _written(df, f"{work_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}")


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = {name: spark.conf.get(name) for name in WRITE_SETTINGS}
    for name, value in WRITE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables that are deleted at the end of the ``with`` block.

    What leaves the block must be stored elsewhere before it ends.
    """

    def __enter__(self) -> Scratch:
        self.paths: list[tuple[SparkSession, str]] = []
        return self

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        self.paths.append((df.sparkSession, f"{work_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"))
        return _written(df, self.paths[-1][1])

    def __exit__(self, *_: object) -> None:
        for spark, path in self.paths:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` narrow rows, else unchanged.

    ``df`` should be a stored table, as it is counted here. Beyond the bound the
    join falls back to a shuffle.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
