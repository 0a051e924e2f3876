"""Session settings the lake relies on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All stored and parsed times are UTC; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and materialised tables.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir``).
    When it is unset and Spark runs in local mode, a fresh folder is made and
    registered; on a cluster an unset directory is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    path = tempfile.mkdtemp(prefix="spreadbook-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")
