"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadbook.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``links`` (``a``, ``b``).

    Alternates the large-star and small-star steps: each hangs the neighbours of an
    id on the smallest id around it, until nothing changes. A step is one grouping
    and one join, so no task holds a component.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "component-edges")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large, "component-edges")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        edges = stored(small, "component-edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
