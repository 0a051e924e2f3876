"""Exact top-k search by inner product."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadbook.llm.storage import stored

QUERY_BLOCK = 4096
VECTOR_BLOCK = 16384
LEADING = 16
EXACT = 2.0 ** 53


def stacked(vectors: pd.Series, width: int) -> np.ndarray:
    """Integer vectors as rows of one matrix, shorter ones filled with zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    for i, vector in enumerate(vectors):
        rows[i, :len(vector)] = vector
    return rows


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal axes of all vectors, by descending energy, as columns.

    Tasks add up ``width`` x ``width`` products; only those sums reach the driver.
    """
    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for frame in frames:
            rows = stacked(frame["vector"], width).astype(float)
            total += rows.T @ rows
        yield pd.DataFrame({"at": np.arange(width * width), "x": total.ravel()})

    total = np.zeros(width * width)
    for at, x in vectors.select("vector").mapInPandas(products, "at int, x double").groupBy("at").agg(F.sum("x")).collect():
        total[at] = x
    return np.linalg.svd(total.reshape(width, width))[0]


def best_of_block(queries: pd.DataFrame, block: pd.DataFrame, axes: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of ``block`` for each query, exactly.

    Both sides are rotated so that few leading coordinates hold most of a product.
    Vectors come longest first in slices. A slice is left out for queries whose k-th
    score is beyond the product of lengths, and single vectors where the partial
    sum plus the product of the remaining lengths (Cauchy-Schwarz) stays below it.
    """
    found = []
    if queries.empty or block.empty:
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
    width = len(axes)
    block = block.sort_values(["length", "vec_id"], ascending=[False, True], ignore_index=True)
    ids, rows = block["vec_id"].to_numpy(np.int64), stacked(block["vector"], width)
    own, asked = queries["vec_id"].to_numpy(np.int64), stacked(queries["vector"], width)
    lengths, reach = np.linalg.norm(rows.astype(float), axis=1), np.linalg.norm(asked.astype(float), axis=1)
    small = lengths.max() * max(reach.max(), 1.0) < EXACT
    turned, turned_asked = rows @ axes, asked @ axes
    rest = np.linalg.norm(turned[:, LEADING:], axis=1)
    rest_asked = np.linalg.norm(turned_asked[:, LEADING:], axis=1)
    floor = queries["floor"].to_numpy(float).copy()
    top_scores = np.full((len(own), k), np.iinfo(np.int64).min)
    top_ids = np.full((len(own), k), np.iinfo(np.int64).max)
    for start in range(0, len(ids), 1024):
        part = slice(start, start + 1024)
        slack = 1e-9 * (1 + lengths[start] * reach)
        live = np.flatnonzero(lengths[start] * reach + slack >= floor)
        if not len(live):
            continue
        bound = turned_asked[live, :LEADING] @ turned[part, :LEADING].T + np.outer(rest_asked[live], rest[part])
        left = (bound + slack[live, None] >= floor[live, None]).any(axis=0)
        if not left.any():
            continue
        chosen = rows[part][left]
        exact = ((asked[live].astype(float) @ chosen.T.astype(float)).astype(np.int64) if small
                 else asked[live] @ chosen.T)
        names = np.broadcast_to(ids[part][left], exact.shape)
        exact = np.where(names == own[live, None], np.iinfo(np.int64).min, exact)
        scores = np.concatenate([top_scores[live], exact], axis=1)
        names = np.concatenate([top_ids[live], np.where(names == own[live, None], np.iinfo(np.int64).max, names)], axis=1)
        order = np.lexsort((names, ~scores), axis=1)[:, :k]
        top_scores[live] = np.take_along_axis(scores, order, axis=1)
        top_ids[live] = np.take_along_axis(names, order, axis=1)
        full = top_ids[live, -1] != np.iinfo(np.int64).max
        floor[live] = np.where(full, np.maximum(floor[live], top_scores[live, -1].astype(float)), floor[live])
    real = top_ids != np.iinfo(np.int64).max
    return pd.DataFrame({"query_id": np.repeat(own, k)[real.ravel()], "vec_id": top_ids[real], "score": top_scores[real]})


def in_blocks(vectors: DataFrame, n: int) -> tuple[DataFrame, int]:
    """``vectors`` with a ``block`` number, longest vectors in block 0, and the number of blocks.

    Lengths are cut at quantiles. Where many vectors have one length, a range can
    hold far more than ``VECTOR_BLOCK`` rows, so its rows are dealt over as many
    blocks as it needs.
    """
    ranges = math.ceil(n / VECTOR_BLOCK)
    cuts = vectors.approxQuantile("length", [1 - i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    at = F.lit(len(cuts)) - F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: F.col("length") >= cut)) if cuts else F.lit(0)
    vectors = vectors.withColumn("range", at)
    parts, n_blocks = [], 0
    for number, rows in sorted(vectors.groupBy("range").count().collect()):
        parts.append((number, n_blocks, math.ceil(rows / VECTOR_BLOCK)))
        n_blocks += parts[-1][2]
    dealt = vectors.sparkSession.createDataFrame(parts, "range int, start int, parts int")
    block = F.col("start") + F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    return vectors.join(F.broadcast(dealt), "range").withColumn("block", block).drop("range", "start", "parts"), n_blocks


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but its own.

    Both tables have ``vec_id`` and an integer array ``vector``; other columns are
    not used. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go
    to the smaller ``vec_id``. A query with fewer than ``k`` vectors to meet gets them
    all. Rows with a null id, a null vector or a null component take no part; repeated
    ids count once, with their least vector; a shorter vector counts as filled up with
    zeros. Scores must fit in 64 bits.

    Vectors are dealt by descending length into blocks of bounded size. The longest
    block is searched first and gives each query a score to beat; the others are
    searched with it, each by one task for each block of queries.
    """
    def clean(rows: DataFrame) -> DataFrame:
        whole = rows.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
        return (whole.groupBy("vec_id").agg(F.min("vector").alias("vector"))
                .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))))

    vectors, queries = stored(clean(vectors), "vectors"), stored(clean(queries), "vector-queries")
    n, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    columns = "query_id long, vec_id long, score long"
    if not n or not width:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    axes = principal_axes(vectors, width)
    vectors, n_blocks = in_blocks(vectors, n)
    n_query_blocks = math.ceil(max(queries.count(), 1) / QUERY_BLOCK)
    queries = queries.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(n_query_blocks)).cast("int"))

    def searched(asked: DataFrame, among: DataFrame, first: int, last: int) -> DataFrame:
        asked = asked.withColumn("block", F.explode(F.sequence(F.lit(first), F.lit(last))))
        among = among.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1))))
        keys = ("query_block", "block")
        return (asked.groupBy(*keys).cogroup(among.groupBy(*keys))
                .applyInPandas(lambda q, b: best_of_block(q, b, axes, k), columns))

    found = stored(searched(queries.withColumn("floor", F.lit(-math.inf)), vectors.where("block = 0"), 0, 0), "longest-vectors")
    if n_blocks > 1:
        floors = (found.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == k)
                  .select(F.col("query_id").alias("vec_id"), F.col("least").cast("double").alias("floor")))
        queries = queries.join(floors, "vec_id", "left").fillna(-math.inf, ["floor"])
        found = found.unionByName(searched(queries, vectors.where("block > 0"), 1, n_blocks - 1))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
