"""Whitening of embedding vectors with an exactly computed covariance.

The covariance comes from variances alone: Var(a + b) - Var(a) - Var(b) is twice
Cov(a, b). One pass over the distinct vectors adds up the squares of every centred
dimension and of every sum of two of them, in whole numbers, so no digit is lost
however far the vectors lie from the origin. Only these d * (d + 1) / 2 sums reach
the driver, for an eigendecomposition of a d x d matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadbook.llm.storage import stored

SMALL = 1 << 20  # numbers up to this size, and as many of them, have squares that add up within 64 bits
LARGEST = 1 << 44
FLAT = 1e-12


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Every vector's coordinates on the main components, each scaled to variance 1.

    ``vectors`` holds ``vec_id`` and ``vector``, an array of whole numbers. Vectors that
    are null, hold a null or a number beyond 2^44, or are not of the most common
    length (the greatest of equally common ones) take no part. Mean and covariance
    (divisor n) are those of the ``n`` distinct vectors, so copies weigh nothing.

    One row per vector and ``component``, numbered from 1 by falling variance:
    ``deviation`` is the exact sum over dimensions of (n * x - total)^2, ``whitened``
    the scaled coordinate, ``explained`` the component's share of all variance, and
    ``identity_error`` the largest entry by which the covariance of all whitened
    coordinates differs from the identity. A component without variance has no rows,
    so identical vectors, or none, give an empty table.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    rows = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector")).where(usable)
    common = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    d = common["d"] if common else 0
    rows = rows.where(F.size("vector") == d)
    fit = stored(rows.select("vector").distinct(), "distinct-vectors")
    n, totals = _sums(fit, lambda x: x, d)
    centre = [(2 * t + n) // (2 * n) for t in totals] if n else []
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    _, sums = _sums(fit, lambda x: _pair_squares(x, centre), len(pairs))
    square = {p: s if p[0] == p[1] else None for p, s in zip(pairs, sums)}
    rest = [t - n * c for t, c in zip(totals, centre)]
    covariance = np.zeros((d, d))
    for (i, j), s in zip(pairs, sums):
        product = s if i == j else (s - square[i, i] - square[j, j]) // 2
        covariance[i, j] = covariance[j, i] = (n * product - rest[i] * rest[j]) / n ** 2
    values, axes = np.linalg.eigh(covariance) if d else (np.zeros(0), np.zeros((0, 0)))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    kept = values > FLAT * trace
    values, scaled = values[kept], axes[:, kept] / np.sqrt(values[kept])
    offset = np.array([r / n for r in rest])

    def coordinates(x: np.ndarray) -> np.ndarray:
        return ((x - np.array(centre, dtype=np.int64)).astype(float) - offset) @ scaled

    def whitened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["vector"].to_numpy())
                yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": _deviations(x, n, centre, rest),
                                    "whitened": list(coordinates(x))})

    error = _identity_error(fit, coordinates, n, len(values))
    explained = F.array(*[F.lit(float(v / trace)) for v in values]).cast("array<double>")
    id_type = rows.schema["vec_id"].dataType.simpleString()
    found = rows.mapInPandas(whitened, f"vec_id {id_type}, deviation string, whitened array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
        F.expr("try_cast(deviation as decimal(38,0))").alias("deviation"), "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def _sums(fit: DataFrame, values: callable, width: int) -> tuple[int, list[int]]:
    """The number of vectors and exact column totals of ``values`` of them."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, total = 0, np.zeros(width, dtype=object)
        for batch in batches:
            for at in range(0, len(batch), 4096):
                x = np.stack(batch["vector"].to_numpy()[at:at + 4096])
                count, total = count + len(x), total + _column_totals(values(x))
        yield pd.DataFrame({"at": range(-1, width), "total": [str(count), *map(str, total)]})

    parts = fit.mapInPandas(partial, "at int, total string")
    found = {r["at"]: int(r["total"]) for r in parts.groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    return found.get(-1, 0), [found.get(i, 0) for i in range(width)]


def _column_totals(x: np.ndarray | Iterator[np.ndarray]) -> np.ndarray:
    if isinstance(x, np.ndarray):
        return x.sum(axis=0).astype(object)
    return np.concatenate([part.sum(axis=0).astype(object) for part in x])


def _pair_squares(x: np.ndarray, centre: list[int]) -> Iterator[np.ndarray]:
    """Squares of each centred dimension and of its sums with all later ones, dimension by dimension."""
    z = x - np.array(centre, dtype=np.int64)
    if np.abs(z).max() > SMALL:
        z = z.astype(object)
    for i in range(z.shape[1]):
        both = z[:, i:] + z[:, i:i + 1]
        both[:, 0] = z[:, i]
        yield both * both


def _deviations(x: np.ndarray, n: int, centre: list[int], rest: list[int]) -> list[str]:
    z = x - np.array(centre, dtype=np.int64)
    exact = n * (int(np.abs(z).max(initial=0)) + 1) < 2 ** 31 // max(1, x.shape[1])
    y = n * (z if exact else z.astype(object)) - np.array(rest, dtype=np.int64 if exact else object)
    return [str(v) for v in (y * y).sum(axis=1)]


def _identity_error(fit: DataFrame, coordinates: callable, n: int, width: int) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            if len(batch):
                w = coordinates(np.stack(batch["vector"].to_numpy()))
                total += np.vstack([w.T @ w, w.sum(axis=0)])
        yield pd.DataFrame({"at": range(total.size), "total": total.ravel()})

    found = fit.mapInPandas(partial, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
    total = np.zeros((width + 1) * width)
    for r in found:
        total[r["at"]] = r["total"] / n if n else 0.0
    total = total.reshape(width + 1, width)
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(width)).max(initial=0.0))
