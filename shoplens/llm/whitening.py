"""Whitening of vectors: decorrelated components of unit variance, from an exact covariance.

The covariance of two dimensions follows from variances alone:
``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``. The components are whole
numbers, so the sums of squares behind these variances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Components whose share of the variance is less can't be told from rounding errors.
LEAST_SHARE = 1e-10
# Rows that are squared at a time.
SLICE = 2048


class Whitening(NamedTuple):
    """What turns a vector into whitened components, strongest first."""

    n: int
    sums: list[int]
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``id, vector`` with every component times ``scale``, rounded down."""
    return rows.select("id", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _fits(largest: int) -> bool:
    return largest < 2**63


def dimension_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and exact sum of each dimension; each task passes on one row per dimension."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums = 0, []
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["vector"].to_numpy())
                exact = rows if _fits(int(np.abs(rows).max()) * len(rows)) else rows.astype(object)
                n, sums = n + len(rows), [int(s) + old for s, old in zip(exact.sum(axis=0), sums or [0] * rows.shape[1])]
        if n:
            yield pd.DataFrame({"i": range(len(sums)), "n": n, "s": [str(s) for s in sums]})

    parts = vectors.select("vector").mapInPandas(add, "i int, n long, s string")
    total = F.sum(F.col("s").cast("decimal(38,0)")).alias("s")
    sums = parts.groupBy("i").agg(F.sum("n").alias("n"), total).orderBy("i").collect()
    return (sums[0]["n"] if sums else 0), [int(r["s"]) for r in sums]


def squared_sums(vectors: DataFrame, centre: list[int]) -> dict[tuple[int, int], int]:
    """Exact sum of ``(a + b) ** 2`` for every pair of dimensions, and of ``a ** 2`` under ``(a, a)``, around ``centre``.

    Each task adds up its rows and passes on one row per dimension.
    """
    size = len(centre)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [[0] * (size - i) for i in range(size)]
        for batch in batches:
            every = np.stack(batch["vector"].to_numpy()) - np.array(centre)
            for start in range(0, len(every), SLICE):
                rows = np.ascontiguousarray(every[start : start + SLICE].T)
                if not _fits(4 * int(np.abs(rows).max()) ** 2 * SLICE):
                    rows = rows.astype(object)
                for i in range(size):
                    pairs = rows[i:] + rows[i]
                    pairs[0] = rows[i]
                    for j, s in enumerate((pairs * pairs).sum(axis=1)):
                        sums[i][j] += int(s)
        yield pd.DataFrame({"i": range(size), "sums": [[str(s) for s in row] for row in sums]})

    parts = vectors.select("vector").mapInPandas(add, "i int, sums array<string>")
    added = (
        parts.select("i", F.posexplode("sums").alias("j", "s"))
        .groupBy("i", "j").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s"))
    )
    return {(r["i"], r["i"] + r["j"]): int(r["s"]) for r in added.collect()}


def covariance(n: int, centred_sums: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """Covariance matrix, each entry the nearest double to its exact value."""
    size = len(centred_sums)

    def spread(i: int, j: int) -> int:
        """``n ** 2`` times the variance of dimension i, or of the sum of dimensions i and j."""
        s = centred_sums[i] + (centred_sums[j] if i != j else 0)
        return n * squares[i, j] - s * s

    alone = [spread(i, i) for i in range(size)]
    found = np.empty((size, size))
    for i in range(size):
        found[i, i] = alone[i] / (n * n)
        for j in range(i + 1, size):
            found[i, j] = found[j, i] = (spread(i, j) - alone[i] - alone[j]) / (2 * n * n)
    return found


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Learn up to ``components`` components from ``vector``, an array of whole numbers, all of one length.

    Squares are added up around the rounded mean, which keeps them small. The
    driver receives one number per pair of dimensions. Components without
    variance are left out; without vectors there are none.
    """
    n, sums = dimension_sums(vectors)
    if not n:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    centre = [(2 * s + n) // (2 * n) for s in sums]
    spread = covariance(n, [s - n * c for s, c in zip(sums, centre)], squared_sums(vectors, centre))
    variances, directions = np.linalg.eigh(spread)
    total = float(np.trace(spread))
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > LEAST_SHARE * total]
    mean = np.array([s / n for s in sums])
    return Whitening(n, sums, mean, directions[:, order], variances[order], total)


def project(vectors: np.ndarray, whitening: Whitening) -> np.ndarray:
    return (vectors - whitening.mean) @ whitening.components / np.sqrt(whitening.variances)


def deviations(vectors: np.ndarray, whitening: Whitening) -> list[Decimal]:
    """Exact sum over the dimensions of ``(n * x - sum) ** 2`` for each vector."""
    largest = whitening.n * int(np.abs(vectors).max()) + max(map(abs, whitening.sums))
    exact = vectors if _fits(largest**2 * vectors.shape[1]) else vectors.astype(object)
    apart = exact * whitening.n - np.array(whitening.sums, dtype=exact.dtype)
    return [Decimal(int(d)) for d in (apart * apart).sum(axis=1)]


def whiten(rows: DataFrame, whitening: Whitening) -> DataFrame:
    """``id, deviation, whitened`` of ``rows`` (``id, vector``).

    ``whitened`` holds the components of each vector, strongest first, and
    ``deviation`` its squared distance from the mean times ``n ** 2``, exactly.
    """

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["vector"].to_numpy())
                yield pd.DataFrame(
                    {
                        "id": batch["id"], "deviation": deviations(vectors, whitening),
                        "whitened": list(project(vectors, whitening)),
                    }
                )

    return rows.select("id", "vector").mapInPandas(apply, "id long, deviation decimal(38,0), whitened array<double>")


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """Largest difference between the covariance of the whitened ``vectors`` and the identity matrix."""
    size = len(whitening.variances)
    if not size:
        return 0.0

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                found = project(np.stack(batch["vector"].to_numpy()), whitening)
                products += found.T @ found
        yield pd.DataFrame({"place": range(size * size), "product": products.ravel()})

    parts = vectors.select("vector").mapInPandas(add, "place int, product double")
    sums = {r["place"]: r["s"] for r in parts.groupBy("place").agg(F.sum("product").alias("s")).collect()}
    found = np.array([sums[i] for i in range(size * size)]).reshape(size, size) / whitening.n
    return float(np.abs(found - np.eye(size)).max())
