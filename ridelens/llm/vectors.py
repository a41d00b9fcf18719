"""Shared steps of the vector operators: which vectors count, and k-means on the unit sphere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a non-null, non-zero vector whose components are all finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def plain_doubles(vector: Column) -> Column:
    """The vector in double precision, with negative zeros made positive so that equal vectors hash alike."""
    return F.transform(vector, lambda x: x.cast("double") + F.lit(0.0))


def as_matrix(column) -> np.ndarray:
    """Stack a pandas column of equally long vectors in double precision."""
    return np.stack(column.to_numpy()).astype(np.float64)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, without overflow or underflow on the way."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sample_vectors(vectors: DataFrame, column: str, total: int, size: int, seed: int = 11) -> np.ndarray:
    """About ``size`` random rows of ``vectors`` (which has ``total`` rows), brought to the driver."""
    fraction = min(1.0, size / max(total, 1))
    chosen = vectors if fraction == 1.0 else vectors.where(F.rand(seed) < fraction)
    rows = [row[0] for row in chosen.select(column).collect()]
    return np.array(sorted(rows), dtype=np.float64)


def spherical_k_means(points: np.ndarray, k: int, rounds: int = 8, seed: int = 11) -> np.ndarray:
    """Centres of at most ``k`` clusters of unit vectors by cosine; empty clusters restart at the worst fits."""
    random = np.random.default_rng(seed)
    k = min(k, len(points))
    centres = points[random.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        cosine = points @ centres.T
        nearest = cosine.argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        lengths = np.linalg.norm(sums, axis=1)
        empty = lengths < 1e-12
        if empty.any():
            sums[empty] = points[np.argsort(cosine.max(axis=1), kind="stable")[:empty.sum()]]
            lengths[empty] = np.linalg.norm(sums[empty], axis=1)
        centres = sums / lengths[:, None]
    return centres
