"""Local quadratic regression (tricube weights) evaluated on a grid, with confidence bands.

For a point x0 the neighbourhood radius h is the distance to the q-th nearest
x, q = floor(span * n).  The q nearest values of a sorted sample are always q
consecutive ones, so h is the smallest, over all runs of q consecutive sorted
values, of the run's larger distance to x0.  Runs come from one global sort and
an equi-join of each position with the position q - 1 further on.

A fit at x0 is a weighted sum of the observed y.  Those weights, and the sum of
their squares that a confidence band needs, follow from a few moments around
x0.  Every partition sums them for all points at once with NumPy, and only the
sums (a few numbers per point) reach the Spark driver.

The variance around a trend takes the fit at every observed x.  It is worked out
at ``KNOTS`` observations evenly spaced in rank and as many values evenly spaced
in x, and read off in between.  A sample of no more than ``KNOTS`` observations
is thus evaluated at each of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.distributions import t_critical
from ridelens.operators.order import with_position

KNOTS = 1024
#: Rows times points that one NumPy array holds.
_CELLS = 1 << 20
_MOMENTS = (*[f"s{k}" for k in range(5)], *[f"t{k}" for k in range(3)], *[f"r{k}" for k in range(5)], "distinct_x")

_Points = dict[str, np.ndarray]


@dataclass
class _Sample:
    """Size of one trend's sample, where it starts in the common order, its neighbourhood size and its range."""

    n: int
    start: int
    nearest: int
    lo: float
    hi: float


@dataclass
class _LocalFits:
    """At every point of a trend: the fit, the weight of an observation there in it, and the sum of squared weights."""

    x: np.ndarray
    fit: np.ndarray
    own: np.ndarray
    squares: np.ndarray
    distinct_x: np.ndarray


def _samples(values: DataFrame, span: float) -> dict[str, _Sample]:
    stats = values.groupBy("_t").agg(F.count(F.lit(1)).alias("n"), F.min("_x").alias("lo"), F.max("_x").alias("hi"))
    out, start = {}, 0
    for row in sorted(stats.collect(), key=lambda r: r["_t"]):
        out[row["_t"]] = _Sample(row["n"], start, math.floor(span * row["n"]), row["lo"], row["hi"])
        start += row["n"]
    return out


def _per_trend(samples: dict[str, _Sample], attribute: str):
    pairs = [c for trend, sample in samples.items() for c in (F.lit(trend), F.lit(getattr(sample, attribute)))]
    return F.element_at(F.create_map(*pairs), F.col("_t"))


def _in_order(values: DataFrame, samples: dict[str, _Sample]) -> DataFrame:
    """Observations with their position ``_i`` (from 1) by x within the trend."""
    # Sorted by y as well, so that many equal x do not all fall into one partition.
    positioned = with_position(values, [F.col("_t").asc(), F.col("_x").asc(), F.col("_y").asc()], "_gpos")
    return positioned.select("_t", "_x", (F.col("_gpos") - _per_trend(samples, "start")).alias("_i"))


def _knots(ordered: DataFrame, samples: dict[str, _Sample]) -> _Points:
    ranks = [(t, int(i)) for t, s in samples.items() for i in np.unique(np.linspace(1, s.n, KNOTS).round())]
    wanted = ordered.sparkSession.createDataFrame(ranks, "_t string, _i long")
    out: dict[str, list[float]] = {t: [] for t in samples}
    for row in ordered.join(F.broadcast(wanted), ["_t", "_i"]).select("_t", "_x").distinct().collect():
        out[row["_t"]].append(row["_x"])
    return {t: np.concatenate([out[t], np.linspace(s.lo, s.hi, KNOTS)]) for t, s in samples.items()}


def _over_points(rows: DataFrame, columns: list[str], points: _Points, names: tuple[str, ...], start: float,
                 measure: Callable[..., np.ndarray], combine: np.ufunc) -> dict[str, np.ndarray]:
    """Combine ``measure(trend, x0, *columns)`` over all rows: an array of names by points per trend.

    ``measure`` gets columns of row values and returns names x points, already
    combined over the rows it was given.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            trends = np.asarray(batch.column("_t").to_pylist(), dtype=object)
            values = [batch.column(c).to_numpy(zero_copy_only=False) for c in columns]
            for trend in set(trends.tolist()):
                mine, x0 = np.flatnonzero(trends == trend), points[trend]
                total = totals.setdefault(trend, np.full((len(names), len(x0)), start))
                step = max(1, _CELLS // len(x0))
                for at in range(0, len(mine), step):
                    combine(total, measure(trend, x0, *[v[mine[at:at + step], None] for v in values]), out=total)
        for trend, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([trend] * total.shape[1]), pa.array(np.arange(total.shape[1])), *map(pa.array, total)],
                names=["_t", "_p", *names])

    together = F.sum if combine is np.add else F.min
    parts = rows.select("_t", *columns).mapInArrow(partial, f"_t string, _p long, {', '.join(f'{n} double' for n in names)}")
    out = {t: np.full((len(names), len(x0)), start) for t, x0 in points.items()}
    for row in parts.groupBy("_t", "_p").agg(*[together(n).alias(n) for n in names]).collect():
        out[row["_t"]][:, row["_p"]] = row[2:]
    return out


def _radii(ordered: DataFrame, samples: dict[str, _Sample], points: _Points) -> dict[str, np.ndarray]:
    nearest = _per_trend(samples, "nearest")
    runs = (ordered.select("_t", "_i", F.col("_x").alias("_x_lo"))
            .join(ordered.select("_t", (F.col("_i") - nearest + 1).alias("_i"), F.col("_x").alias("_x_hi")), ["_t", "_i"])
            .where(nearest >= 1))

    def reach(trend: str, x0: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        return np.maximum(np.abs(x0 - lo), np.abs(hi - x0)).min(axis=0, keepdims=True)

    found = _over_points(runs, ["_x_lo", "_x_hi"], points, ("radius",), math.inf, reach, np.minimum)
    return {trend: radius[0] for trend, radius in found.items()}


def _local_fits(values: DataFrame, ordered: DataFrame, samples: dict[str, _Sample], points: _Points) -> dict[str, _LocalFits]:
    """Weighted quadratic fits at all ``points``; a fit is NaN where no observation has weight."""
    radius = _radii(ordered, samples, points)

    def moments(trend: str, x0: np.ndarray, x: np.ndarray, count: np.ndarray, y_sum: np.ndarray) -> np.ndarray:
        h = np.where(np.isfinite(radius[trend]) & (radius[trend] > 0), radius[trend], np.nan)
        u = (x - x0) / h
        w = np.where(np.abs(u) < 1, (1 - np.abs(u) ** 3) ** 3, 0.0)
        u = np.where(w > 0, u, 0.0)
        powers = [np.ones_like(u), u, u * u, u ** 3, u ** 4]
        return np.array([*[(count * w * p).sum(axis=0) for p in powers], *[(y_sum * w * p).sum(axis=0) for p in powers[:3]],
                         *[(count * w * w * p).sum(axis=0) for p in powers], (w > 0).sum(axis=0)])

    by_x = values.groupBy("_t", "_x").agg(F.count(F.lit(1)).cast("double").alias("_c"), F.sum("_y").alias("_sy"))
    sums = _over_points(by_x, ["_x", "_c", "_sy"], points, _MOMENTS, 0.0, moments, np.add)
    out = {}
    for trend, m in sums.items():
        s, t, r, distinct_x = m[:5].T, m[5:8].T, m[8:13].T, m[13]
        # Weights of an observation at distance u in the fit are w * (a0 + a1 u + a2 u^2).
        a = np.linalg.pinv(s[:, [[0, 1, 2], [1, 2, 3], [2, 3, 4]]], rcond=1e-12, hermitian=True)[:, 0]
        a0, a1, a2 = a.T
        squares = (a0 * a0 * r[:, 0] + 2 * a0 * a1 * r[:, 1] + (a1 * a1 + 2 * a0 * a2) * r[:, 2]
                   + 2 * a1 * a2 * r[:, 3] + a2 * a2 * r[:, 4])
        fit = np.where(s[:, 0] > 0, (a * t).sum(axis=1), np.nan)
        out[trend] = _LocalFits(points[trend], fit, a0, squares, distinct_x)
    return out


def _observations(df: DataFrame, trend: str, x: str, y: str) -> DataFrame:
    return (df.select(F.col(trend).alias("_t"), F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
            .where(F.col("_x").isNotNull() & F.col("_y").isNotNull()))


def _number(value: float) -> float | None:
    return float(value) if math.isfinite(value) else None


def loess_grid(df: DataFrame, trend: str, x: str, y: str, points: int = 80, span: float = 0.75) -> DataFrame:
    """Rows (trend, point, x, fit, n) for each trend of a long (trend, x, y) table."""
    values = _observations(df, trend, x, y)
    samples = _samples(values, span)
    rows = []
    if samples:
        grid = {t: np.linspace(s.lo, s.hi, points) for t, s in samples.items()}
        fits = _local_fits(values, _in_order(values, samples), samples, grid)
        rows = [(t, p + 1, float(f.x[p]), _number(f.fit[p]), samples[t].n) for t, f in fits.items() for p in range(points)]
    return df.sparkSession.createDataFrame(rows, "trend string, point int, x double, fit double, n bigint")


def loess_bands(df: DataFrame, trend: str, x: str, y: str, points: int = 80, span: float = 0.75,
                confidence: float = 0.95) -> DataFrame:
    """As :func:`loess_grid`, with the confidence band of every fit.

    The band is ``t * sqrt(variance * sum of squared weights)`` to both sides.  The
    variance is the residual sum of squares over its degrees of freedom,
    ``n - 2 * sum of own weights + sum of squared weights``, and t the quantile of
    Student's distribution with as many.  A fit needs three distinct x with weight;
    without one at every observation a trend has no band.
    """
    values = _observations(df, trend, x, y)
    samples = _samples(values, span)
    schema = "trend string, point int, x double, fit double, lower double, upper double, n bigint"
    if not samples:
        return df.sparkSession.createDataFrame([], schema)
    ordered = _in_order(values, samples)
    knots = _knots(ordered, samples)
    grid = {t: np.linspace(s.lo, s.hi, points) for t, s in samples.items()}
    everywhere = {t: np.unique(np.concatenate([knots[t], grid[t]])) for t in samples}
    fits = _local_fits(values, ordered, samples, everywhere)
    for f in fits.values():
        f.fit[f.distinct_x < 3] = np.nan

    def residuals(trend: str, _: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        f = fits[trend]
        fit, own, squares = (np.interp(x, f.x, v) for v in (f.fit, f.own, f.squares))
        return np.array([((y - fit) ** 2).sum(axis=0), own.sum(axis=0), squares.sum(axis=0)])

    one = {t: np.zeros(1) for t in samples}
    totals = _over_points(values, ["_x", "_y"], one, ("rss", "own", "squares"), 0.0, residuals, np.add)
    rows = []
    for t, s in samples.items():
        rss, own, squares = totals[t][:, 0]
        freedom = s.n - 2 * own + squares
        known = math.isfinite(rss) and freedom > 0
        reach = t_critical(confidence, freedom) * math.sqrt(rss / freedom) if known else math.nan
        f = fits[t]
        for p, at in enumerate(np.searchsorted(f.x, grid[t])):
            half = reach * math.sqrt(max(f.squares[at], 0.0))
            rows.append((t, p + 1, float(f.x[at]), _number(f.fit[at]), _number(f.fit[at] - half), _number(f.fit[at] + half), s.n))
    return df.sparkSession.createDataFrame(rows, schema)
