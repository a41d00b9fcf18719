"""Kernel density and LOESS against direct NumPy evaluation on small made-up rows."""

import math

import numpy as np
import pytest

from ridelens.operators.density import kernel_density
from ridelens.functions.distributions import t_critical
from ridelens.operators.loess import loess_bands, loess_grid


def test_kernel_density_matches_direct_sum(spark):
    rng = np.random.default_rng(11)
    a = rng.integers(0, 40, size=80).astype(float)
    b = rng.integers(20, 90, size=60).astype(float)
    rows = [("a", float(v)) for v in a] + [("b", float(v)) for v in b] + [("b", None)]
    df = spark.createDataFrame(rows, "t string, v double")
    got = {(r["t"], r["point"]): r for r in kernel_density(df, "t", "v", 64).collect()}
    lo, hi = min(a.min(), b.min()), max(a.max(), b.max())
    grid = np.linspace(lo, hi, 64)
    for name, vals in (("a", a), ("b", b)):
        n = len(vals)
        iqr = np.percentile(vals, 75) - np.percentile(vals, 25)
        h = 0.9 * min(vals.std(ddof=1), iqr / 1.34) * n ** -0.2
        dens = np.exp(-0.5 * ((grid[:, None] - vals[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
        assert [got[(name, p + 1)]["density"] for p in range(64)] == pytest.approx(list(dens), rel=1e-9)
        assert got[(name, 1)]["bandwidth"] == pytest.approx(h, rel=1e-12)
        assert [got[(name, p + 1)]["x"] for p in range(64)] == pytest.approx(list(grid), rel=1e-12)


def brute_loess(x, y, points, span):
    grid = np.linspace(x.min(), x.max(), points)
    q = int(math.floor(span * len(x)))
    fits = []
    for x0 in grid:
        d = np.abs(x - x0)
        h = np.sort(d)[q - 1]
        w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
        a = np.column_stack([np.ones_like(x), x - x0, (x - x0) ** 2])
        sw = np.sqrt(w)
        beta = np.linalg.lstsq(a * sw[:, None], y * sw, rcond=None)[0]
        fits.append(beta[0])
    return grid, np.array(fits)


def test_loess_matches_direct_fit(spark):
    rng = np.random.default_rng(5)
    x1 = rng.integers(0, 30, size=70).astype(float)
    y1 = np.sin(x1 / 5) * 10 + rng.normal(size=70)
    x2 = rng.normal(size=50) * 100
    y2 = 0.01 * x2 ** 2 + rng.normal(size=50)
    rows = ([("ties", float(a), float(b)) for a, b in zip(x1, y1)]
            + [("smooth", float(a), float(b)) for a, b in zip(x2, y2)] + [("smooth", None, 1.0)])
    df = spark.createDataFrame(rows, "trend string, x double, y double")
    got = {(r["trend"], r["point"]): r for r in loess_grid(df, "trend", "x", "y", 20, 0.75).collect()}
    for name, x, y in (("ties", x1, y1), ("smooth", x2, y2)):
        grid, fits = brute_loess(x, y, 20, 0.75)
        assert [got[(name, p + 1)]["fit"] for p in range(20)] == pytest.approx(list(fits), rel=1e-6, abs=1e-6)
        assert got[(name, 1)]["n"] == len(x)


def brute_bands(x, y, points, span):
    """Fit, lower and upper bound from the full matrix of smoother weights."""
    grid = np.linspace(x.min(), x.max(), points)
    q = int(math.floor(span * len(x)))

    def weights(x0):
        d = np.abs(x - x0)
        h = np.sort(d)[q - 1]
        w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
        a = np.column_stack([np.ones_like(x), (x - x0) / h, ((x - x0) / h) ** 2])
        return np.linalg.pinv((a * w[:, None]).T @ a, rcond=1e-12)[0] @ (a * w[:, None]).T

    smoother = np.array([weights(v) for v in x])
    freedom = len(x) - 2 * np.trace(smoother) + (smoother ** 2).sum()
    variance = ((y - smoother @ y) ** 2).sum() / freedom
    at_grid = np.array([weights(v) for v in grid])
    half = t_critical(0.95, freedom) * np.sqrt(variance * (at_grid ** 2).sum(axis=1))
    return at_grid @ y, at_grid @ y - half, at_grid @ y + half


@pytest.mark.parametrize("size", [60, 5000])
def test_bands_match_the_full_smoother(spark, size):
    rng = np.random.default_rng(size)
    few = rng.integers(0, 25, size=size).astype(float)
    skewed = rng.lognormal(0, 1.2, size=size) * 100
    trends = {"few values": (few, np.sqrt(few) + rng.normal(size=size)), "skewed": (skewed, np.log(skewed) * 9 + rng.normal(size=size))}
    rows = [(t, float(a), float(b)) for t, (x, y) in trends.items() for a, b in zip(x, y)]
    rows += [("pair", 1.0, 2.0), ("pair", 2.0, 3.0), ("pair", None, 1.0), ("flat", 5.0, 1.0), ("flat", 5.0, 2.0)]
    got = loess_bands(spark.createDataFrame(rows, "trend string, x double, y double"), "trend", "x", "y", 40).toPandas()
    for name, (x, y) in trends.items():
        mine = got[got.trend == name].sort_values("point")
        fit, lower, upper = brute_bands(x, y, 40, 0.75)
        for column, want in (("fit", fit), ("lower", lower), ("upper", upper)):
            assert np.abs(mine[column].to_numpy() - want).max() < 0.02 * (upper - lower).min()
    assert got[got.trend.isin(["pair", "flat"])][["fit", "lower", "upper"]].isna().all(axis=None)


def test_critical_values_of_student_t():
    assert [round(t_critical(0.95, df), 3) for df in (1, 5, 30.5, 1e6)] == [12.706, 2.571, 2.041, 1.96]
