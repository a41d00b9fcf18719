"""Tail probabilities for the tests, evaluated on aggregated moments.

Spark reduces the rows to a few sufficient statistics; these functions turn
those statistics into p-values and critical values.  They follow the textbook
definitions: the regularised incomplete beta function by its continued
fraction, Student t and F tails through it, and the studentized range
distribution by numerical integration.
"""

from __future__ import annotations

import math

import numpy as np

_EPS = 1e-15
_TINY = 1e-300


def _beta_continued_fraction(x: float, a: float, b: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def regularized_beta(x: float, a: float, b: float) -> float:
    """I_x(a, b) for 0 <= x <= 1 and a, b > 0."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(x, a, b) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(1.0 - x, b, a) / b


def _finite(*values) -> bool:
    return all(v is not None and not (isinstance(v, float) and math.isnan(v)) for v in values)


def t_two_sided_p(t: float | None, df: float | None) -> float | None:
    """P(|T| >= |t|) for Student t with ``df`` degrees of freedom."""
    if not _finite(t, df) or df <= 0:
        return None
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / (df + t * t), df / 2.0, 0.5)


def t_critical(confidence: float, df: float) -> float:
    """The t with P(|T| <= t) = ``confidence`` for Student t with ``df`` degrees of freedom."""
    low, high = 0.0, 1.0
    while t_two_sided_p(high, df) > 1.0 - confidence:
        low, high = high, 2.0 * high
    for _ in range(60):
        middle = (low + high) / 2.0
        low, high = (middle, high) if t_two_sided_p(middle, df) > 1.0 - confidence else (low, middle)
    return high


def f_upper_p(f: float | None, df1: float | None, df2: float | None) -> float | None:
    """P(F >= f) for the F distribution with (df1, df2) degrees of freedom."""
    if not _finite(f, df1, df2) or df1 <= 0 or df2 <= 0:
        return None
    if math.isinf(f):
        return 0.0
    if f <= 0:
        return 1.0
    return regularized_beta(df2 / (df2 + df1 * f), df2 / 2.0, df1 / 2.0)


_erfc = np.frompyfunc(math.erfc, 1, 1)


def normal_cdf(z: np.ndarray) -> np.ndarray:
    return 0.5 * _erfc(-np.asarray(z, dtype=float) / math.sqrt(2.0)).astype(float)


def _gauss_legendre(lo: float, hi: float, n: int) -> tuple[np.ndarray, np.ndarray]:
    nodes, weights = np.polynomial.legendre.leggauss(n)
    half = (hi - lo) / 2.0
    return lo + half * (nodes + 1.0), weights * half


def _range_cdf_given_scale(w: np.ndarray, k: int, z: np.ndarray, zw: np.ndarray, phi_z: np.ndarray,
                           cdf_z: np.ndarray) -> np.ndarray:
    """P(range of k standard normals <= w) for each w."""
    inner = np.clip(cdf_z[None, :] - normal_cdf(z[None, :] - w[:, None]), 0.0, 1.0)
    return k * (inner ** (k - 1) * (phi_z * zw)[None, :]).sum(axis=1)


def studentized_range_cdf(q: float, k: int, df: float) -> float:
    """P(Q <= q) for the studentized range of ``k`` means with ``df`` degrees of freedom."""
    if q <= 0:
        return 0.0
    z, zw = _gauss_legendre(-8.5, 8.5, 240)
    phi_z = np.exp(-0.5 * z * z) / math.sqrt(2.0 * math.pi)
    cdf_z = normal_cdf(z)
    if df is None or math.isinf(df):
        return float(min(1.0, _range_cdf_given_scale(np.array([q]), k, z, zw, phi_z, cdf_z)[0]))
    spread = math.sqrt(1.0 / (2.0 * df))
    # The scale is 1 + u.  Its density is written in u and normalised by the same
    # quadrature, so no large terms cancel however many degrees of freedom there are.
    lo, hi = max(1e-9 - 1.0, -14.0 * spread), 14.0 * spread + (6.0 / df if df < 10 else 0.0)
    u, uw = _gauss_legendre(lo, hi, 240)
    log_density = df * (np.log1p(u) - u - u * u / 2.0) - np.log1p(u)
    weights = np.exp(log_density - log_density.max()) * uw
    values = _range_cdf_given_scale(q * (1.0 + u), k, z, zw, phi_z, cdf_z)
    return float(min(1.0, max(0.0, (values * weights).sum() / weights.sum())))


def studentized_range_upper_p(q: float | None, k: int, df: float) -> float | None:
    """P(Q >= q)."""
    if not _finite(q):
        return None
    return max(0.0, 1.0 - studentized_range_cdf(q, k, df))


def studentized_range_quantile(p: float, k: int, df: float, tol: float = 1e-10) -> float:
    """q with P(Q <= q) = p, by the Illinois variant of regula falsi."""
    lo, hi = 0.0, 8.0
    f_lo = -p
    f_hi = studentized_range_cdf(hi, k, df) - p
    while f_hi < 0:
        lo, f_lo = hi, f_hi
        hi *= 2.0
        f_hi = studentized_range_cdf(hi, k, df) - p
    side = 0
    mid = hi
    for _ in range(100):
        mid = (lo * f_hi - hi * f_lo) / (f_hi - f_lo)
        f_mid = studentized_range_cdf(mid, k, df) - p
        if abs(f_mid) < tol or hi - lo < tol:
            break
        if f_mid * f_hi > 0:
            hi, f_hi = mid, f_mid
            if side == -1:
                f_lo /= 2.0
            side = -1
        else:
            lo, f_lo = mid, f_mid
            if side == 1:
                f_hi /= 2.0
            side = 1
    return mid
