"""Ordinary least squares from distributed cross-products.

A fit needs only the cross-products of its design columns.  Spark computes
them in two passes over the rows: the mean and standard deviation of each
column, then the sums of products of the standardised columns (optionally
per group, such as a cross-validation fold).  Any model whose terms are a
subset of the aggregated ones is then solved on the Spark driver from a
small matrix, so a ladder of models, a backward elimination or all folds of
a cross-validation share one pass.  Columns are tested for aliasing in
term order (as a pivoting QR would) and aliased terms are reported as null.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.distributions import f_upper_p, t_two_sided_p

INTERCEPT = "(intercept)"
_ALIAS_TOL = 1e-9


@dataclass(frozen=True)
class Term:
    """A design column: its name, its expression and the model effect it belongs to."""

    name: str
    expr: Column = field(compare=False, hash=False)
    effect: str = ""
    columns: tuple[str, ...] = ()

    @property
    def order(self) -> int:
        return max(1, len(self.columns))


def numeric(column: str) -> Term:
    return Term(column, F.col(column).cast("double"), column, (column,))


def product(*columns: str) -> Term:
    expr = F.lit(1.0)
    for c in columns:
        expr = expr * F.col(c).cast("double")
    name = ":".join(columns)
    return Term(name, expr, name, tuple(columns))


def interaction(*columns: str) -> list[Term]:
    """All main effects and all products of two or more of ``columns``."""
    terms = []
    for k in range(1, len(columns) + 1):
        for combo in itertools.combinations(columns, k):
            terms.append(numeric(combo[0]) if k == 1 else product(*combo))
    return terms


def indicators(factor: str, levels: Sequence[str]) -> list[Term]:
    """Indicator terms 'factor=L' for every level after the first (the baseline).

    A row whose level is missing or not among ``levels`` gets null indicators.
    """
    known = F.col(factor).isin(*levels) if levels else F.lit(False)
    return [Term(f"{factor}={lv}", F.when(known, (F.col(factor) == F.lit(lv)).cast("double")), factor, (factor,))
            for lv in list(levels)[1:]]


def ordered_terms(terms: Iterable[Term]) -> list[Term]:
    """Main effects first, then two-way products, and so on; duplicates removed."""
    seen, unique = set(), []
    for t in terms:
        if t.name not in seen:
            seen.add(t.name)
            unique.append(t)
    return sorted(unique, key=lambda t: t.order)


@dataclass
class Moments:
    """Cross-products of standardised design columns (intercept first) and the centred response."""

    names: list[str]
    mean: np.ndarray
    scale: np.ndarray
    y_mean: float
    n: float
    zz: np.ndarray
    zy: np.ndarray
    yy: float

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.names, self.mean, self.scale, self.y_mean, self.n - other.n,
                       self.zz - other.zz, self.zy - other.zy, self.yy - other.yy)


def _standardise(df: DataFrame, response: str, terms: Sequence[Term]):
    aggs = [F.count(F.lit(1)).alias("_n"), F.avg(F.col(response).cast("double")).alias("_ym")]
    for i, t in enumerate(terms):
        aggs += [F.avg(t.expr).alias(f"_m{i}"), F.stddev_samp(t.expr).alias(f"_s{i}")]
    row = df.agg(*aggs).first()
    mean = np.array([row[f"_m{i}"] or 0.0 for i in range(len(terms))], dtype=float)
    scale = np.array([row[f"_s{i}"] or 0.0 for i in range(len(terms))], dtype=float)
    scale = np.where(scale > 0, scale, 1.0)
    return row["_n"], row["_ym"], mean, scale


def moments(df: DataFrame, response: str, terms: Sequence[Term], group: Column | None = None,
            ) -> tuple[Moments, dict[object, Moments]]:
    """Total moments and, with ``group``, moments per group value, from two passes over ``df``."""
    terms = list(terms)
    n, y_mean, mean, scale = _standardise(df, response, terms)
    names = [INTERCEPT] + [t.name for t in terms]
    p = len(names)
    empty = Moments(names, mean, scale, y_mean or 0.0, 0.0, np.zeros((p, p)), np.zeros(p), 0.0)
    if not n:
        return empty, {}
    z = [F.lit(1.0)] + [(t.expr - F.lit(float(mean[i]))) / F.lit(float(scale[i])) for i, t in enumerate(terms)]
    yc = F.col(response).cast("double") - F.lit(float(y_mean))
    staged = df.select(*([group.alias("_grp")] if group is not None else []),
                       *[c.alias(f"_z{i}") for i, c in enumerate(z)], yc.alias("_yc"))
    aggs = [F.count(F.lit(1)).alias("_n"), F.sum(F.col("_yc") * F.col("_yc")).alias("_yy")]
    for i in range(p):
        aggs.append(F.sum(F.col(f"_z{i}") * F.col("_yc")).alias(f"_zy{i}"))
        for j in range(i, p):
            aggs.append(F.sum(F.col(f"_z{i}") * F.col(f"_z{j}")).alias(f"_zz{i}_{j}"))
    rows = staged.groupBy("_grp").agg(*aggs).collect() if group is not None else [staged.agg(*aggs).first()]

    def to_moments(r) -> Moments:
        zz = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                zz[i, j] = zz[j, i] = r[f"_zz{i}_{j}"] or 0.0
        zy = np.array([r[f"_zy{i}"] or 0.0 for i in range(p)])
        return Moments(names, mean, scale, float(y_mean), float(r["_n"]), zz, zy, float(r["_yy"] or 0.0))

    parts = [to_moments(r) for r in rows]
    if group is None:
        return parts[0], {}
    total = empty
    for part in parts:
        total = Moments(names, mean, scale, float(y_mean), total.n + part.n, total.zz + part.zz,
                        total.zy + part.zy, total.yy + part.yy)
    return total, {r["_grp"]: m for r, m in zip(rows, parts)}


@dataclass
class Fit:
    """A least-squares fit: coefficients on the original scale and fit statistics."""

    names: list[str]
    estimate: list[float | None]
    std_error: list[float | None]
    n: int
    p: int
    rss: float
    tss: float
    y_mean: float
    mean_fitted: float | None = None

    @property
    def df_residual(self) -> int:
        return self.n - self.p

    @property
    def sigma(self) -> float | None:
        return math.sqrt(self.rss / self.df_residual) if self.df_residual > 0 else None

    @property
    def r_squared(self) -> float | None:
        return 1.0 - self.rss / self.tss if self.tss > 0 else None

    @property
    def adj_r_squared(self) -> float | None:
        r2 = self.r_squared
        if r2 is None or self.df_residual <= 0:
            return None
        return 1.0 - (1.0 - r2) * (self.n - 1) / self.df_residual

    @property
    def f_value(self) -> float | None:
        r2 = self.r_squared
        if r2 is None or self.p <= 1 or self.df_residual <= 0:
            return None
        if r2 >= 1.0:
            return math.inf
        return (r2 / (self.p - 1)) / ((1.0 - r2) / self.df_residual)

    @property
    def f_p_value(self) -> float | None:
        return f_upper_p(self.f_value, self.p - 1, self.df_residual)

    def coefficient_rows(self) -> list[tuple]:
        """(term, estimate, std_error, t_value, p_value) per term, null for aliased terms."""
        rows = []
        for name, est, se in zip(self.names, self.estimate, self.std_error):
            if est is None:
                rows.append((name, None, None, None, None))
                continue
            t = est / se if se not in (None, 0.0) else None
            rows.append((name, est, se, t, t_two_sided_p(t, self.df_residual)))
        return rows

    def coefficient(self, name: str) -> float | None:
        return self.estimate[self.names.index(name)]

    def p_value(self, name: str) -> float | None:
        for row in self.coefficient_rows():
            if row[0] == name:
                return row[4]
        return None

    def prediction(self, terms: Sequence[Term]) -> Column:
        """Fitted value as a column expression; null if any predictor is null or nothing could be fitted.

        Aliased terms add nothing, but a null in one of them still voids the prediction.
        """
        if self.estimate[0] is None:
            return F.lit(None).cast("double")
        by_name = {t.name: t for t in terms}
        expr = F.lit(self.estimate[0])
        for name, est in zip(self.names[1:], self.estimate[1:]):
            expr = expr + F.lit(est or 0.0) * by_name[name].expr
        return expr


def _select(m: Moments, names: Sequence[str]) -> tuple[list[int], Moments]:
    idx = [m.names.index(INTERCEPT)] + [m.names.index(nm) for nm in names if nm != INTERCEPT]
    return idx, m


def solve(m: Moments, names: Sequence[str], holdout: Moments | None = None) -> tuple[Fit, float | None]:
    """Fit the model with ``names`` (intercept implied) from ``m``.

    With ``holdout`` (moments of rows left out of ``m``) also return the
    residual sum of squares of the fit on those rows.
    """
    idx, _ = _select(m, names)
    kept: list[int] = []
    for j in idx:
        cand = kept + [j]
        a = m.zz[np.ix_(cand, cand)]
        diag = m.zz[j, j]
        if diag <= 0:
            continue
        if kept:
            a_kk = m.zz[np.ix_(kept, kept)]
            a_kj = m.zz[kept, j]
            resid = diag - a_kj @ np.linalg.solve(a_kk, a_kj)
        else:
            resid = diag
        if resid > _ALIAS_TOL * diag:
            kept.append(j)
        del a
    n = int(round(m.n))
    full_names = [m.names[j] for j in idx]
    if not kept or n == 0:
        return Fit(full_names, [None] * len(idx), [None] * len(idx), n, 0, float(m.yy), float(m.yy), float(m.y_mean)), None
    a = m.zz[np.ix_(kept, kept)]
    b = m.zy[kept]
    beta = np.linalg.solve(a, b)
    rss = max(0.0, m.yy - float(beta @ b))
    sum_yc = float(m.zy[0])
    tss = float(m.yy - sum_yc * sum_yc / m.n)
    p = len(kept)
    sigma2 = rss / (n - p) if n > p else float("nan")
    cov_z = sigma2 * np.linalg.inv(a)
    # Back to the original scale: x_j = mean_j + scale_j * z_j, y = y_mean + yc.
    tr = np.zeros((p, p))
    for r, j in enumerate(kept):
        if j == 0:
            tr[r, r] = 1.0
            for c, k in enumerate(kept):
                if k != 0:
                    tr[r, c] = -m.mean[k - 1] / m.scale[k - 1]
        else:
            tr[r, r] = 1.0 / m.scale[j - 1]
    beta_x = tr @ beta
    if kept[0] == 0:
        beta_x[0] += m.y_mean
    cov_x = tr @ cov_z @ tr.T
    est = {j: float(beta_x[r]) for r, j in enumerate(kept)}
    se = {j: (math.sqrt(float(cov_x[r, r])) if cov_x[r, r] >= 0 else None) for r, j in enumerate(kept)}
    mean_fitted = float(m.zz[0, kept] @ beta / m.n + m.y_mean) if kept[0] == 0 else None
    fit = Fit(full_names, [est.get(j) for j in idx], [se.get(j) for j in idx], n, p, float(rss), tss,
              float(m.y_mean), mean_fitted)
    held = None
    if holdout is not None:
        ha, hb = holdout.zz[np.ix_(kept, kept)], holdout.zy[kept]
        held = max(0.0, holdout.yy - 2.0 * float(beta @ hb) + float(beta @ ha @ beta))
    return fit, held


def partial_f_p(m: Moments, full: Sequence[str], reduced: Sequence[str]) -> float | None:
    """p-value of the F test that the terms in ``full`` but not ``reduced`` are all zero."""
    f_full, _ = solve(m, full)
    f_red, _ = solve(m, reduced)
    df1 = f_full.p - f_red.p
    df2 = f_full.df_residual
    if df1 <= 0 or df2 <= 0 or f_full.rss <= 0:
        return None
    f = ((f_red.rss - f_full.rss) / df1) / (f_full.rss / df2)
    return f_upper_p(max(f, 0.0), df1, df2)
