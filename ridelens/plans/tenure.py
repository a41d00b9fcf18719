"""How long does a driver stay: tenure model ladders, term elimination, cross-validation and projection."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.operators.order import with_position
from ridelens.operators.regression import (
    Term,
    indicators,
    interaction,
    moments,
    numeric,
    ordered_terms,
    partial_f_p,
    solve,
)
from ridelens.plans.context import RideData
from ridelens.plans.features import complete_features, missing_count

RESPONSE = "tenure_days"
FACTOR = "day_part"
SIGNIFICANCE = 0.05
FOLDS = 5

REV, WREV, RPW = "driver_revenue", "weekly_driver_revenue", "mean_rides_per_week"
DUR, DIST = "mean_duration", "mean_distance"
RA, AA, RD = "requested_arrived", "accepted_arrived", "requested_dropped_off"
SHARE = "num_prime_num_rides"

# Model ladders: each effect is a column, a tuple of columns (all main effects and
# products) or the day-part factor.
REPORT_LADDER = {
    "r1": [REV, RPW, (DUR, DIST, RD), (RA, AA), FACTOR, SHARE],
    "r2": [REV, RPW, (DIST, RD), (RA, AA), FACTOR, SHARE],
    "r3": [REV, RPW, DIST, (RA, AA), FACTOR, SHARE],
    "r4": [REV, RPW, DIST, (RA, AA), SHARE],
    "r5": [REV, RPW, DIST, AA, SHARE],
    "r6": [REV, RPW, DIST, SHARE],
    "r6_1": [REV, (RPW, DIST), SHARE],
}
FINAL_LADDER = {
    "f1": [WREV, RPW, (DUR, DIST, RD), (RA, AA), FACTOR, SHARE],
    "f2": [WREV, RPW, (DUR, RD), (RA, AA), FACTOR, SHARE],
    "f3": [WREV, RPW, RD, (RA, AA), FACTOR, SHARE],
    "f4": [WREV, RPW, RD, (RA, AA), SHARE],
    "f5": [WREV, RPW, RD, (RA, AA)],
    "f6": [WREV, RPW, (RA, AA)],
}
# Columns of the polynomial tenure model used for cross-validation and projection.
POLY_COLUMNS = (RESPONSE, WREV, RPW, RA, AA)
MAX_DEGREE = 10

COEF_SCHEMA = "model string, term string, estimate double, std_error double, t_value double, p_value double"
FIT_SCHEMA = ("model string, n bigint, p int, sigma double, r_squared double, adj_r_squared double, "
              "f_value double, f_p_value double")


def model_terms(effects: Sequence, levels: Sequence[str]) -> list[Term]:
    terms: list[Term] = []
    for e in effects:
        if e == FACTOR:
            terms += indicators(FACTOR, levels)
        elif isinstance(e, tuple):
            terms += interaction(*e)
        else:
            terms.append(numeric(e))
    return ordered_terms(terms)


def _levels(df: DataFrame) -> list[str]:
    return sorted(r[0] for r in df.select(FACTOR).distinct().collect() if r[0] is not None)


def ladder_moments(data: RideData, ladders: Sequence[dict]):
    """Moments of the union of all ladder terms over the complete drivers, and each model's terms."""
    complete = complete_features(data)
    levels = _levels(complete)
    models = {name: model_terms(effects, levels) for ladder in ladders for name, effects in ladder.items()}
    union = ordered_terms([t for terms in models.values() for t in terms])
    m, _ = moments(complete, RESPONSE, union)
    return m, models


def _ladder_table(spark: SparkSession, data_dir: str, ladder: dict) -> DataFrame:
    m, models = ladder_moments(RideData(spark, data_dir), [ladder])
    rows = []
    for name, terms in models.items():
        fit, _ = solve(m, [t.name for t in terms])
        rows += [(name, *r) for r in fit.coefficient_rows()]
    return spark.createDataFrame(rows, COEF_SCHEMA)


def tenure_model_ladder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the total-revenue ladder of tenure models r1..r6_1."""
    return _ladder_table(spark, data_dir, REPORT_LADDER)


def tenure_model_ladder_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the weekly-revenue ladder of tenure models f1..f6."""
    return _ladder_table(spark, data_dir, FINAL_LADDER)


def tenure_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit statistics of all 13 tenure models side by side."""
    m, models = ladder_moments(RideData(spark, data_dir), [REPORT_LADDER, FINAL_LADDER])
    rows = []
    for name, terms in models.items():
        fit, _ = solve(m, [t.name for t in terms])
        rows.append((name, fit.n, fit.p, fit.sigma, fit.r_squared, fit.adj_r_squared, fit.f_value, fit.f_p_value))
    return spark.createDataFrame(rows, FIT_SCHEMA)


def _effect(term: Term) -> str:
    return FACTOR if term.effect == FACTOR else term.name


def eliminate(m, terms: list[Term], threshold: float = SIGNIFICANCE) -> list[tuple]:
    """Backward elimination of main effects; rows (step, dropped_term, p_value, remaining)."""
    current = list(terms)
    steps = []
    while True:
        names = [t.name for t in current]
        fit, _ = solve(m, names)
        mains = [t for t in current if t.order == 1]
        products = [t for t in current if t.order > 1]
        protected = set()
        for t in products:
            p = fit.p_value(t.name)
            if p is not None and p <= threshold:
                protected.update(t.columns)
        candidates = {}
        for t in mains:
            effect = _effect(t)
            if effect in candidates or any(c in protected for c in t.columns):
                continue
            if effect == FACTOR:
                reduced = [x.name for x in current if x.effect != FACTOR]
                p = partial_f_p(m, names, reduced)
            else:
                p = fit.p_value(t.name)
            if p is not None and p > threshold:
                candidates[effect] = p
        remaining = sorted({_effect(t) for t in current})
        if not candidates:
            steps.append((len(steps) + 1, None, None, remaining))
            return steps
        drop, p = sorted(candidates.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        drop_cols = {FACTOR} if drop == FACTOR else {drop}
        current = [t for t in current if not (drop_cols & set(t.columns)) and _effect(t) != drop]
        steps.append((len(steps) + 1, drop, p, sorted({_effect(t) for t in current})))


def backward_elimination_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify model f1 by dropping its least significant main effect until all remaining ones matter."""
    m, models = ladder_moments(RideData(spark, data_dir), [{"f1": FINAL_LADDER["f1"]}])
    schema = T.StructType([T.StructField("step", T.IntegerType()), T.StructField("dropped_term", T.StringType()),
                           T.StructField("p_value", T.DoubleType()),
                           T.StructField("remaining", T.ArrayType(T.StringType()))])
    return spark.createDataFrame(eliminate(m, models["f1"]), schema)


def assign_folds(features: DataFrame, seed: int, folds: int = FOLDS) -> DataFrame:
    """Seeded permutation of drivers (hash of seed and id) and fold = position mod ``folds``."""
    keyed = features.select("driver_id", F.xxhash64(F.lit(seed), F.col("driver_id")).alias("_h"))
    positioned = with_position(keyed, [F.col("_h").asc(), F.col("driver_id").asc()], "position")
    return positioned.select("driver_id", "position", F.pmod(F.col("position"), F.lit(folds)).cast("int").alias("fold"))


def fold_assignment(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Random fold of every feature-table driver, reproducible from the seed."""
    return assign_folds(RideData(spark, data_dir).features, seed)


def polynomial_terms(lo: float, hi: float, degree: int) -> list[Term]:
    """Basis of powers 1..degree of weekly revenue, plus rides per week and the two lapses with their product.

    Weekly revenue is scaled to [-1, 1] and expanded in Chebyshev polynomials,
    which span the same space as raw powers (so fits and predictions are the
    same) but keep the cross-product matrix well conditioned.  The polynomials
    go on outside that range, where they equal hyperbolic cosines.
    """
    width = (hi - lo) if hi > lo else 1.0
    u = (F.col(WREV) * 2.0 - (lo + hi)) / width

    def chebyshev(k: int) -> Column:
        beyond = F.cosh(k * F.acosh(F.abs(u))) * (F.signum(u) if k % 2 else F.lit(1.0))
        return F.when(F.abs(u) > 1.0, beyond).otherwise(F.cos(k * F.acos(u)))

    powers = [Term(f"{WREV}^{k}", chebyshev(k), WREV, (WREV,)) for k in range(1, degree + 1)]
    return powers + [numeric(RPW), *interaction(RA, AA)]


def _poly_rows(features: DataFrame) -> DataFrame:
    cols = list(POLY_COLUMNS)
    return features.where(missing_count([(c, "double") for c in cols]) == 0)


def _scale_bounds(rows: DataFrame) -> tuple[float, float]:
    lo, hi = rows.agg(F.min(WREV), F.max(WREV)).first()
    return (lo or 0.0), (hi or 0.0)


def cross_validation(features: DataFrame, folds_df: DataFrame, max_degree: int = MAX_DEGREE,
                     as_reference: bool = False) -> list[tuple]:
    """Rows (degree, average_rmse, average_se, best) from one grouped cross-product pass.

    The standard error is the folds' sample deviation over sqrt(k); with
    ``as_reference`` it is over k, as the original analysis divided it.
    """
    rows = _poly_rows(features.join(folds_df.select("driver_id", "fold"), "driver_id"))
    lo, hi = _scale_bounds(rows)
    terms = polynomial_terms(lo, hi, max_degree)
    total, per_fold = moments(rows, RESPONSE, terms, group=F.col("fold"))
    others = [t.name for t in terms[max_degree:]]
    out = []
    for d in range(1, max_degree + 1):
        names = [t.name for t in terms[:d]] + others
        rmses = []
        for k in range(FOLDS):
            held = per_fold.get(k)
            if held is None or held.n == 0:
                continue
            _, rss = solve(total - held, names, holdout=held)
            if rss is not None:
                rmses.append(math.sqrt(rss / held.n))
        mean = sum(rmses) / len(rmses) if rmses else None
        divisor = FOLDS if as_reference else math.sqrt(FOLDS)
        se = (math.sqrt(sum((r - mean) ** 2 for r in rmses) / (len(rmses) - 1)) / divisor
              if len(rmses) > 1 else None)
        out.append([d, mean, se])
    valid = [r for r in out if r[1] is not None]
    best = min(valid, key=lambda r: (r[1], r[0]))[0] if valid else None
    return [(d, mean, se, d == best) for d, mean, se in out]


def cross_validate_degree(spark: SparkSession, data_dir: str, seed: int = 42, as_reference: bool = False) -> DataFrame:
    """Five-fold cross-validated error of the polynomial tenure model for degrees 1..10."""
    data = RideData(spark, data_dir)
    feats = data.frozen_features
    folds_df = assign_folds(feats, seed)
    rows = cross_validation(feats, folds_df, as_reference=as_reference)
    return spark.createDataFrame(rows, "degree int, average_rmse double, average_se double, best boolean")


def projection(data: RideData, degree: int = 7, multiplier: float = 180.0) -> tuple:
    rows = _poly_rows(complete_features(data))
    lo, hi = _scale_bounds(rows)
    terms = polynomial_terms(lo, hi, degree)
    m, _ = moments(rows, RESPONSE, terms)
    fit, _ = solve(m, [t.name for t in terms])
    mean = fit.mean_fitted
    return (degree, float(multiplier), fit.n, mean, mean * multiplier if mean is not None else None)


def projected_lifetime(spark: SparkSession, data_dir: str, degree: int = 7, multiplier: float = 180.0) -> DataFrame:
    """Mean fitted tenure of the polynomial model times a multiplier (not a survival estimate)."""
    row = projection(RideData(spark, data_dir), degree, multiplier)
    schema = "degree int, multiplier double, n bigint, mean_predicted_tenure double, projected_lifetime double"
    return spark.createDataFrame([row], schema)


def predicted_tenure(data: RideData, degree: int = 7) -> DataFrame:
    """Observed and fitted tenure of every feature-table driver, numbered by observed tenure.

    The fit is the polynomial model of ``projected_lifetime``; a driver with a
    missing predictor has no fitted value.
    """
    rows = _poly_rows(complete_features(data))
    terms = polynomial_terms(*_scale_bounds(rows), degree)
    m, _ = moments(rows, RESPONSE, terms)
    fit, _ = solve(m, [t.name for t in terms])
    scored = data.frozen_features.select("driver_id", F.col(RESPONSE).alias("tenure_days"),
                                         fit.prediction(terms).alias("pred"))
    return with_position(scored, [F.col("tenure_days").asc_nulls_last(), F.col("driver_id").asc()], "position")


def tenure_model_predictions(spark: SparkSession, data_dir: str, degree: int = 7) -> DataFrame:
    """Observed and fitted tenure of every feature-table driver, numbered by observed tenure."""
    return predicted_tenure(RideData(spark, data_dir), degree)


def tenure_predictions(spark: SparkSession, data_dir: str, degree: int = 7) -> DataFrame:
    """As :func:`tenure_model_predictions`, with the residual."""
    scored = predicted_tenure(RideData(spark, data_dir), degree)
    return scored.select("driver_id", "tenure_days", "pred", (F.col("tenure_days") - F.col("pred")).alias("residual"),
                         "position")
