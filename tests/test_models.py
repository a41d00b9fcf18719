"""Screens, group comparisons and models over the driver feature table, held against NumPy."""

import os
from itertools import combinations

import numpy as np
import pytest

from ridelens.plans import factors, features, tenure
from ridelens.plans.context import RideData


@pytest.fixture(scope="module")
def tables(data_root):
    # The smaller tables have fewer complete drivers than the larger models have columns.
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="module")
def drivers(spark, tables):
    complete = features.complete_features(RideData(spark, tables))
    return complete.toPandas().sort_values("driver_id", ignore_index=True)


def least_squares(drivers, response, effects):
    """Number of columns, fitted values and share of variance explained.

    An effect is a column, a tuple of columns (with all their products) or ``day_part``.
    """
    columns = {}
    for effect in effects:
        if effect == "day_part":
            for level in sorted(drivers["day_part"].unique())[1:]:
                columns[level] = (drivers["day_part"] == level).to_numpy(dtype=float)
            continue
        names = effect if isinstance(effect, tuple) else (effect,)
        for size in range(1, len(names) + 1):
            for some in combinations(names, size):
                columns[some] = np.prod([drivers[c].to_numpy(dtype=float) for c in some], axis=0)
    x = np.column_stack(list(columns.values()))
    x = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / x.std(axis=0)])
    y = drivers[response].to_numpy(dtype=float)
    fitted = x @ np.linalg.lstsq(x, y, rcond=None)[0]
    return x.shape[1], fitted, 1 - np.sum((y - fitted) ** 2) / np.sum((y - y.mean()) ** 2)


def test_correlations_with_revenue(spark, tables, drivers):
    got = {r["feature"]: r for r in factors.correlation_test(spark, tables).collect()}
    assert len(got) == 13
    for name, row in got.items():
        r = np.corrcoef(drivers[name].astype(float), drivers["driver_revenue"])[0, 1]
        assert (row["n"], row["r_squared"]) == (len(drivers), pytest.approx(r * r, rel=1e-6, abs=1e-12))
    by_position = sorted(got.values(), key=lambda r: r["position"])
    assert [r["position"] for r in by_position] == list(range(1, 14))


def test_correlation_matrix_and_triangle(spark, tables, drivers):
    codes = {"morning": 1, "afternoon": 2, "evening": 3, "night": 4}
    values = [drivers[c].astype(float) for c in ("num_rides", "prime_time_counts", "tenure_days")]
    want = np.corrcoef([*values, drivers["day_part"].map(codes).astype(float)])
    matrix = factors.correlation_matrix(spark, tables).collect()
    assert len(matrix) == 16
    for row in matrix:
        assert row["r"] == pytest.approx(want[row["pos1"] - 1, row["pos2"] - 1], abs=0.00501)
        assert row["r"] == round(row["r"], 2)
    triangle = {(r["pos1"], r["pos2"]) for r in factors.correlation_triangle(spark, tables).collect()}
    assert triangle == {(i, j) for i in range(1, 5) for j in range(i, 5)}


def test_revenue_model(spark, tables, drivers):
    p, fitted, explained = least_squares(
        drivers, "driver_revenue", ["day_part", ("tenure_days", "prime_time_counts", "num_rides")])
    fit = factors.revenue_model_fit(spark, tables).first()
    assert (fit["n"], fit["p"], fit["r_squared"]) == (len(drivers), p, pytest.approx(explained, rel=1e-6))
    residuals = drivers["driver_revenue"] - fitted
    assert fit["residual_median"] == pytest.approx(np.median(residuals), abs=1e-3)
    assert factors.revenue_model(spark, tables).count() == p
    rows = factors.revenue_model_predictions(spark, tables).collect()
    got = {r["driver_id"]: r["pred"] for r in rows}
    assert [got[d] for d in drivers["driver_id"]] == pytest.approx(list(fitted), rel=1e-5, abs=1e-3)
    ordered = [r["driver_revenue"] for r in sorted(rows, key=lambda r: r["position"])]
    assert ordered == sorted(ordered)


def test_tenure_models(spark, tables, drivers):
    got = {r["model"]: r for r in tenure.tenure_model_fit(spark, tables).collect()}
    ladders = tenure.REPORT_LADDER | tenure.FINAL_LADDER
    assert set(got) == set(ladders)
    for name, effects in ladders.items():
        p, _, explained = least_squares(drivers, "tenure_days", effects)
        assert (got[name]["n"], got[name]["p"]) == (len(drivers), p)
        assert got[name]["r_squared"] == pytest.approx(explained, rel=1e-5)
    for ladder, query in ((tenure.REPORT_LADDER, tenure.tenure_model_ladder_report),
                          (tenure.FINAL_LADDER, tenure.tenure_model_ladder_final)):
        rows = query(spark, tables).collect()
        assert {m: sum(r["model"] == m for r in rows) for m in ladder} == {m: got[m]["p"] for m in ladder}


def test_elimination_drops_one_effect_at_a_time(spark, tables):
    steps = tenure.backward_elimination_tenure(spark, tables).orderBy("step").collect()
    assert steps[-1]["dropped_term"] is None and steps[-1]["p_value"] is None
    for before, step in zip(steps, steps[1:-1]):
        assert set(step["remaining"]) < set(before["remaining"])
    for step in steps[:-1]:
        assert step["p_value"] > tenure.SIGNIFICANCE and step["dropped_term"] not in step["remaining"]


def test_projected_lifetime_is_the_mean_tenure_scaled(spark, tables, drivers):
    # A fit with an intercept has the mean of what it was fitted on.
    row = tenure.projected_lifetime(spark, tables).first()
    assert row["n"] == len(drivers)
    assert row["projected_lifetime"] == pytest.approx(180 * drivers["tenure_days"].mean(), rel=1e-6)


def test_revenue_by_day_part(spark, tables):
    table = features.driver_features(spark, tables).toPandas().dropna(subset=["day_part", "driver_revenue"])
    groups = {k: g["driver_revenue"].to_numpy() for k, g in table.groupby("day_part")}
    everyone = table["driver_revenue"].to_numpy()
    between = sum(len(g) * (g.mean() - everyone.mean()) ** 2 for g in groups.values())
    within = sum(((g - g.mean()) ** 2).sum() for g in groups.values())
    f = between / (len(groups) - 1) / (within / (len(everyone) - len(groups)))
    got = [r for r in factors.one_way_anova_day_part(spark, tables).collect() if r["f_value"] is not None]
    assert [(r["df"], r["f_value"]) for r in got] == [(len(groups) - 1, pytest.approx(f, rel=1e-6))]
    effects = factors.group_effects_day_part(spark, tables).collect()
    assert effects[0]["r_squared"] == pytest.approx(between / (between + within), rel=1e-6)
    pairs = factors.tukey_hsd_day_part(spark, tables).collect()
    assert len(pairs) == len(groups) * (len(groups) - 1) // 2
    for r in pairs:
        assert r["diff"] == pytest.approx(groups[r["level_hi"]].mean() - groups[r["level_lo"]].mean(), rel=1e-6)
        assert r["lwr"] < r["diff"] < r["upr"]


def test_polynomials_go_on_outside_the_fitted_range(spark):
    values = [-3.0, 0.0, 4.0, 10.0, 12.5, 40.0]
    rows = spark.createDataFrame([(v, 1.0, 2.0, 3.0) for v in values],
                                 "weekly_driver_revenue double, mean_rides_per_week double, requested_arrived double, "
                                 "accepted_arrived double")
    terms = tenure.polynomial_terms(0.0, 10.0, 7)[:7]
    got = rows.select("weekly_driver_revenue", *[t.expr.alias(f"p{k}") for k, t in enumerate(terms, 1)]).collect()
    for row in got:
        scaled = (2 * row[0] - 10) / 10
        for k in range(1, 8):
            assert row[k] == pytest.approx(np.polynomial.chebyshev.chebval(scaled, [0] * k + [1]))
