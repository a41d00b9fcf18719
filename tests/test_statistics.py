"""Statistical operators against brute-force NumPy on small made-up rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.functions.distributions import (
    f_upper_p,
    studentized_range_quantile,
    studentized_range_upper_p,
    t_two_sided_p,
)
from ridelens.operators.histogram import centred_histogram
from ridelens.operators.order import with_position
from ridelens.operators.quantiles import exact_quantiles
from ridelens.operators.regression import indicators, interaction, moments, numeric, ordered_terms, solve


def test_tukey_matches_recorded_contrasts():
    q = studentized_range_quantile(0.95, 3, 834)
    assert q == pytest.approx(3.320432, abs=1e-6)
    se = (14355.238 - 9024.513) / q
    assert studentized_range_upper_p(9024.513 / se, 3, 834) == pytest.approx(0.0002257, abs=1e-7)
    q4 = studentized_range_quantile(0.95, 4, 833)
    assert q4 == pytest.approx(3.640503, abs=1e-6)
    se = (1936.790 - -947.1945) / q4
    assert studentized_range_upper_p(947.1945 / se, 4, 833) == pytest.approx(0.8326758, abs=1e-6)


def test_recorded_anova_p_value():
    assert f_upper_p(45.011, 2, 834) == pytest.approx(2.73e-19, rel=1e-2)
    assert t_two_sided_p(2.0, 10) == pytest.approx(0.0733880347707, rel=1e-9)


@pytest.fixture(scope="module")
def sample(spark):
    rng = np.random.default_rng(7)
    n = 120
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n) * 3 + 10
    level = rng.choice(["b", "a", "c"], size=n)
    y = 2 + 1.5 * x1 - 0.5 * x2 + 0.3 * x1 * x2 + np.where(level == "c", 4.0, 0.0) + rng.normal(size=n)
    rows = [(f"k{i:03d}", float(x1[i]), float(x2[i]), str(level[i]), float(y[i]), float(x1[i])) for i in range(n)]
    # Odd rows: a missing response and a missing group, which callers filter out.
    rows += [("k900", 0.1, 0.2, "a", None, 0.1), ("k901", 0.3, 0.4, None, 1.0, 0.3)]
    df = spark.createDataFrame(rows, "id string, x1 double, x2 double, level string, y double, x1_copy double")
    return df, (x1, x2, level, y)


def test_least_squares_matches_numpy(sample):
    df, (x1, x2, level, y) = sample
    complete = df.where(F.col("y").isNotNull() & F.col("level").isNotNull())
    terms = ordered_terms([*indicators("level", ["a", "b", "c"]), *interaction("x1", "x2")])
    m, _ = moments(complete, "y", terms)
    fit, _ = solve(m, [t.name for t in terms])
    design = np.column_stack([np.ones_like(x1), level == "b", level == "c", x1, x2, x1 * x2]).astype(float)
    beta, rss, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert fit.names == ["(intercept)", "level=b", "level=c", "x1", "x2", "x1:x2"]
    assert np.allclose(fit.estimate, beta, rtol=1e-8, atol=1e-9)
    n, p = design.shape
    sigma2 = float(rss[0]) / (n - p)
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(design.T @ design)))
    assert np.allclose(fit.std_error, se, rtol=1e-7)
    resid = y - design @ beta
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert fit.r_squared == pytest.approx(r2, rel=1e-9)
    assert fit.mean_fitted == pytest.approx(y.mean(), rel=1e-9)


def test_aliased_column_is_null(sample):
    df, _ = sample
    complete = df.where(F.col("y").isNotNull() & F.col("level").isNotNull())
    terms = [numeric("x1"), numeric("x1_copy"), numeric("x2")]
    m, _ = moments(complete, "y", terms)
    fit, _ = solve(m, [t.name for t in terms])
    rows = {r[0]: r for r in fit.coefficient_rows()}
    assert rows["x1_copy"][1] is None and rows["x1"][1] is not None
    assert fit.p == 3


def test_holdout_error_from_moments(sample):
    df, (x1, x2, level, y) = sample
    complete = df.where(F.col("y").isNotNull() & F.col("level").isNotNull()).withColumn(
        "fold", F.pmod(F.xxhash64("id"), F.lit(3)))
    terms = [numeric("x1"), numeric("x2")]
    total, folds = moments(complete, "y", terms, group=F.col("fold"))
    pdf = complete.toPandas()
    for k, held in folds.items():
        _, rss = solve(total - held, ["x1", "x2"], holdout=held)
        train, test = pdf[pdf.fold != k], pdf[pdf.fold == k]
        a = np.column_stack([np.ones(len(train)), train.x1, train.x2])
        beta = np.linalg.lstsq(a, train.y, rcond=None)[0]
        b = np.column_stack([np.ones(len(test)), test.x1, test.x2])
        assert rss == pytest.approx(float(((test.y - b @ beta) ** 2).sum()), rel=1e-8)


def test_quantiles_positions_and_running_sums(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 50, size=301).astype(float)
    groups = rng.choice(["p", "q"], size=301)
    rows = [(f"r{i:04d}", str(groups[i]), float(values[i])) for i in range(301)] + [("r9999", "p", None)]
    df = spark.createDataFrame(rows, "id string, g string, v double").repartition(5)
    got = {r["g"]: r for r in exact_quantiles(df, "v", (0.25, 0.5, 0.9), ["g"])}
    for g in ("p", "q"):
        vals = values[groups == g]
        assert [got[g]["q0"], got[g]["q1"], got[g]["q2"]] == pytest.approx(
            list(np.percentile(vals, [25, 50, 90])), rel=1e-12)
        assert got[g]["n"] == len(vals)
    ordered = with_position(df.where(F.col("v").isNotNull()), [F.col("v").desc(), F.col("id")], "pos",
                            running_sums={"cum": F.col("v")}).orderBy("pos").collect()
    expect = sorted(zip(values, [f"r{i:04d}" for i in range(301)]), key=lambda t: (-t[0], t[1]))
    assert [r["id"] for r in ordered] == [e[1] for e in expect]
    assert [r["pos"] for r in ordered] == list(range(1, 302))
    assert ordered[-1]["cum"] == pytest.approx(values.sum())
    assert [r["cum"] for r in ordered] == pytest.approx(list(np.cumsum([e[0] for e in expect])))


@pytest.mark.parametrize("few_rows", [0, 40, 100_000])
def test_quantiles_by_selection_match_sorting(spark, few_rows):
    rng = np.random.default_rng(12)
    groups = {"a": rng.lognormal(0, 3, 9000), "b": np.repeat([1.0, 2.0, 1e300], [4000, 4001, 7]), None: np.array([5.0]),
              "c": rng.integers(0, 4000, 6000).astype(float)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("none", None), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    probs = (0.0, 0.001, 0.25, 0.5, 0.77, 0.9999, 1.0)
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"], few_rows=few_rows)}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert [got[g][f"q{i}"] for i in range(len(probs))] == pytest.approx(list(np.quantile(values, probs)), rel=1e-12)
    counted = df.where("g = 'c'").groupBy("v").count()
    by_count = exact_quantiles(counted, "v", probs, count="count", few_rows=few_rows)[0]
    assert [by_count[f"q{i}"] for i in range(len(probs))] == [got["c"][f"q{i}"] for i in range(len(probs))]


def test_histogram_counts(spark):
    vals = [1.0, 2.0, 2.0, 3.5, 10.0, 10.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    rows = centred_histogram(df, "v", 5).orderBy("k").collect()
    w = (10.0 - 1.0) / 4
    expect = {}
    for v in vals[:-1]:
        k = math.ceil(v / w - 0.5)
        expect[k] = expect.get(k, 0) + 1
    ks = list(range(min(expect), max(expect) + 1))
    assert [r["k"] for r in rows] == ks
    assert [r["count"] for r in rows] == [expect.get(k, 0) for k in ks]
    assert sum(r["count"] for r in rows) == 6


def test_quantiles_with_null_group_single_row_and_heavy_ties(spark):
    rng = np.random.default_rng(11)
    cont = rng.normal(size=97)
    rows = [("c", float(v)) for v in cont]                         # all distinct
    rows += [("t", 7.0)] * 500 + [("t", 3.0)] * 5 + [("t", 9.5)]   # one value holds most rows
    rows += [("one", 4.25)]                                         # a single row
    rows += [(None, 1.0), (None, 2.0), (None, 2.0), (None, 8.0)]    # the null group
    rows += [("c", None), ("t", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(4)
    got = {r["g"]: r for r in exact_quantiles(df, "v", (0.0, 0.1, 0.25, 0.5, 0.75, 1.0), ["g"])}
    for g in ("c", "t", "one", None):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        want = np.percentile(vals, [0, 10, 25, 50, 75, 100])
        assert [got[g][f"q{i}"] for i in range(6)] == pytest.approx(list(want), rel=1e-12), g
        assert got[g]["n"] == len(vals) and got[g]["min"] == vals.min() and got[g]["max"] == vals.max()


def test_quantiles_of_counted_values_equal_expanded_values(spark):
    rng = np.random.default_rng(5)
    values = rng.integers(0, 30, size=40).astype(float)
    counts = rng.integers(0, 6, size=40)
    # Equal values may repeat across rows; zero and null counts add nothing.
    rows = [(float(v), int(c)) for v, c in zip(values, counts)] + [(None, 3), (4.0, None)]
    df = spark.createDataFrame(rows, "v double, c long")
    got = exact_quantiles(df, "v", (0.1, 0.5, 0.9), count="c")[0]
    expanded = np.repeat(values, counts)
    assert [got["q0"], got["q1"], got["q2"]] == pytest.approx(list(np.percentile(expanded, [10, 50, 90])), rel=1e-12)
    assert got["n"] == len(expanded)
