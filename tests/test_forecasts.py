"""Forecast of early value and driver segments against plain NumPy versions."""

import numpy as np
import pytest

from ridelens.plans import forecasts
from ridelens.session import latest_run


def job_table(spark, data_dir, out, job, name):
    return spark.read.parquet(f"{latest_run(spark, data_dir, out, job)}/{name}")


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_forecasts_beat_the_median(spark, data_root, tables, workdir):
    data_dir = f"{data_root}/{tables}"
    got = forecasts.early_value_forecast_job(spark, data_dir, workdir).toPandas()
    mature = got.dropna(subset=["actual_revenue"])
    if len(mature) >= 50:
        assert got.forecast.notna().all() and (got.forecast >= got.early_revenue).all()
        errors = [np.abs(mature.actual_revenue - v).mean() for v in (mature.forecast, mature.actual_revenue.median())]
        assert errors[0] < errors[1]
        row = job_table(spark, data_dir, workdir, "early_value", "forecast_error").first()
        assert [row.forecast_error, row.median_error] == pytest.approx(errors)


def test_a_driver_does_not_shape_their_own_forecast(spark):
    rng = np.random.default_rng(1)
    early = rng.lognormal(6, 1, 200)
    rows = [(f"d{i}", float(e), float(e / 3), 9, 13, float(e * rng.uniform(2, 5))) for i, e in enumerate(early)]
    columns = "driver_id string, early_revenue double, second_week double, active_days long, last_day int, actual_revenue double"
    before = {r.driver_id: r.forecast for r in forecasts.forecast_value(spark.createDataFrame(rows, columns)).collect()}
    rows[7] = (*rows[7][:5], rows[7][5] * 100)
    after = {r.driver_id: r.forecast for r in forecasts.forecast_value(spark.createDataFrame(rows, columns)).collect()}
    assert after["d7"] == pytest.approx(before["d7"]) and sum(after[d] != pytest.approx(before[d]) for d in after) > 100


def lowest_sum_of_squares(points, k, starts=40):
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(100):
            home = ((points[:, None] - centres) ** 2).sum(-1).argmin(1)
            centres = np.array([points[home == j].mean(0) if (home == j).any() else centres[j] for j in range(k)])
        best = min(best, ((points - centres[home]) ** 2).sum())
    return best


def test_segments_are_near_the_best_grouping(spark, data_root, workdir):
    data_dir = f"{data_root}/sf0.1"
    got = forecasts.driver_segments_job(spark, data_dir, workdir).toPandas().set_index("driver_id")
    habits = job_table(spark, data_dir, workdir, "segments", "habits").toPandas().set_index("driver_id")
    raw = habits[list(forecasts.HABITS)]
    points = ((raw - raw.mean()) / raw.std()).loc[got.index].to_numpy()
    home = got.segment.to_numpy()
    assert sorted(set(home)) == [1, 2, 3, 4]
    means = np.array([points[home == s].mean(0) for s in range(1, 5)])
    distances = np.sqrt(((points[:, None] - means) ** 2).sum(-1))
    assert got.distance.to_numpy() == pytest.approx(distances[np.arange(len(points)), home - 1])
    assert (distances.argmin(1) == home - 1).mean() >= 0.99
    assert (got.distance ** 2).sum() <= 1.1 * lowest_sum_of_squares(points, 4)
    assert got.groupby("segment").driver_revenue.mean().is_monotonic_decreasing
    profile = job_table(spark, data_dir, workdir, "segments", "profile").toPandas()
    assert profile.revenue_share.sum() == pytest.approx(1) and profile.n_drivers.sum() == len(got)


def test_fewer_kinds_of_drivers_than_segments(spark):
    rows = spark.createDataFrame([(1.0, 0.0), (1.0, 0.0), (-1.0, 0.0)], "a double, b double")
    got = forecasts.find_segments(rows, ["a", "b"], 4).collect()
    assert len({r.segment for r in got}) == 2 and all(r.distance == 0 for r in got)
