"""Jobs: runs side by side, replaced input, and runs that stop half-way."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.plans import factors, features, jobs, tenure
from ridelens.plans.context import RideData
from ridelens.session import latest_run, run_folder
from ridelens.sources.ingest import ingest_ride_tables


def copy_tables(spark, source, target, keep="true"):
    for name in ("drivers", "rides", "ride_events"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        (table.where(keep) if name == "drivers" else table).write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def test_jobs_run_side_by_side_on_one_input(spark, sf001, workdir):
    work = [ingest_ride_tables, jobs.driver_feature_table_job, jobs.tenure_projection_job, jobs.driver_lifetime_value_job]
    with ThreadPoolExecutor(len(work)) as pool:
        counts = list(pool.map(lambda job: job(spark, sf001, f"{workdir}/out").count(), work))
    assert counts[0] == 3 and counts[2] == 1 and counts[1] == counts[3] > 0


def test_a_job_reads_its_present_input(spark, sf001, workdir):
    source, out = f"{workdir}/in", f"{workdir}/out"
    copy_tables(spark, sf001, source)
    all_drivers = jobs.driver_factor_analysis_job(spark, source, out).agg(F.max("n")).first()[0]
    copy_tables(spark, sf001, source, keep="driver_id < '8'")
    half = jobs.driver_factor_analysis_job(spark, source, out).agg(F.max("n")).first()[0]
    assert 0 < half < all_drivers
    assert half == factors.correlation_test(spark, source).agg(F.max("n")).first()[0]


def test_jobs_read_the_written_features(spark, sf001, workdir, monkeypatch):
    jobs.driver_feature_table_job(spark, sf001, workdir)

    def unread(self, name):
        raise AssertionError(f"{name} is read again")

    monkeypatch.setattr(RideData, "raw", unread)
    assert jobs.driver_factor_analysis_job(spark, sf001, workdir).count() > 0
    assert jobs.tenure_projection_job(spark, sf001, workdir).count() == 1


def test_a_stopped_run_leaves_the_last_tables(spark, sf001, workdir):
    with run_folder(spark, sf001, workdir, "trial") as first:
        spark.range(3).write.parquet(f"{first}/t")
    with pytest.raises(RuntimeError), run_folder(spark, sf001, workdir, "trial") as second:
        spark.range(1).write.parquet(f"{second}/t")
        raise RuntimeError("stopped")
    assert latest_run(spark, sf001, workdir, "trial") == first
    assert spark.read.parquet(f"{first}/t").count() == 3


def test_jobs_restore_the_shuffle_partitions(spark, sf001, workdir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.driver_lifetime_value_job(spark, sf001, workdir)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_no_prediction_without_a_fit_or_with_a_missing_predictor(spark, odd, sf001):
    rows = factors.revenue_model_predictions(spark, odd).collect()
    assert rows and all(r["pred"] is None for r in rows)
    data = RideData(spark, sf001)
    fit, terms, _ = factors.fit_revenue_model(data)
    aliased = type(fit)(**{**fit.__dict__, "estimate": [fit.estimate[0], None, *fit.estimate[2:]]})
    column = data.frozen_features.withColumn("pred", aliased.prediction(terms)).where(terms[0].expr.isNull())
    assert column.where("pred is not null").count() == 0


@pytest.mark.parametrize("query", [features.mean_active_month, features.driver_day_part, features.weekend_ratio,
                                   features.weekly_revenue, features.approx_weekly_active_drivers])
def test_queries_on_accepted_rides_read_one_stage(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(event,accepted_at)" in plan or "In(event, [accepted_at])" in plan


def design(rows, degree):
    """The polynomial model's columns: powers of weekly revenue, rides per week, two lapses and their product."""
    week = rows[tenure.WREV].to_numpy()
    scaled = 2 * (week - week.min()) / (week.max() - week.min()) - 1
    ra, aa = rows[tenure.RA].to_numpy(), rows[tenure.AA].to_numpy()
    return np.column_stack([np.polynomial.chebyshev.chebvander(scaled, degree), rows[tenure.RPW], ra, aa, ra * aa])


def test_cross_validation_matches_numpy(spark, sf001):
    data = RideData(spark, sf001)
    folds = tenure.assign_folds(data.frozen_features, 42).select("driver_id", "fold")
    rows = data.frozen_features.join(folds, "driver_id").toPandas().dropna(subset=list(tenure.POLY_COLUMNS))
    x, y, fold = design(rows, 2), rows[tenure.RESPONSE].to_numpy(dtype=float), rows["fold"].to_numpy()
    errors = []
    for held in sorted(set(fold)):
        beta = np.linalg.lstsq(x[fold != held], y[fold != held], rcond=None)[0]
        errors.append(np.sqrt(np.mean((x[fold == held] @ beta - y[fold == held]) ** 2)))
    got = {r["degree"]: r["average_rmse"] for r in tenure.cross_validate_degree(spark, sf001).collect()}
    assert got[2] == pytest.approx(np.mean(errors), rel=1e-6)


def test_folds_do_not_depend_on_the_partitions(spark, sf001):
    data = RideData(spark, sf001)
    first = {tuple(r) for r in tenure.assign_folds(data.frozen_features, 7).collect()}
    again = {tuple(r) for r in tenure.assign_folds(data.frozen_features.repartition(5), 7).collect()}
    assert first == again


def test_tenure_predictions_match_numpy(spark, sf001):
    rows = RideData(spark, sf001).features.toPandas().dropna(subset=[*tenure.POLY_COLUMNS])
    got = tenure.tenure_predictions(spark, sf001, degree=3).toPandas().sort_values("position")
    assert got["tenure_days"].dropna().is_monotonic_increasing
    complete = rows.dropna()
    beta = np.linalg.lstsq(design(complete, 3), complete[tenure.RESPONSE].to_numpy(dtype=float), rcond=None)[0]
    want = dict(zip(complete["driver_id"], design(complete, 3) @ beta))
    found = got.set_index("driver_id")["pred"]
    for driver, value in want.items():
        assert found[driver] == pytest.approx(value, rel=1e-6)
