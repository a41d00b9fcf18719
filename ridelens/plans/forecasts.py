"""What drivers will be worth, from their first two weeks, and groups of drivers who work alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.operators.quantiles import exact_quantiles
from ridelens.operators.regression import Term, moments, solve
from ridelens.plans.careers import revenue_since_onboarding
from ridelens.plans.context import RideData
from ridelens.plans.jobs import job_run, write_table

#: Days since onboarding that are known when the forecast is made, and days that it covers.
KNOWN_DAYS, FORECAST_DAYS = 14, 56
FOLDS = 10


def forecast_value(drivers: DataFrame) -> DataFrame:
    """Add ``forecast`` to drivers with early_revenue, second_week, active_days, last_day and actual_revenue.

    The model predicts how many times its early revenue a driver will reach, so
    that a fleet account weighs no more than anyone else.  An amount (the mean early
    revenue) is added before dividing, which keeps drivers who started slowly.
    Least squares are fitted without the tenth of the drivers that a driver belongs
    to; all tenths come from one pass.  A forecast is at least the early revenue.
    """
    folded = drivers.withColumn("fold", F.when(F.col("actual_revenue").isNotNull(),
                                               F.pmod(F.xxhash64("driver_id"), F.lit(FOLDS)).cast("int")))
    mature = folded.where(F.col("fold").isNotNull())
    typical = mature.agg(F.avg("early_revenue")).first()[0] or 1.0
    base = F.col("early_revenue") + F.lit(typical)
    terms = [Term("slow_start", F.lit(typical) / base), Term("second_week", F.col("second_week") / base),
             Term("active_days", F.col("active_days").cast("double")), Term("last_day", F.col("last_day").cast("double"))]
    names = [t.name for t in terms]
    total, folds = moments(mature.withColumn("times", F.col("actual_revenue") / base), "times", terms, group=F.col("fold"))
    times = solve(total, names)[0].prediction(terms)
    for fold, held in folds.items():
        times = F.when(F.col("fold") == fold, solve(total - held, names)[0].prediction(terms)).otherwise(times)
    return folded.withColumn("forecast", F.greatest("early_revenue", times * base)).drop("fold")


def early_value_forecast_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write each driver's revenue of the first eight weeks as forecast from the first two.

    ``forecast_error`` beside it holds the mean absolute error over drivers whose
    eight weeks are over, and that of forecasting their median for everyone.
    """
    with job_run(spark, data_dir, output_dir, "early_value") as out:
        data = RideData(spark, data_dir, stages=("accepted_at",))
        earned = write_table(revenue_since_onboarding(data), f"{out}/daily_revenue")
        end = F.lit(earned.agg(F.max("ride_date")).first()[0]).cast("date")
        known, covered = F.col("age_days") < KNOWN_DAYS, F.col("age_days") < FORECAST_DAYS
        totals = earned.groupBy("driver_id").agg(
            F.sum(F.when(known, F.col("revenue"))).alias("early_revenue"),
            F.sum(F.when(known & (F.col("age_days") >= 7), F.col("revenue"))).alias("second_week"),
            F.count_if(known).alias("active_days"), F.max(F.when(known, F.col("age_days"))).alias("last_day"),
            F.sum(F.when(covered, F.col("revenue"))).alias("covered_revenue"))
        observed = F.datediff(end, "onboard_date")
        drivers = write_table(
            data.drivers.where(observed >= KNOWN_DAYS - 1).join(totals, "driver_id", "left")
            .fillna(0.0, ["early_revenue", "second_week", "covered_revenue"]).fillna(0, ["active_days", "last_day"])
            .withColumn("actual_revenue", F.when(observed >= FORECAST_DAYS - 1, F.col("covered_revenue"))), f"{out}/drivers")
        forecast = write_table(forecast_value(drivers).select("driver_id", "early_revenue", "actual_revenue", "forecast"),
                               f"{out}/forecast")
        middle = exact_quantiles(forecast, "actual_revenue", (0.5,))
        median = F.lit(middle[0]["q0"] if middle else None).cast("double")
        write_table(forecast.where(F.col("actual_revenue").isNotNull()).agg(
            F.count(F.lit(1)).alias("n_drivers"), F.avg(F.abs(F.col("forecast") - F.col("actual_revenue"))).alias("forecast_error"),
            F.avg(F.abs(median - F.col("actual_revenue"))).alias("median_error")), f"{out}/forecast_error")
        return forecast


#: What drivers are compared by: expressions over the feature table.
HABITS = {"log_rides": "ln(num_rides)", "log_weekly_revenue": "ln(weekly_driver_revenue)",
          "surge_share": "num_prime_num_rides", "mean_distance": "mean_distance"}
STARTS = 10


def standardised(drivers: DataFrame, columns: list[str]) -> DataFrame:
    """Each column less its mean, over its sample standard deviation (0 if it is constant)."""
    row = drivers.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.mean, F.stddev_samp)]).first()
    return drivers.withColumns({
        c: (F.col(c) - row[f"mean_{c}"]) / row[f"stddev_samp_{c}"] if row[f"stddev_samp_{c}"] else F.lit(0.0)
        for c in columns})


def find_segments(drivers: DataFrame, columns: list[str], segments: int) -> DataFrame:
    """Add ``segment`` (from 0) and ``distance`` to the mean of the segment.

    K-means from several starts; of the runs that fill the most segments the one
    with the smallest sum of squared distances counts.
    """
    points = VectorAssembler(inputCols=columns, outputCol="_point").transform(drivers).persist()
    segments = max(min(segments, points.select(*columns).distinct().limit(segments).count()), 1)
    best = None
    for seed in range(STARTS if segments > 1 else 0):
        model = KMeans(k=segments, seed=seed, maxIter=200, tol=1e-6, featuresCol="_point", predictionCol="segment").fit(points)
        empty = sum(size == 0 for size in model.summary.clusterSizes)
        if best is None or (empty, model.summary.trainingCost) < best[:2]:
            best = empty, model.summary.trainingCost, model
    found = best[2].transform(points) if best else points.withColumn("segment", F.lit(0))
    means = found.groupBy("segment").agg(*[F.avg(c).alias(f"_{c}") for c in columns])
    squares = sum(((F.col(c) - F.col(f"_{c}")) ** 2 for c in columns), F.lit(0.0))
    return found.join(F.broadcast(means), "segment").withColumn("distance", F.sqrt(squares)).select(
        *drivers.columns, "segment", "distance")


def driver_segments_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 4) -> DataFrame:
    """Write groups of drivers who work alike, numbered by mean revenue, and a profile of each.

    Drivers are compared by rides, weekly revenue, share of surge rides and mean
    distance; one with a missing value is left out.
    """
    with job_run(spark, data_dir, output_dir, "segments") as out:
        habits = list(HABITS)
        drivers = write_table(
            RideData(spark, data_dir).features.selectExpr("driver_id", "driver_revenue", *[f"{e} AS {c}" for c, e in HABITS.items()])
            .dropna(subset=habits), f"{out}/habits")
        found = write_table(find_segments(standardised(drivers, habits), habits, segments)
                            .select("driver_id", F.col("segment").alias("found"), "distance"), f"{out}/found")
        joined = drivers.join(found, "driver_id")
        total = drivers.agg(F.sum("driver_revenue")).first()[0]
        profile = joined.groupBy("found").agg(
            F.count(F.lit(1)).alias("n_drivers"), (F.sum("driver_revenue") / F.lit(total)).alias("revenue_share"),
            F.avg("driver_revenue").alias("mean_revenue"), *[F.avg(c).alias(c) for c in habits])
        # A handful of segments: one row each.
        numbers = Window.orderBy(F.col("mean_revenue").desc_nulls_last(), "found")
        profile = write_table(profile.withColumn("segment", F.row_number().over(numbers)), f"{out}/profile")
        return write_table(joined.join(F.broadcast(profile.select("found", "segment")), "found")
                           .select("driver_id", "segment", "distance", "driver_revenue"), f"{out}/segments")
