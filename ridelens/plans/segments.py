"""Which drivers differ: bands, cohorts, day parts and distribution tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.bands import RIDE_BAND_EDGES, TENURE_BAND_EDGES, band
from ridelens.operators.boxplot import box_stats
from ridelens.operators.density import kernel_density
from ridelens.operators.histogram import centred_histogram
from ridelens.operators.loess import loess_bands, loess_grid
from ridelens.plans.context import RideData
from ridelens.plans.factors import predicted_revenue
from ridelens.plans.features import complete_features
from ridelens.plans.tenure import predicted_tenure
from ridelens.session import checkpoint_dir


def _epoch():
    return F.lit("1970-01-01").cast("date")

# Trend lines drawn over the feature table: (name, y column, x column).
TRENDS = (
    ("surge_on_rides", "prime_time_counts", "num_rides"),
    ("revenue_on_tenure", "driver_revenue", "tenure_days"),
    ("revenue_on_rides", "driver_revenue", "num_rides"),
    ("tenure_on_revenue", "tenure_days", "driver_revenue"),
)


def ride_count_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue drivers in left-closed ride-count bands, with tenure and revenue."""
    lv = RideData(spark, data_dir).lifetime_value
    return lv.select("driver_id", band(F.col("num_rides"), RIDE_BAND_EDGES).alias("ride_band"), "num_rides",
                     "tenure_days", "driver_revenue")


def tenure_bands(spark: SparkSession, data_dir: str, as_reference: bool = False) -> DataFrame:
    """Revenue drivers in left-closed tenure bands; unknown tenure has no band (the last with ``as_reference``)."""
    lv = RideData(spark, data_dir).lifetime_value
    tenure_band = band(F.col("tenure_days"), TENURE_BAND_EDGES, null_in_last=as_reference)
    return lv.select("driver_id", tenure_band.alias("tenure_band"), "tenure_days",
                     "num_rides", "driver_revenue")


def band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means per ride-count band and per tenure band, in one long table."""
    lv = RideData(spark, data_dir).lifetime_value.select(
        "num_rides", "tenure_days", "driver_revenue",
        band(F.col("num_rides"), RIDE_BAND_EDGES).alias("ride_band"),
        band(F.col("tenure_days"), TENURE_BAND_EDGES).alias("tenure_band"))
    long = lv.select("num_rides", "tenure_days", "driver_revenue",
                     F.inline(F.array(F.struct(F.lit("rides").alias("band_type"), F.col("ride_band").alias("band")),
                                      F.struct(F.lit("tenure").alias("band_type"), F.col("tenure_band").alias("band")))))
    return long.groupBy("band_type", "band").agg(
        F.count(F.lit(1)).alias("n_drivers"), F.avg("driver_revenue").alias("mean_revenue"),
        F.avg("tenure_days").alias("mean_tenure_days"), F.avg("num_rides").alias("mean_rides"))


def onboard_last_ride_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onboarding and last-ride dates of revenue drivers, stacked into one long table."""
    lv = RideData(spark, data_dir).lifetime_value
    return lv.select("driver_id", F.inline(F.array(
        F.struct(F.lit("driver_onboard_date").alias("date_type"), F.col("onboard_date").alias("date")),
        F.struct(F.lit("last_ride_date").alias("date_type"), F.col("last_ride_date").alias("date")))))


def onboarding_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per onboarding date: drivers, how many earned revenue, mean tenure and mean revenue."""
    data = RideData(spark, data_dir)
    active = data.lifetime_value.select("driver_id", "driver_revenue", F.lit(True).alias("_active"))
    cohort = data.tenure.where(F.col("onboard_date").isNotNull()).join(active, "driver_id", "left")
    return cohort.groupBy("onboard_date").agg(
        F.count(F.lit(1)).alias("n_drivers"), F.count_if(F.col("_active").isNotNull()).alias("n_active"),
        F.avg("tenure_days").alias("mean_tenure_days"), F.avg("driver_revenue").alias("mean_revenue"))


def day_part_driver_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete drivers per day part, night left out."""
    comp = complete_features(RideData(spark, data_dir))
    return comp.where(F.col("day_part") != "night").groupBy("day_part").agg(F.count(F.lit(1)).alias("n_drivers"))


def revenue_box_stats_day_part(spark: SparkSession, data_dir: str, include_night: bool = True) -> DataFrame:
    """Box-plot statistics of lifetime revenue by day part."""
    lv = RideData(spark, data_dir).frozen_lifetime_value.where(F.col("day_part").isNotNull())
    if not include_night:
        lv = lv.where(F.col("day_part") != "night")
    return box_stats(lv.select("day_part", "driver_revenue"), "day_part", "driver_revenue")


def revenue_box_stats_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of lifetime revenue by mean active month."""
    lv = RideData(spark, data_dir).frozen_lifetime_value.where(F.col("top_month").isNotNull())
    return box_stats(lv.select("top_month", "driver_revenue"), "top_month", "driver_revenue")


def tenure_date_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """30-bin histograms of tenure days and of last-ride dates (days since 1970-01-01)."""
    lv = RideData(spark, data_dir).frozen_lifetime_value.select(
        "tenure_days", F.datediff(F.col("last_ride_date"), _epoch()).alias("last_ride_days"))
    tenure = centred_histogram(lv, "tenure_days", bins, label="tenure_days")
    last = centred_histogram(lv, "last_ride_days", bins, label="last_ride_date")
    return tenure.unionByName(last)


def retention_density(spark: SparkSession, data_dir: str, points: int = 512) -> DataFrame:
    """Kernel densities of onboarding dates and last-ride dates of revenue drivers."""
    lv = RideData(spark, data_dir).frozen_lifetime_value
    long = lv.select(F.inline(F.array(
        F.struct(F.lit("onboard_date").alias("date_type"), F.datediff("onboard_date", _epoch()).alias("days")),
        F.struct(F.lit("last_ride_date").alias("date_type"), F.datediff("last_ride_date", _epoch()).alias("days")))))
    return kernel_density(long, "date_type", "days", points)


def _metric_trends(data: RideData) -> DataFrame:
    """Observations (trend, x, y) of all metric trends."""
    return data.frozen_features.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("trend"), F.col(xc).cast("double").alias("x"), F.col(yc).cast("double").alias("y"))
        for name, yc, xc in TRENDS])))


def smoothed_trends(spark: SparkSession, data_dir: str, points: int = 80, span: float = 0.75) -> DataFrame:
    """Local quadratic trends of driver metrics against each other on an 80-point grid."""
    return loess_grid(_metric_trends(RideData(spark, data_dir)), "trend", "x", "y", points, span)


def trend_confidence_bands(spark: SparkSession, data_dir: str, points: int = 80, span: float = 0.75) -> DataFrame:
    """The smoothed trends with 95% confidence bands, and those of predicted revenue and tenure over driver rank."""
    data = RideData(spark, data_dir)
    observations = _metric_trends(data)
    for name, scored in (("revenue_prediction", predicted_revenue(data)), ("tenure_prediction", predicted_tenure(data))):
        observations = observations.unionByName(scored.select(
            F.lit(name).alias("trend"), F.col("position").cast("double").alias("x"), F.col("pred").alias("y")))
    return loess_bands(observations, "trend", "x", "y", points, span)


def driver_churn_flags(spark: SparkSession, data_dir: str, gap_days: int = 14, period_end: str | None = None) -> DataFrame:
    """Roster drivers whose last ride lies more than ``gap_days`` before the end of the observed period.

    A driver's last ride date is the date of the latest readable stage time of
    their rides.  The period ends on the latest such date over all rides,
    unless ``period_end`` (``YYYY-MM-DD``) is given.  Drivers without a
    readable ride time get nulls: they cannot be judged.
    """
    data = RideData(spark, data_dir)
    last = data.summary.select("driver_id", F.to_date("last_event_time").alias("last_ride_date"))
    if period_end is None:
        # The driver-grain table is read twice (period end, then flags): computed once.
        checkpoint_dir(spark)
        last = last.checkpoint(eager=True)
        period_end = last.agg(F.max("last_ride_date")).first()[0]
    roster = data.drivers.select("driver_id").join(last, "driver_id", "left")
    end = F.lit(period_end).cast("date")
    days = F.datediff(end, F.col("last_ride_date"))
    return roster.select("driver_id", "last_ride_date", end.alias("period_end"), days.alias("days_inactive"),
                         (days > gap_days).alias("churned"))
