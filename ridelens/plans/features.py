"""Per-driver behaviour: tenure, stage times, day parts, ride sizes, surge and weekly revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.calendar import day_part, week_from_january_first
from ridelens.functions.fares import miles, minutes
from ridelens.operators.quantiles import exact_quantiles
from ridelens.operators.rides import LAPSES, events_by_ride
from ridelens.plans.context import FEATURE_COLUMNS, RideData
from ridelens.session import checkpoint_dir
from ridelens.sources.tables import STAGES


def driver_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from onboarding to the last recorded ride event, per roster driver."""
    return RideData(spark, data_dir).tenure.select("driver_id", "onboard_date", "last_ride_date", "tenure_days")


def event_time_profile(spark: SparkSession, data_dir: str, clock_offset_seconds: int = 0) -> DataFrame:
    """Mean and total clock time (seconds since midnight) of each stage, per driver.

    Times are read as written; ``clock_offset_seconds`` moves every stage time
    first, for an export whose clock is off by a fixed amount.
    """
    m = RideData(spark, data_dir, clock_offset_seconds=clock_offset_seconds).metrics.where(F.col("n_events") > 0)
    cols = [c for s in STAGES for c in (f"{s}_mean", f"{s}_total")]
    return m.select("driver_id", *cols)


def stage_lapses(spark: SparkSession, data_dir: str, as_reference: bool = False) -> DataFrame:
    """Mean true elapsed seconds between stage pairs, per driver.

    With ``as_reference`` the lapse is the difference of the two stages' mean
    clock times, as the original analysis computed it (a ride across midnight
    then subtracts a day).
    """
    m = RideData(spark, data_dir).metrics.where(F.col("n_events") > 0)
    if as_reference:
        return m.select("driver_id", *[(F.col(f"{b}_mean") - F.col(f"{a}_mean")).alias(name) for name, a, b in LAPSES])
    return m.select("driver_id", *[name for name, _, _ in LAPSES])


def normalized_stage_lapses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference of stage means over difference of stage totals, per driver."""
    m = RideData(spark, data_dir).metrics.where(F.col("n_events") > 0)
    return m.select("driver_id", "requested_arrived_norm", "accepted_arrived_norm", "requested_dropped_off_norm")


# Queries about accepted rides read one stage of the event log.
ACCEPTED = ("accepted_at",)


def _with_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return RideData(spark, data_dir, stages=ACCEPTED).metrics.where(F.col("accepted_at_count") > 0)


def mean_active_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean calendar month of accepted rides and its whole part."""
    return _with_accepted(spark, data_dir).select("driver_id", "month_mean", "top_month")


def driver_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual part of day from the mean whole hour of accepted rides."""
    return _with_accepted(spark, data_dir).select("driver_id", "mean_hour", "day_part", "day_part_code")


def weekend_ratio(spark: SparkSession, data_dir: str, as_reference: bool = False) -> DataFrame:
    """Accepted rides on Saturday and Sunday against weekday rides.

    With ``as_reference`` the "weekend" is the 6th and 7th day of the month, as
    in the original analysis.
    """
    prefix = "month_day_" if as_reference else ""
    weekend, weekday = F.col(f"{prefix}weekend_rides"), F.col(f"{prefix}weekday_rides")
    return _with_accepted(spark, data_dir).select(
        "driver_id", weekend.cast("long").alias("weekend_rides"), weekday.cast("long").alias("weekday_rides"),
        F.try_divide(weekend.cast("double"), weekday.cast("double")).alias("weekend_ratio"))


def rides_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rides of revenue drivers, counted by the part of day of each acceptance.

    Rides are first reduced to (driver, day part) counts, so the join with the
    revenue drivers happens at driver grain.
    """
    data = RideData(spark, data_dir, stages=ACCEPTED)
    per_driver = (data.grain.where(F.col("has_accepted_at"))
                  .groupBy("driver_id", day_part(F.hour("accepted_at")).alias("day_part"))
                  .agg(F.count(F.lit(1)).alias("n")))
    kept = per_driver.join(data.revenue.select("driver_id"), "driver_id", "left_semi")
    return kept.groupBy("day_part").agg(F.sum("n").cast("long").alias("n_rides"))


def onboarding_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onboarding date with its month and day of month."""
    d = RideData(spark, data_dir).drivers
    return d.select("driver_id", "onboard_date", F.month("onboard_date").alias("onboard_month"),
                    F.dayofmonth("onboard_date").alias("onboard_day"))


def ride_stats(spark: SparkSession, data_dir: str, as_reference: bool = False) -> DataFrame:
    """Total and mean ride miles and minutes.

    With ``as_reference`` each ride counts once per event row (at least once),
    as the original analysis computed these on its joined table: totals are
    weighted sums and means are weighted means.  This reads the event log.
    """
    data = RideData(spark, data_dir)
    if not as_reference:
        return data.ride_metrics.select("driver_id", "total_miles", "mean_miles", "total_minutes", "mean_minutes")
    w = F.greatest(F.col("n_events"), F.lit(1))
    per_driver = data.grain.groupBy("driver_id").agg(
        F.sum(w).alias("_w"),
        F.count_if(F.col("ride_distance").isNull()).alias("_null_distance"),
        F.count_if(F.col("ride_duration").isNull()).alias("_null_duration"),
        F.sum(miles(F.col("ride_distance")) * w).alias("_miles"),
        F.sum(minutes(F.col("ride_duration")) * w).alias("_minutes"))
    known = per_driver.join(data.raw("drivers").select("driver_id"), "driver_id", "left_semi")
    miles_ok, minutes_ok = F.col("_null_distance") == 0, F.col("_null_duration") == 0
    return known.select("driver_id",
                        F.when(miles_ok, F.col("_miles")).alias("total_miles"),
                        F.when(miles_ok, F.col("_miles") / F.col("_w")).alias("mean_miles"),
                        F.when(minutes_ok, F.col("_minutes")).alias("total_minutes"),
                        F.when(minutes_ok, F.col("_minutes") / F.col("_w")).alias("mean_minutes"))


def normalized_ride_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over total for miles and minutes."""
    return RideData(spark, data_dir).ride_metrics.select("driver_id", "distance_norm", "duration_norm")


def mean_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each ride's miles per hour."""
    return RideData(spark, data_dir).ride_metrics.select("driver_id", "mean_mph")


def surge_ride_count(spark: SparkSession, data_dir: str, as_reference: bool = False) -> DataFrame:
    """Distinct rides with a non-zero surge (0 when none; null when none with ``as_reference``)."""
    count = F.col("prime_time_counts").cast("long")
    if as_reference:
        count = F.when(count > 0, count)
    return RideData(spark, data_dir).ride_metrics.select("driver_id", count.alias("prime_time_counts"))


def surge_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surge rides beside all rides and their share."""
    return RideData(spark, data_dir).ride_metrics.select("driver_id", "num_rides",
                                                    F.col("prime_time_counts").cast("long"), "num_prime_num_rides")


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean revenue per active (year, week) of acceptance, per revenue driver."""
    lv = RideData(spark, data_dir, stages=ACCEPTED).lifetime_value
    return lv.select("driver_id", F.col("active_weeks").cast("long").alias("active_weeks"), "weekly_driver_revenue")


def weekly_revenue_as_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue weighted by rides per week, week numbers without the year."""
    data = RideData(spark, data_dir, stages=ACCEPTED)
    return (data.revenue.select("driver_id").join(data.weekly_weighted, "driver_id", "left")
            .select("driver_id", F.coalesce(F.col("active_weeks"), F.lit(0)).cast("long").alias("active_weeks"),
                    "weekly_driver_revenue"))


def rides_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rides over weeks of tenure."""
    return RideData(spark, data_dir).lifetime_value.select("driver_id", "tenure_weeks", "mean_rides_per_week")


def trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total ride seconds and metres, and each per distinct ride."""
    return RideData(spark, data_dir).ride_metrics.select("driver_id", "total_duration_seconds", "total_distance_metres",
                                                    "mean_duration", "mean_distance")


def driver_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide per-driver feature table (not written)."""
    return RideData(spark, data_dir).features


def missing_count(columns: list[tuple[str, str]]):
    """Number of null (or NaN, for floating columns) cells among ``columns`` of (name, type)."""
    parts = []
    for name, dtype in columns:
        miss = F.col(name).isNull()
        if dtype in ("double", "float"):
            miss = miss | F.isnan(name)
        parts.append(miss.cast("int"))
    return sum(parts)


def complete_driver_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each feature-table driver has every feature present."""
    feats = RideData(spark, data_dir).features
    n_missing = missing_count([(c, t) for c, t in feats.dtypes if c != "driver_id"]).cast("int")
    return feats.select("driver_id", (n_missing == 0).alias("complete"), n_missing.alias("n_missing"))


def complete_features(data: RideData) -> DataFrame:
    """Rows of the feature table with no null or NaN feature."""
    feats = data.frozen_features
    return feats.where(missing_count([(c, t) for c, t in feats.dtypes if c != "driver_id"]) == 0)


def ride_stage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per ride of the event log with stage times and true elapsed seconds."""
    ev = events_by_ride(RideData(spark, data_dir).raw("ride_events"))
    n_stages = sum(F.col(s).isNotNull().cast("int") for s in STAGES)
    return ev.select("ride_id", *STAGES,
                     *[F.timestamp_diff("SECOND", F.col(a), F.col(b)).alias(name) for name, a, b in LAPSES],
                     n_stages.cast("int").alias("n_stages"))


def approx_weekly_active_drivers(spark: SparkSession, data_dir: str, rsd: float = 0.008) -> DataFrame:
    """Distinct drivers (HyperLogLog++ sketch) and exact distinct rides per week of acceptance."""
    grain = RideData(spark, data_dir, stages=ACCEPTED).grain.where(F.col("accepted_at").isNotNull())
    return (grain.groupBy(F.year("accepted_at").alias("year"), week_from_january_first(F.col("accepted_at")).alias("week"))
            .agg(F.approx_count_distinct("driver_id", rsd).alias("active_drivers"),
                 F.count(F.lit(1)).alias("rides")))


def stage_lapse_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of true elapsed seconds between stage pairs over every ride of the event log.

    Grouped by the part of day of the ride's acceptance (null when the ride
    has no readable acceptance time).  A lapse is present when both of its
    stages have a readable time.  Quartiles are exact (see :func:`exact_quantiles`)
    and take a few passes over the lapses, which are checkpointed once.
    """
    checkpoint_dir(spark)
    rides = _ride_lapses(spark, data_dir).checkpoint(eager=True)
    rows = [(r["lapse"], r["day_part"], r["n"], r["min"], r["q0"], r["q1"], r["q2"], r["max"])
            for r in _lapse_quartiles(_one_row_per_lapse(rides))]
    schema = "lapse string, day_part string, n bigint, min double, q1 double, median double, q3 double, max double"
    return spark.createDataFrame(rows, schema)


def _ride_lapses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day part and true elapsed seconds of each stage pair, one row per ride of the event log."""
    rides = events_by_ride(RideData(spark, data_dir).raw("ride_events"))
    return rides.select("ride_id", day_part(F.hour("accepted_at")).alias("day_part"),
                        *[F.timestamp_diff("SECOND", F.col(a), F.col(b)).alias(name) for name, a, b in LAPSES])


def _one_row_per_lapse(rides: DataFrame) -> DataFrame:
    """Long table (ride_id, day_part, lapse, seconds)."""
    return rides.select("ride_id", "day_part", F.inline(F.array(*[
        F.struct(F.lit(name).alias("lapse"), F.col(name).cast("double").alias("seconds")) for name, _, _ in LAPSES])))


def _lapse_quartiles(lapses: DataFrame) -> list[dict]:
    return exact_quantiles(lapses, "seconds", (0.25, 0.5, 0.75), groups=("lapse", "day_part"))


def stage_lapse_outliers(spark: SparkSession, data_dir: str, coef: float = 1.5) -> DataFrame:
    """Rides whose elapsed seconds between a stage pair lie outside the box-plot fences of their day part.

    Fences are q1 - coef * IQR and q3 + coef * IQR of the exact quartiles of
    that lapse and day part (as in :func:`stage_lapse_distribution`), for
    quarantine review.  The lapses are checkpointed once, one row per ride: they
    are read for the quartiles and again for the comparison.  At most 15 (lapse, day part)
    fence pairs exist, passed to the comparison as a literal map.
    """
    checkpoint_dir(spark)
    rides = _ride_lapses(spark, data_dir).checkpoint(eager=True)
    lapses = _one_row_per_lapse(rides).where(F.col("seconds").isNotNull())
    fences = {}
    for r in _lapse_quartiles(lapses):
        iqr = r["q2"] - r["q0"]
        fences[f"{r['lapse']}|{r['day_part'] or ''}"] = (r["q0"] - coef * iqr, r["q2"] + coef * iqr)
    schema = "ride_id string, lapse string, day_part string, seconds double, lower_fence double, upper_fence double"
    if not fences:
        return spark.createDataFrame([], schema)
    key = F.concat_ws("|", F.col("lapse"), F.coalesce(F.col("day_part"), F.lit("")))
    lo_map = F.create_map(*[x for k, (lo, _) in fences.items() for x in (F.lit(k), F.lit(lo))])
    hi_map = F.create_map(*[x for k, (_, hi) in fences.items() for x in (F.lit(k), F.lit(hi))])
    out = lapses.select("ride_id", "lapse", "day_part", "seconds",
                        F.element_at(lo_map, key).alias("lower_fence"), F.element_at(hi_map, key).alias("upper_fence"))
    return out.where((F.col("seconds") < F.col("lower_fence")) | (F.col("seconds") > F.col("upper_fence")))


__all__ = ["FEATURE_COLUMNS"]
