"""How drivers work over time: shifts, how long they stay, and what each onboarding week brings in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.functions.calendar import seconds_between, week_from_january_first
from ridelens.operators.running import Running, with_running
from ridelens.plans.context import RideData
from ridelens.plans.jobs import job_run, write_table
from ridelens.session import checkpoint_dir

FARE = "price_per_trip_adj"


def shifts(rides: DataFrame, gap_hours: float = 4.0) -> DataFrame:
    """Shifts of each driver from rides (driver_id, accepted_at, dropped_off_at, fare).

    A ride opens a new shift if it was accepted more than ``gap_hours`` after the
    last drop-off of all earlier rides; rides accepted at one moment share a shift.
    Rides are reduced to the moments at which some begin or end, so that one
    ordered pass gives the latest drop-off so far and the number under way.
    """
    begins = F.struct(F.col("accepted_at").alias("moment"), F.col("dropped_off_at").alias("until"), F.lit(1).alias("rides"),
                      F.coalesce("fare", F.lit(0.0)).alias("fare"), F.lit(1).alias("change"))
    ends = F.struct(F.col("dropped_off_at").alias("moment"), F.lit(None).cast("timestamp_ntz").alias("until"),
                    F.lit(0).alias("rides"), F.lit(0.0).alias("fare"), F.lit(-1).alias("change"))
    moments = (rides.select("driver_id", F.inline(F.array(begins, ends))).groupBy("driver_id", "moment")
               .agg(F.max("until").alias("until"), F.sum("rides").alias("rides"), F.sum("fare").alias("fare"),
                    F.sum("change").alias("change")))
    checkpoint_dir(rides.sparkSession)
    followed = with_running(moments.checkpoint(), "driver_id", "moment", {
        "busy_until": Running("until", "max", with_present=False), "at_once": Running("change", "sum")})
    gap = seconds_between(F.col("busy_until"), F.col("moment"))
    opened = F.when(F.col("busy_until").isNull() | (gap > gap_hours * 3600), 1).otherwise(0)
    numbered = with_running(followed.where(F.col("rides") > 0).withColumn("opened", opened).checkpoint(), "driver_id", "moment",
                            {"shift_no": Running("opened", "sum")})
    newly_busy = F.greatest(F.lit(0), seconds_between(F.greatest("moment", "busy_until"), F.col("until")))
    table = numbered.groupBy("driver_id", F.col("shift_no").cast("int").alias("shift_no")).agg(
        F.min("moment").alias("started_at"), F.max("until").alias("ended_at"), F.sum("rides").alias("n_rides"),
        F.sum("fare").alias("revenue"), F.sum(newly_busy).alias("busy_seconds"), F.max("at_once").alias("max_at_once"))
    hours = seconds_between(F.col("started_at"), F.col("ended_at")) / 3600.0
    return table.withColumn("revenue_per_hour", F.try_divide("revenue", hours))


def driver_shifts_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      gap_hours: float = 4.0) -> DataFrame:
    """Write the shifts of roster drivers with revenue per hour, busy time and the most rides under way at once."""
    with job_run(spark, data_dir, output_dir, "shifts") as out:
        data = RideData(spark, data_dir, stages=("accepted_at", "dropped_off_at"))
        rides = (data.grain.where(F.col("accepted_at") <= F.col("dropped_off_at"))
                 .join(data.raw("drivers").select("driver_id"), "driver_id", "left_semi")
                 .select("driver_id", "accepted_at", "dropped_off_at", F.col(FARE).alias("fare")))
        return write_table(shifts(rides, gap_hours), f"{out}/shifts")


def survival(stays: DataFrame) -> DataFrame:
    """Product-limit estimate per group from (driver_group, day, has_left), one row per driver.

    Drivers who are still active leave the count at their day without having left.
    """
    days = stays.groupBy("driver_group", "day").agg(F.count_if("has_left").alias("n_left"),
                                                    F.count_if(~F.col("has_left")).alias("n_active"))
    # One row per group and day from here on.
    by_day = Window.partitionBy("driver_group").orderBy("day")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    days = (days.withColumn("at_risk", F.sum(F.col("n_left") + F.col("n_active")).over(since))
            .withColumn("survival", F.product(1.0 - F.col("n_left") / F.col("at_risk")).over(upto)))
    step = (F.col("day") - F.lag("day", 1, 0).over(by_day)) * F.lag("survival", 1, 1.0).over(by_day)
    return (days.withColumn("step", step).withColumn("mean_days", F.sum("step").over(upto))
            .select("driver_group", "day", "at_risk", "n_left", "n_active", "survival", "mean_days"))


def driver_survival_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        inactive_days: int = 14) -> DataFrame:
    """Write how long drivers stay, overall and by usual time of work; active drivers count as unfinished.

    A driver has left whose last ride lies more than ``inactive_days`` before the
    latest ride of all drivers.
    """
    with job_run(spark, data_dir, output_dir, "survival") as out:
        drivers = write_table(RideData(spark, data_dir).metrics.select(
            "driver_id", "onboard_date", "day_part", F.to_date("last_event_time").alias("last_date"))
            .where(F.col("onboard_date").isNotNull() & F.col("last_date").isNotNull()), f"{out}/stays")
        end = drivers.agg(F.max("last_date")).first()[0]
        stays = drivers.select(
            F.explode(F.array(F.lit("all"), "day_part")).alias("driver_group"),
            F.datediff("last_date", "onboard_date").alias("day"),
            (F.datediff(F.lit(end).cast("date"), "last_date") > inactive_days).alias("has_left"))
        return write_table(survival(stays.where(F.col("driver_group").isNotNull() & (F.col("day") >= 0))), f"{out}/survival")


def revenue_since_onboarding(data: RideData) -> DataFrame:
    """Revenue per driver and day on which a ride was accepted, from the day of onboarding on."""
    by_day = (data.grain.where(F.col("accepted_at").isNotNull())
              .groupBy("driver_id", F.to_date("accepted_at").alias("ride_date")).agg(
                  F.coalesce(F.sum(FARE), F.lit(0.0)).alias("revenue")))
    return (by_day.join(data.drivers.select("driver_id", "onboard_date"), "driver_id")
            .where(F.col("ride_date") >= F.col("onboard_date"))
            .withColumn("age_days", F.datediff("ride_date", "onboard_date")))


def cohort_value_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write, per onboarding week and week since, how many drivers drive and what each has brought in so far.

    Every week that has begun for some driver of the cohort has a row, with or
    without rides; ``fully_observed`` tells whether it has ended for all of them.
    """
    with job_run(spark, data_dir, output_dir, "cohorts") as out:
        data = RideData(spark, data_dir, stages=("accepted_at",))
        earned = write_table(revenue_since_onboarding(data), f"{out}/daily_revenue")
        end = F.lit(earned.agg(F.max("ride_date")).first()[0]).cast("date")
        cohort = [F.year("onboard_date").alias("onboard_year"),
                  week_from_january_first(F.col("onboard_date")).alias("onboard_week")]
        keys = ["onboard_year", "onboard_week", "age_week"]
        weeks = (earned.groupBy("driver_id", *cohort, F.floor(F.col("age_days") / 7).cast("int").alias("age_week"))
                 .agg(F.sum("revenue").alias("revenue"))
                 .groupBy(*keys).agg(F.count(F.lit(1)).alias("active_drivers"), F.sum("revenue").alias("revenue")))
        cohorts = (data.drivers.where(F.col("onboard_date").isNotNull()).groupBy(*cohort).agg(
            F.count(F.lit(1)).alias("n_drivers"), F.min("onboard_date").alias("first"), F.max("onboard_date").alias("last"))
            .where(F.col("first") <= end))
        begun = F.floor(F.datediff(end, "first") / 7).cast("int")
        grid = cohorts.withColumn("age_week", F.explode(F.sequence(F.lit(0), begun)))
        so_far = Window.partitionBy("onboard_year", "onboard_week").orderBy("age_week").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        table = grid.join(weeks, keys, "left").fillna({"active_drivers": 0, "revenue": 0.0})
        return write_table(table.select(
            *keys, "n_drivers", "active_drivers", "revenue",
            (F.sum("revenue").over(so_far) / F.col("n_drivers")).alias("revenue_per_driver"),
            (F.datediff(end, "last") >= F.col("age_week") * 7 + 6).alias("fully_observed")), f"{out}/cohort_value")
