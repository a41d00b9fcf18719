"""Driver grain: every per-driver metric from one aggregation of the ride grain.

``driver_summary`` computes, in one partially aggregated ``groupBy`` on
``driver_id``, the counts and sums that all driver metrics need (map-side
combine keeps a driver with a tenth of all rides from overloading a task).
``driver_metrics`` then derives the metrics as plain column expressions, and
the null rules (one missing input voids a metric) are count guards on the
same row.  Weekly revenue needs a second grouping by week and is the only
metric joined on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.calendar import day_part, day_part_code, is_weekend, time_of_day, week_from_january_first
from ridelens.functions.fares import METRES_PER_MILE, ride_speed_mph
from ridelens.operators.rides import LAPSES
from ridelens.sources.tables import STAGES

_ACC = "accepted_at"


def _ride_aggregates() -> list[tuple[str, Column, str]]:
    """Summary columns that need only the priced rides, not the event log."""
    speed = ride_speed_mph(F.col("ride_distance"), F.col("ride_duration"))
    return [
        ("num_rides", F.count(F.lit(1)), "sum"),
        ("n_null_fare", F.count_if(F.col("price_per_trip_adj").isNull()), "sum"),
        ("revenue_sum", F.sum("price_per_trip_adj"), "sum"),
        ("n_null_distance", F.count_if(F.col("ride_distance").isNull()), "sum"),
        ("distance_sum", F.sum("ride_distance"), "sum"),
        ("miles_sum", F.sum(F.col("ride_distance") / F.lit(METRES_PER_MILE)), "sum"),
        ("n_null_duration", F.count_if(F.col("ride_duration").isNull()), "sum"),
        ("duration_sum", F.sum("ride_duration"), "sum"),
        ("minutes_sum", F.sum(F.col("ride_duration") / F.lit(60.0)), "sum"),
        ("n_null_speed", F.count_if(speed.isNull()), "sum"),
        ("speed_sum", F.sum(speed), "sum"),
        ("prime_time_counts", F.count_if(F.col("ride_prime_time").isNotNull() & (F.col("ride_prime_time") != 0)), "sum"),
    ]


def _summary_aggregates() -> list[tuple[str, Column, str]]:
    """(name, aggregate over rides, how partial results combine) for every summary column."""
    acc = F.col(_ACC)
    weight = F.greatest(F.col("n_events"), F.lit(1))
    aggs: list[tuple[str, Column, str]] = _ride_aggregates() + [
        ("weighted_rows", F.sum(weight), "sum"),
        ("weighted_revenue_sum", F.sum(F.col("price_per_trip_adj") * weight), "sum"),
        ("n_rides_without_events", F.count_if(F.col("n_events") == 0), "sum"),
        ("n_events", F.sum("n_events"), "sum"),
        ("n_unreadable_events", F.sum("n_unreadable"), "sum"),
        ("last_event_time", F.max("last_event_time"), "max"),
        ("accepted_month_sum", F.sum(F.month(acc)), "sum"),
        ("accepted_hour_sum", F.sum(F.hour(acc)), "sum"),
        ("weekend_rides", F.count_if(is_weekend(acc)), "sum"),
        ("weekday_rides", F.count_if(~is_weekend(acc)), "sum"),
        # The original analysis took the 6th and 7th day of the month as the weekend.
        ("month_day_weekend_rides", F.count_if(F.dayofmonth(acc).isin(6, 7)), "sum"),
        ("month_day_weekday_rides", F.count_if(~F.dayofmonth(acc).isin(6, 7)), "sum"),
    ]
    for s in STAGES:
        aggs += [
            (f"{s}_count", F.count_if(F.col(f"has_{s}")), "sum"),
            (f"{s}_bad", F.count_if(F.col(f"bad_{s}")), "sum"),
            (f"{s}_tod_sum", F.sum(time_of_day(F.col(s)).cast("double")), "sum"),
        ]
    for name, a, b in LAPSES:
        both = F.col(f"has_{a}") & F.col(f"has_{b}")
        aggs += [
            (f"{name}_count", F.count_if(both), "sum"),
            (f"{name}_bad", F.count_if(both & (F.col(f"bad_{a}") | F.col(f"bad_{b}"))), "sum"),
            (f"{name}_sum", F.sum(F.when(both, F.col(name)).cast("double")), "sum"),
        ]
    return aggs


def driver_week_summary(grain: DataFrame) -> DataFrame:
    """Counts and sums per driver and (year, week) of acceptance; rides never accepted get null weeks.

    This is the only shuffle of the ride grain: both the driver summary and
    weekly revenue roll up from it, and a driver with many rides is spread
    over its weeks.
    """
    acc = F.col(_ACC)
    return grain.groupBy("driver_id", F.year(acc).alias("year"), week_from_january_first(acc).alias("week")).agg(
        *[agg.alias(name) for name, agg, _ in _summary_aggregates()])


def driver_summary_from_weeks(weeks: DataFrame) -> DataFrame:
    """Roll the weekly summary up to one row per driver."""
    combine = {"sum": F.sum, "max": F.max}
    active = F.col("week").isNotNull()
    return weeks.groupBy("driver_id").agg(
        *[combine[how](name).alias(name) for name, _, how in _summary_aggregates()],
        F.count_if(active).alias("active_weeks"),
        F.avg(F.when(active, F.col("revenue_sum"))).alias("weekly_driver_revenue"))


def ride_summary(priced_rides: DataFrame) -> DataFrame:
    """Counts and sums per driver_id over distinct priced rides, without the event log.

    Revenue, ride counts, distances, durations, speeds and surge counts need
    only the ride table, so queries of those read neither the event log nor
    pay for its shuffle.
    """
    return priced_rides.groupBy("driver_id").agg(*[agg.alias(name) for name, agg, _ in _ride_aggregates()])


def driver_summary(grain: DataFrame) -> DataFrame:
    """Counts and sums per driver_id over the distinct rides of the ride grain."""
    return driver_summary_from_weeks(driver_week_summary(grain))


def _guarded_mean(total: str, count: str, bad: str) -> Column:
    return F.when((F.col(count) > 0) & (F.col(bad) == 0), F.col(total) / F.col(count))


def ride_metrics(summary: DataFrame) -> DataFrame:
    """Add the metrics that need only ride columns of the summary (see :func:`ride_summary`)."""
    n = F.col("num_rides")
    out = summary.withColumns({
        "driver_revenue": F.when(F.col("n_null_fare") == 0, F.col("revenue_sum")),
        "total_miles": F.when(F.col("n_null_distance") == 0, F.col("miles_sum")),
        "total_minutes": F.when(F.col("n_null_duration") == 0, F.col("minutes_sum")),
        "total_duration_seconds": F.when(F.col("n_null_duration") == 0, F.col("duration_sum")),
        "total_distance_metres": F.when(F.col("n_null_distance") == 0, F.col("distance_sum")),
        "mean_mph": F.when(F.col("n_null_speed") == 0, F.col("speed_sum") / n),
        "num_prime_num_rides": F.col("prime_time_counts") / n,
    })
    out = out.withColumns({
        "mean_miles": F.col("total_miles") / n,
        "mean_minutes": F.col("total_minutes") / n,
        "mean_duration": F.col("total_duration_seconds") / n,
        "mean_distance": F.col("total_distance_metres") / n,
    })
    return out.withColumns({
        "distance_norm": F.try_divide(F.col("mean_miles"), F.col("total_miles")),
        "duration_norm": F.try_divide(F.col("mean_minutes"), F.col("total_minutes")),
    })


def driver_metrics(summary: DataFrame) -> DataFrame:
    """Add every per-driver metric to the summary as column expressions."""
    n = F.col("num_rides")
    cols: dict[str, Column] = {
        "reference_revenue": F.when(F.col("n_null_fare") == 0, F.col("weighted_revenue_sum")),
        "last_ride_date": F.when((n > 0) & (F.col("n_rides_without_events") == 0)
                                 & (F.col("n_unreadable_events") == 0), F.to_date("last_event_time")),
    }
    for s in STAGES:
        guard = (F.col(f"{s}_count") > 0) & (F.col(f"{s}_bad") == 0)
        cols[f"{s}_mean"] = F.when(guard, F.col(f"{s}_tod_sum") / F.col(f"{s}_count"))
        cols[f"{s}_total"] = F.when(guard, F.col(f"{s}_tod_sum"))
    for name, _, _ in LAPSES:
        cols[name] = _guarded_mean(f"{name}_sum", f"{name}_count", f"{name}_bad")
    cols["month_mean"] = _guarded_mean("accepted_month_sum", f"{_ACC}_count", f"{_ACC}_bad")
    cols["mean_hour"] = _guarded_mean("accepted_hour_sum", f"{_ACC}_count", f"{_ACC}_bad")
    cols["weekend_ratio"] = F.try_divide(F.col("weekend_rides").cast("double"), F.col("weekday_rides").cast("double"))
    out = ride_metrics(summary).withColumns(cols)
    out = out.withColumns({
        "top_month": F.floor("month_mean").cast("int"),
        "day_part": day_part(F.col("mean_hour")),
    })
    out = out.withColumn("day_part_code", day_part_code(F.col("day_part")))
    for name, a, b in (("requested_arrived_norm", "requested_at", "arrived_at"),
                       ("accepted_arrived_norm", "accepted_at", "arrived_at"),
                       ("requested_dropped_off_norm", "requested_at", "dropped_off_at")):
        out = out.withColumn(name, F.try_divide(F.col(f"{b}_mean") - F.col(f"{a}_mean"),
                                                F.col(f"{b}_total") - F.col(f"{a}_total")))
    return out


def weekly_revenue_by_week(grain: DataFrame, with_year: bool = True) -> DataFrame:
    """Rides and fare sums per driver and week of acceptance (weeks start on 1 January)."""
    acc = F.col(_ACC)
    keys = [F.col("driver_id")]
    if with_year:
        keys.append(F.year(acc).alias("year"))
    keys.append(week_from_january_first(acc).alias("week"))
    return (grain.where(acc.isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rides"), F.sum("price_per_trip_adj").alias("revenue")))


def weekly_revenue_from_weeks(weeks: DataFrame) -> DataFrame:
    """Plain mean of weekly revenue over each driver's active (year, week) pairs."""
    active = weeks.where(F.col("week").isNotNull())
    return active.groupBy("driver_id").agg(F.count(F.lit(1)).alias("active_weeks"),
                                           F.avg("revenue_sum").alias("weekly_driver_revenue"))


def weighted_weekly_revenue_from_weeks(weeks: DataFrame) -> DataFrame:
    """Weekly revenue weighted by rides per week, with week numbers that ignore the year."""
    by_week = (weeks.where(F.col("week").isNotNull()).groupBy("driver_id", "week")
               .agg(F.sum("num_rides").alias("rides"), F.sum("revenue_sum").alias("revenue")))
    return by_week.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("active_weeks"),
        (F.sum(F.col("rides") * F.col("revenue")) / F.sum("rides")).alias("weekly_driver_revenue"))


def weekly_revenue(grain: DataFrame) -> DataFrame:
    """Plain mean of weekly revenue over each driver's active (year, week) pairs."""
    return weekly_revenue_from_weeks(driver_week_summary(grain))


def weekly_revenue_weighted(grain: DataFrame) -> DataFrame:
    """Weekly revenue weighted by rides per week, with week numbers that ignore the year."""
    return weighted_weekly_revenue_from_weeks(driver_week_summary(grain))
