"""Shared inputs of the queries, built lazily from one data folder.

``RideData`` reads the three raw tables once and exposes the derived frames
the queries share: distinct drivers with parsed onboarding dates, the ride
grain, the driver summary and metrics, lifetime value and the wide feature
table.  Frames are plain lazy DataFrames; within one query Spark reuses
identical exchanges, and jobs that fan out to many outputs persist the
feature table themselves.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.fares import DEFAULT_RATES, RateCard
from ridelens.functions.parsing import parse_onboard_date
from ridelens.operators.drivers import (
    driver_metrics,
    driver_summary_from_weeks,
    driver_week_summary,
    ride_metrics,
    ride_summary,
    weighted_weekly_revenue_from_weeks,
)
from ridelens.operators.rides import STAGES, distinct_drivers, distinct_rides, priced_rides, ride_grain
from ridelens.session import checkpoint_dir
from ridelens.sources.tables import read_table


# Columns of the wide per-driver feature table, in order.
FEATURE_COLUMNS = (
    "driver_id", "driver_revenue", "num_rides", "tenure_days",
    "requested_at_mean", "accepted_at_mean", "arrived_at_mean", "picked_up_at_mean", "dropped_off_at_mean",
    "day_part", "prime_time_counts", "num_prime_num_rides",
    "requested_arrived", "accepted_arrived", "requested_dropped_off", "mean_mph",
    "weekly_driver_revenue", "mean_rides_per_week", "mean_duration", "mean_distance",
)


class RideData:
    """Lazily derived frames over ``<data_dir>/{drivers,rides,ride_events}.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str, rates: RateCard = DEFAULT_RATES,
                 tables: dict[str, DataFrame] | None = None, clock_offset_seconds: int = 0,
                 stages: tuple[str, ...] = STAGES):
        self.spark = spark
        self.data_dir = data_dir
        self.rates = rates
        self._tables = tables or {}
        # Stages of the event log that the query needs; rows of other stages are filtered in the scan.
        self.stages = stages
        # Whether rides and events are stored in buckets by ride.
        self.by_ride = False
        # Whether ``features`` is a written table.
        self.features_written = False
        # Seconds added to every stage time, for exports whose clock is shifted; 0 reads times as written.
        self.clock_offset_seconds = clock_offset_seconds

    @classmethod
    def from_frames(cls, spark: SparkSession, drivers: DataFrame, rides: DataFrame, ride_events: DataFrame,
                    rates: RateCard = DEFAULT_RATES, by_ride: bool = False) -> "RideData":
        """Build from already loaded raw frames (for example CSV reads, stream batches or bucketed tables)."""
        data = cls(spark, "", rates, {"drivers": drivers, "rides": rides, "ride_events": ride_events})
        data.by_ride = by_ride
        return data

    def raw(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    @cached_property
    def frozen_lifetime_value(self) -> DataFrame:
        """Lifetime-value drivers with their metrics, checkpointed once for multi-pass statistics."""
        checkpoint_dir(self.spark)
        return self.lifetime_value.checkpoint(eager=True)

    @cached_property
    def frozen_revenue(self) -> DataFrame:
        """``revenue`` checkpointed once, for statistics that take several passes over it."""
        checkpoint_dir(self.spark)
        return self.revenue.checkpoint(eager=True)

    @cached_property
    def frozen_features(self) -> DataFrame:
        """The feature table computed once and checkpointed, for statistics that take several passes."""
        checkpoint_dir(self.spark)
        return self.features.checkpoint(eager=True)

    @cached_property
    def drivers(self) -> DataFrame:
        """Distinct drivers with ``onboard_date``."""
        return distinct_drivers(self.raw("drivers")).withColumn(
            "onboard_date", parse_onboard_date(F.col("driver_onboard_date")))

    @cached_property
    def rides(self) -> DataFrame:
        return distinct_rides(self.raw("rides"), self.by_ride)

    @cached_property
    def ride_totals(self) -> DataFrame:
        """Ride-only counts, sums and metrics per driver_id seen in rides; the event log is not read."""
        return ride_metrics(ride_summary(priced_rides(self.rides, self.rates)))

    @cached_property
    def ride_metrics(self) -> DataFrame:
        """``ride_totals`` of roster drivers (a semi-join: roster copies cannot repeat a driver)."""
        return self.ride_totals.join(self.raw("drivers").select("driver_id"), "driver_id", "left_semi")

    @cached_property
    def revenue(self) -> DataFrame:
        """Lifetime value from the roster and the rides alone: known drivers with no unpriced ride."""
        return self.ride_metrics.where(F.col("n_null_fare") == 0).select("driver_id", "num_rides", "driver_revenue")

    @cached_property
    def grain(self) -> DataFrame:
        """Distinct rides (of any driver) with fares and stage times."""
        return ride_grain(self.raw("rides"), self.raw("ride_events"), self.rates, self.clock_offset_seconds,
                          self.stages, self.by_ride)

    @cached_property
    def weeks(self) -> DataFrame:
        """Counts and sums per driver and week of acceptance: the one shuffle of the ride grain."""
        return driver_week_summary(self.grain)

    @cached_property
    def summary(self) -> DataFrame:
        """Driver summary over every driver_id seen in rides."""
        return driver_summary_from_weeks(self.weeks)

    @cached_property
    def metrics(self) -> DataFrame:
        """Metrics of drivers in the roster with at least one ride, with onboarding and tenure."""
        joined = self.summary.join(self.drivers.select("driver_id", "onboard_date"), "driver_id")
        out = driver_metrics(joined)
        out = out.withColumn("tenure_days", F.datediff("last_ride_date", "onboard_date"))
        return out.withColumns({
            "tenure_weeks": F.col("tenure_days") / F.lit(7.0),
            "mean_rides_per_week": F.try_divide(F.col("num_rides").cast("double"), F.col("tenure_days") / F.lit(7.0)),
        })

    @cached_property
    def tenure(self) -> DataFrame:
        """Tenure of every distinct driver of the roster, rides or not."""
        last = driver_metrics(self.summary).select("driver_id", "last_ride_date")
        return (self.drivers.select("driver_id", "onboard_date")
                .join(last, "driver_id", "left")
                .withColumn("tenure_days", F.datediff("last_ride_date", "onboard_date")))

    @cached_property
    def lifetime_value(self) -> DataFrame:
        """Known drivers with at least one ride and no unpriced ride."""
        return self.metrics.where(F.col("n_null_fare") == 0)

    @cached_property
    def weekly(self) -> DataFrame:
        """Active weeks and mean weekly revenue per driver (part of the driver summary)."""
        return self.summary.select("driver_id", "active_weeks", "weekly_driver_revenue")

    @cached_property
    def weekly_weighted(self) -> DataFrame:
        return weighted_weekly_revenue_from_weeks(self.weeks)

    @cached_property
    def features(self) -> DataFrame:
        """Wide per-driver feature table over the lifetime-value drivers."""
        return self.lifetime_value.select(*FEATURE_COLUMNS)

    def use_features(self, features: DataFrame) -> "RideData":
        """Serve ``features`` (for example a written feature table) instead of deriving it."""
        self.__dict__["features"] = features
        self.__dict__["frozen_features"] = features
        return self
