"""Ride grain: one row per ride with its fare and its five stage times.

The event log is reduced to one row per ride in a single partially aggregated
shuffle on ``ride_id``.  Redelivered rows are identical copies of one record,
so presence flags and times taken with ``max``/``bool_or`` ignore them without
a separate distinct step; the raw row count is kept for quality checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.calendar import seconds_between, shift_seconds
from ridelens.functions.fares import DEFAULT_RATES, RateCard, clamp_fare, ride_fare
from ridelens.functions.parsing import parse_event_time
from ridelens.sources.tables import STAGES

# Stage pairs whose elapsed time is reported: (name, from stage, to stage).
LAPSES = (
    ("requested_arrived", "requested_at", "arrived_at"),
    ("accepted_arrived", "accepted_at", "arrived_at"),
    ("requested_dropped_off", "requested_at", "dropped_off_at"),
)


def distinct_drivers(drivers_raw: DataFrame) -> DataFrame:
    """One row per driver_id (rows equal in driver_id are copies, so a hash distinct suffices).

    Partitioning on driver_id alone first lets the later joins on driver_id
    reuse this exchange.
    """
    return drivers_raw.repartition("driver_id").distinct()


def distinct_rides(rides_raw: DataFrame, by_ride: bool = False) -> DataFrame:
    """One row per ride_id (rows equal in ride_id are copies).

    Grouping on the two ids and taking ``max`` of the numeric measures keeps a
    hash aggregation and lets unused measures be pruned from the scan.  The
    rides are hash-partitioned on ride_id alone first: that one exchange serves
    both the grouping and the join with the per-ride event summary, so the
    ride table is shuffled once.  Copies are rare and scattered, so a map-side
    partial aggregation would remove almost nothing.  A table stored in buckets
    by ride (``by_ride``) needs no exchange at all.
    """
    measures = [c for c in rides_raw.columns if c not in ("ride_id", "driver_id")]
    placed = rides_raw if by_ride else rides_raw.repartition("ride_id")
    return placed.groupBy("ride_id", "driver_id").agg(*[F.max(c).alias(c) for c in measures])


def parsed_events(events_raw: DataFrame, clock_offset_seconds: int = 0) -> DataFrame:
    """Events with ``event_time``, moved by ``clock_offset_seconds`` when the export's clock is off."""
    return events_raw.withColumn("event_time", shift_seconds(parse_event_time(F.col("timestamp")), clock_offset_seconds))


def events_by_ride(events_raw: DataFrame, clock_offset_seconds: int = 0,
                   stages: Sequence[str] = STAGES) -> DataFrame:
    """One row per ride_id of the event log.

    With fewer ``stages`` only their rows are read: the filter reaches the scan,
    and the columns of the other stages are empty.

    For each stage ``s``: ``has_s`` (a row exists), ``s`` (its readable time)
    and ``bad_s`` (its row has a missing or unreadable time).  ``n_rows``
    counts raw rows with repeats, ``n_events`` distinct rows and
    ``n_unreadable`` distinct rows without a readable time.
    """
    if set(stages) != set(STAGES):
        events_raw = events_raw.where(F.col("event").isin(*stages))
    ev = parsed_events(events_raw, clock_offset_seconds)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for s in STAGES:
        is_s = F.col("event") == F.lit(s)
        aggs += [
            F.bool_or(is_s).alias(f"has_{s}"),
            F.max(F.when(is_s, F.col("event_time"))).alias(s),
            F.bool_or(is_s & F.col("event_time").isNull()).alias(f"bad_{s}"),
        ]
    out = ev.groupBy("ride_id").agg(*aggs)
    n_events = sum(F.col(f"has_{s}").cast("int") for s in STAGES)
    n_bad = sum(F.col(f"bad_{s}").cast("int") for s in STAGES)
    return out.withColumn("n_events", n_events).withColumn("n_unreadable", n_bad)


def priced_rides(rides: DataFrame, rates: RateCard = DEFAULT_RATES) -> DataFrame:
    fare = ride_fare(F.col("ride_distance"), F.col("ride_duration"), F.col("ride_prime_time"), rates)
    return rides.withColumn("price_per_trip", fare).withColumn("price_per_trip_adj", clamp_fare(F.col("price_per_trip"), rates))


def ride_grain(rides_raw: DataFrame, events_raw: DataFrame, rates: RateCard = DEFAULT_RATES,
               clock_offset_seconds: int = 0, stages: Sequence[str] = STAGES, by_ride: bool = False) -> DataFrame:
    """Distinct rides with fares, left-joined to their per-ride event summary.

    Rides without events keep null stage columns and ``n_events = 0``.  Both
    inputs are hash-partitioned on ``ride_id`` by their deduplication and
    aggregation, so the join adds no further exchange.  If both are stored in
    buckets by ride (``by_ride``) there is none.
    """
    rides = priced_rides(distinct_rides(rides_raw, by_ride), rates)
    joined = rides.join(events_by_ride(events_raw, clock_offset_seconds, stages), "ride_id", "left")
    filled = joined.withColumn("n_events", F.coalesce(F.col("n_events"), F.lit(0)))
    filled = filled.withColumn("n_unreadable", F.coalesce(F.col("n_unreadable"), F.lit(0)))
    filled = filled.withColumn("last_event_time", F.greatest(*[F.col(s) for s in STAGES]))
    for name, a, b in LAPSES:
        filled = filled.withColumn(name, seconds_between(F.col(a), F.col(b)))
    return filled
