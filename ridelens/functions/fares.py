"""Ride units, the rate card and the fare limits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metres in one mile, used to convert ride distances.
METRES_PER_MILE = 1609.34


@dataclass(frozen=True)
class RateCard:
    """Rate card in dollars: base, per mile, per minute, an unsurged service fee and fare limits."""

    base: float = 2.0
    per_mile: float = 1.15
    per_minute: float = 0.22
    service_fee: float = 1.75
    minimum_fare: float = 5.0
    maximum_fare: float = 400.0


DEFAULT_RATES = RateCard()


def miles(distance_metres: Column) -> Column:
    return distance_metres / F.lit(METRES_PER_MILE)


def minutes(duration_seconds: Column) -> Column:
    return duration_seconds / F.lit(60.0)


def surge_fraction(prime_time_percent: Column) -> Column:
    return prime_time_percent / F.lit(100.0)


def ride_fare(distance: Column, duration: Column, prime_time: Column, rates: RateCard = DEFAULT_RATES) -> Column:
    """(base + per_mile*miles + per_minute*minutes) * (1 + surge) + fee; null if a measure is null."""
    metered = F.lit(rates.base) + F.lit(rates.per_mile) * miles(distance) + F.lit(rates.per_minute) * minutes(duration)
    return metered * (F.lit(1.0) + surge_fraction(prime_time)) + F.lit(rates.service_fee)


def clamp_fare(fare: Column, rates: RateCard = DEFAULT_RATES) -> Column:
    """Raise fares below the minimum and lower those above the maximum; null stays null."""
    return (F.when(fare < rates.minimum_fare, F.lit(rates.minimum_fare))
            .when(fare > rates.maximum_fare, F.lit(rates.maximum_fare))
            .otherwise(fare))


def clamp_label(fare: Column, rates: RateCard = DEFAULT_RATES) -> Column:
    """'floor', 'cap' or 'none' for the limit applied; null for a null fare."""
    return (F.when(fare < rates.minimum_fare, F.lit("floor"))
            .when(fare > rates.maximum_fare, F.lit("cap"))
            .when(fare.isNotNull(), F.lit("none")))


def ride_speed_mph(distance: Column, duration: Column) -> Column:
    """Miles per hour of one ride; null if a measure is null or the duration is 0."""
    return F.try_divide(miles(distance), duration / F.lit(3600.0))
