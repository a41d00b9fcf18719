"""Clock and calendar parts of stage times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day parts by whole clock hour: [0,6) night, [6,12) morning, [12,18) afternoon, else evening.
DAY_PART_BOUNDS = ((6, "night"), (12, "morning"), (18, "afternoon"))
DAY_PART_EVENING = "evening"
# Numeric codes of the day parts used in correlation tables.
DAY_PART_CODES = {"morning": 1, "afternoon": 2, "evening": 3, "night": 4}


def shift_seconds(ts: Column, seconds: int | float) -> Column:
    """Move a timestamp by a fixed number of seconds (a clock offset); 0 leaves it unchanged."""
    if not seconds:
        return ts
    return ts + F.make_dt_interval(secs=F.lit(float(seconds)).cast("decimal(18,6)"))


def time_of_day(ts: Column) -> Column:
    """Seconds since midnight of the clock time (0-86399), no zone shift."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def week_from_january_first(ts: Column) -> Column:
    """Seven-day blocks counted from 1 January: floor((day of year - 1) / 7) + 1."""
    return (F.floor((F.dayofyear(ts) - 1) / 7) + 1).cast("int")


def is_weekend(ts: Column) -> Column:
    """Saturday or Sunday (Spark's dayofweek: 1 = Sunday, 7 = Saturday)."""
    return F.dayofweek(ts).isin(1, 7)


def day_part(hour: Column) -> Column:
    """Label an hour (whole or mean) with its part of day; null stays null."""
    expr = None
    for bound, label in DAY_PART_BOUNDS:
        expr = F.when(hour < bound, F.lit(label)) if expr is None else expr.when(hour < bound, F.lit(label))
    return expr.when(hour.isNotNull(), F.lit(DAY_PART_EVENING))


def day_part_code(part: Column) -> Column:
    """morning 1, afternoon 2, evening 3, night 4; null otherwise."""
    expr = None
    for label, code in DAY_PART_CODES.items():
        expr = F.when(part == label, F.lit(code)) if expr is None else expr.when(part == label, F.lit(code))
    return expr.cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """True elapsed seconds from ``start`` to ``end`` (midnight crossings included)."""
    return F.timestamp_diff("SECOND", start, end)
