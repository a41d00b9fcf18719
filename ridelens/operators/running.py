"""Running sums and maxima along time for keys of any size.

A window over all rows of a key puts them into one task, which a fleet account
with a tenth of all rides would hold up.  Here each task takes one day of one key.
What earlier days amount to comes from a table with one row per key and day.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Running(NamedTuple):
    """A running aggregate: the column, ``sum`` or ``max``, and whether the present row counts."""

    column: str
    kind: str
    with_present: bool = True


def with_running(df: DataFrame, key: str, time: str, aggregates: dict[str, Running]) -> DataFrame:
    """Add running aggregates over the rows of ``key`` in the order of ``time``, which must differ between its rows."""
    combine = {"sum": F.sum, "max": F.max}
    placed = df.withColumn("_day", F.to_date(time)).repartition(key, "_day")
    days = placed.groupBy(key, "_day").agg(*[combine[a.kind](a.column).alias(f"_{n}") for n, a in aggregates.items()])
    earlier_days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(key, "_day", *[combine[a.kind](f"_{n}").over(earlier_days).alias(f"_{n}")
                                        for n, a in aggregates.items()])
    out = placed.join(before, [key, "_day"])
    for name, a in aggregates.items():
        upto = Window.partitionBy(key, "_day").orderBy(time).rowsBetween(
            Window.unboundedPreceding, Window.currentRow if a.with_present else -1)
        today, past = combine[a.kind](a.column).over(upto), F.col(f"_{name}")
        both = F.greatest(past, today) if a.kind == "max" else F.coalesce(past, F.lit(0)) + F.coalesce(today, F.lit(0))
        out = out.withColumn(name, both)
    return out.drop("_day", *[f"_{n}" for n in aggregates])
