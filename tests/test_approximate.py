"""Approximate queries stay within their stated error against exact answers."""

import numpy as np
from pyspark.sql import functions as F

from ridelens.functions.calendar import week_from_january_first
from ridelens.operators.rides import priced_rides
from ridelens.plans import features, value
from ridelens.plans.context import RideData


def test_fare_percentiles_within_rank_error(spark, sf001):
    got = {r["p"]: (r["value"], r["n"]) for r in value.approx_fare_quantiles(spark, sf001).collect()}
    fares = np.sort(np.array([r[0] for r in priced_rides(RideData(spark, sf001).rides)
                              .where(F.col("price_per_trip_adj").isNotNull()).select("price_per_trip_adj").collect()]))
    n = len(fares)
    assert sorted(got) == list(range(1, 100))
    values = [got[p][0] for p in range(1, 100)]
    assert values == sorted(values) and 5.0 <= values[0] and values[-1] <= 400.0
    for p in range(1, 100):
        v, count = got[p]
        assert count == n
        lo, hi = np.searchsorted(fares, v, "left"), np.searchsorted(fares, v, "right")
        target = p / 100 * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_weekly_active_drivers_close_to_exact(spark, sf001):
    got = {(r["year"], r["week"]): r for r in features.approx_weekly_active_drivers(spark, sf001).collect()}
    grain = RideData(spark, sf001).grain.where(F.col("accepted_at").isNotNull())
    exact = {(r["year"], r["week"]): r for r in grain.groupBy(
        F.year("accepted_at").alias("year"), week_from_january_first(F.col("accepted_at")).alias("week")).agg(
        F.count_distinct("driver_id").alias("d"), F.count_distinct("ride_id").alias("r")).collect()}
    assert set(got) == set(exact)
    for k, row in exact.items():
        assert got[k]["rides"] == row["r"]
        assert abs(got[k]["active_drivers"] - row["d"]) <= max(1, 0.02 * row["d"])
