"""What is each driver worth: fares, lifetime value and its distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.fares import DEFAULT_RATES, RateCard, clamp_label, miles, minutes, surge_fraction
from ridelens.operators.histogram import centred_histogram
from ridelens.operators.order import average_rank, with_position
from ridelens.operators.quantiles import exact_quantiles
from ridelens.operators.rides import priced_rides
from ridelens.plans.context import RideData
from ridelens.session import checkpoint_dir

QUARTILES = (0.25, 0.5, 0.75)
SUMMARY_SCHEMA = "n bigint, min double, q1 double, median double, mean double, q3 double, max double"


def ride_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miles, minutes and surge fraction of every distinct ride."""
    rides = RideData(spark, data_dir).rides
    return rides.select("ride_id", "driver_id",
                        miles(F.col("ride_distance")).alias("miles"),
                        minutes(F.col("ride_duration")).alias("minutes"),
                        surge_fraction(F.col("ride_prime_time")).alias("surge"))


def ride_fare(spark: SparkSession, data_dir: str, rates: RateCard = DEFAULT_RATES) -> DataFrame:
    """Fare of every distinct ride from the rate card, before limits."""
    rides = priced_rides(RideData(spark, data_dir, rates).rides, rates)
    return rides.select("ride_id", "driver_id", "price_per_trip")


def fare_clamp(spark: SparkSession, data_dir: str, rates: RateCard = DEFAULT_RATES) -> DataFrame:
    """Fare limited to the rate card's range, with which limit applied."""
    rides = priced_rides(RideData(spark, data_dir, rates).rides, rates)
    return rides.select("ride_id", "price_per_trip", "price_per_trip_adj",
                        clamp_label(F.col("price_per_trip"), rates).alias("clamped"))


def fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, missing count, mean and exact quartiles of limited fares of known drivers' rides."""
    data = RideData(spark, data_dir)
    rides = priced_rides(data.rides).join(data.raw("drivers").select("driver_id"), "driver_id", "left_semi")
    # The quartiles take a few passes over the fares: one number per ride, priced once.
    checkpoint_dir(spark)
    fares = rides.select("price_per_trip_adj").checkpoint(eager=True)
    n, missing, mean = fares.agg(F.count(F.lit(1)), F.count_if(F.col("price_per_trip_adj").isNull()),
                                 F.avg("price_per_trip_adj")).first()
    row = _quartiles(fares, "price_per_trip_adj")
    schema = "n bigint, missing bigint, min double, q1 double, median double, mean double, q3 double, max double"
    return spark.createDataFrame([(n, missing, row["min"], row["q0"], row["q1"], mean, row["q2"], row["max"])], schema)


def _quartiles(values: DataFrame, column: str, count: str | None = None) -> dict:
    found = exact_quantiles(values, column, QUARTILES, count=count)
    return found[0] if found else dict.fromkeys(("n", "min", "q0", "q1", "q2", "max"))


def approx_fare_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Percentiles 1..99 of limited fares from a mergeable sketch (rank error about n / accuracy)."""
    fares = priced_rides(RideData(spark, data_dir).rides).where(F.col("price_per_trip_adj").isNotNull())
    probs = [p / 100.0 for p in range(1, 100)]
    agg = fares.agg(F.percentile_approx("price_per_trip_adj", probs, accuracy).alias("qs"),
                    F.count(F.lit(1)).alias("n"))
    return agg.select(F.posexplode("qs").alias("i", "value"), "n").select(
        (F.col("i") + 1).cast("int").alias("p"), F.col("value").cast("double").alias("value"), "n")


def driver_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of limited fares per known driver whose every ride is priced."""
    return RideData(spark, data_dir).revenue


def driver_revenue_as_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue with each fare counted once per distinct event row of its ride (at least once)."""
    lv = RideData(spark, data_dir).lifetime_value
    return (lv.where(F.col("reference_revenue").isNotNull())
            .select("driver_id", F.col("weighted_rows").cast("long").alias("weighted_rows"),
                    F.col("reference_revenue").alias("driver_revenue")))


def ride_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rides per driver_id seen in rides, and whether the roster knows the driver."""
    data = RideData(spark, data_dir)
    known = data.raw("drivers").select("driver_id").distinct().select("driver_id", F.lit(True).alias("known"))
    return (data.ride_totals.select("driver_id", "num_rides")
            .join(known, "driver_id", "left")
            .select("driver_id", "num_rides", F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, min, quartiles, mean and max of driver lifetime revenue."""
    lv = RideData(spark, data_dir).frozen_revenue.select("driver_revenue")
    n, mean = lv.agg(F.count(F.lit(1)), F.avg("driver_revenue")).first()
    row = _quartiles(lv, "driver_revenue")
    return spark.createDataFrame([(n, row["min"], row["q0"], row["q1"], mean, row["q2"], row["max"])], SUMMARY_SCHEMA)


def revenue_summary_as_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of driver revenue over the event rows of all rides, so that busy drivers weigh more."""
    checkpoint_dir(spark)
    drivers = driver_revenue_as_reference(spark, data_dir).checkpoint(eager=True)
    n, total = drivers.agg(F.coalesce(F.sum("weighted_rows"), F.lit(0)),
                           F.sum(F.col("driver_revenue") * F.col("weighted_rows"))).first()
    row = _quartiles(drivers, "driver_revenue", count="weighted_rows")
    mean = total / n if n else None
    return spark.createDataFrame([(n, row["min"], row["q0"], row["q1"], mean, row["q2"], row["max"])], SUMMARY_SCHEMA)


def revenue_concentration(spark: SparkSession, data_dir: str, as_reference: bool = False) -> DataFrame:
    """Cumulative revenue share with drivers in descending order of ride count.

    With ``as_reference`` both the ride count and the revenue are counted per
    event row of each ride (at least once per ride), as the original analysis
    computed them on its joined table: ``num_rides`` is then the event-row
    count and ``driver_revenue`` the weighted revenue of
    :func:`driver_revenue_as_reference`.
    """
    data = RideData(spark, data_dir)
    if as_reference:
        checkpoint_dir(spark)
        lv = (data.lifetime_value.where(F.col("reference_revenue").isNotNull())
              .select("driver_id", F.col("weighted_rows").cast("long").alias("num_rides"),
                      F.col("reference_revenue").alias("driver_revenue"))).checkpoint(eager=True)
    else:
        lv = data.frozen_revenue
    total = lv.agg(F.sum("driver_revenue")).first()[0]
    ordered = with_position(lv, [F.col("num_rides").desc(), F.col("driver_id").asc()], "position",
                            running_sums={"_cum": F.col("driver_revenue")})
    ranked = average_rank(ordered, "position", "num_rides")
    return ranked.select("driver_id", "num_rides", "driver_revenue", "rank", "position",
                         (F.col("_cum") / F.lit(total)).alias("cdf"))


def revenue_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Histogram of driver lifetime revenue with the median on every row."""
    lv = RideData(spark, data_dir).frozen_revenue.select("driver_revenue")
    hist = centred_histogram(lv, "driver_revenue", bins)
    q = exact_quantiles(lv, "driver_revenue", (0.5,))
    median = q[0]["q0"] if q else None
    return hist.withColumn("median", F.lit(median).cast("double"))


def fare_clamp_by_driver(spark: SparkSession, data_dir: str, rates: RateCard = DEFAULT_RATES) -> DataFrame:
    """Per roster driver with rides: distinct rides the fare limits raised or cut, unpriced rides and shares.

    Shows whom the minimum and maximum fare affect.  Rides are counted per
    driver first; the roster is applied to that driver-grain result.
    """
    data = RideData(spark, data_dir, rates)
    fare = F.col("price_per_trip")
    per_driver = priced_rides(data.rides, rates).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("num_rides"),
        F.count_if(fare < rates.minimum_fare).alias("raised"),
        F.count_if(fare > rates.maximum_fare).alias("cut"),
        F.count_if(fare.isNull()).alias("unpriced"))
    known = per_driver.join(data.raw("drivers").select("driver_id"), "driver_id", "left_semi")
    n = F.col("num_rides").cast("double")
    return known.select("driver_id", "num_rides", "raised", "cut", "unpriced",
                        (F.col("raised") / n).alias("raised_share"), (F.col("cut") / n).alias("cut_share"))


def top_account_share_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (year, week) of acceptance: rides and revenue, and the share held by that week's busiest account.

    Shows how much of each week rests on one account, such as a fleet.  Built
    on the (driver, year, week) summary of distinct rides with a readable
    acceptance time, known drivers or not.  The busiest account has the most
    rides that week (ties: the smallest driver_id); revenue sums priced rides.
    The top count per week is a partially aggregated maximum and only the
    accounts that reach it are joined back, so no task holds a whole week.
    The (driver, week) table is read three times, so it is checkpointed once.
    """
    checkpoint_dir(spark)
    weeks = (RideData(spark, data_dir, stages=("accepted_at",)).weeks.where(F.col("week").isNotNull())
             .select("driver_id", "year", "week", "num_rides", "revenue_sum")).checkpoint(eager=True)
    totals = weeks.groupBy("year", "week").agg(
        F.sum("num_rides").alias("rides"), F.sum("revenue_sum").alias("revenue"), F.max("num_rides").alias("top_rides"))
    leaders = (weeks.join(totals.select("year", "week", F.col("top_rides").alias("num_rides")),
                          ["year", "week", "num_rides"], "left_semi")
               .groupBy("year", "week").agg(F.min("driver_id").alias("top_driver_id")))
    top = weeks.join(leaders.withColumnRenamed("top_driver_id", "driver_id"), ["year", "week", "driver_id"], "left_semi")
    out = totals.join(top, ["year", "week"])
    return out.select("year", "week", F.col("rides").cast("long").alias("rides"), "revenue",
                      F.col("driver_id").alias("top_driver_id"), F.col("num_rides").cast("long").alias("top_rides"),
                      F.col("revenue_sum").alias("top_revenue"),
                      F.try_divide(F.col("num_rides").cast("double"), F.col("rides").cast("double")).alias("ride_share"),
                      F.try_divide(F.col("revenue_sum"), F.col("revenue")).alias("revenue_share"))
