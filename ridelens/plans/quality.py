"""Data quality of the raw tables: column profiles, orphans and per-ride event checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators.rides import events_by_ride
from ridelens.plans.context import RideData
from ridelens.session import run_folder
from ridelens.sources.tables import RAW_SCHEMAS, STAGES


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, data_type, n_rows, n_null, n_distinct) for every column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{c}"), F.count_distinct(F.col(c)).alias(f"_distinct_{c}")]
    one = df.agg(*aggs)
    dtypes = dict(df.dtypes)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.lit(dtypes[c]).alias("data_type"), F.col("_rows").alias("n_rows"),
                 F.col(f"_null_{c}").alias("n_null"), F.col(f"_distinct_{c}").alias("n_distinct"))
        for c in df.columns])))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and distinct values of every column of the three raw tables, repeats included."""
    data = RideData(spark, data_dir)
    parts = [profile_columns(data.raw(name), name) for name in RAW_SCHEMAS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides of drivers missing from the roster and event ride_ids missing from the ride table."""
    data = RideData(spark, data_dir)
    rides = data.rides.select("ride_id", "driver_id")
    orphan_rides = rides.join(data.drivers.select("driver_id"), "driver_id", "left_anti").select(
        F.lit("ride").alias("kind"), "ride_id", F.col("driver_id").alias("parent_id"), F.lit(1).cast("long").alias("n_rows"))
    per_ride = events_by_ride(data.raw("ride_events")).select("ride_id", F.col("n_events").cast("long").alias("n_rows"))
    orphan_events = per_ride.join(rides.select("ride_id"), "ride_id", "left_anti").select(
        F.lit("event").alias("kind"), "ride_id", F.lit(None).cast("string").alias("parent_id"), "n_rows")
    return orphan_rides.unionByName(orphan_events)


def ride_event_quality(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per ride of either table: stages present, repeats, unreadable times and stage order.

    Writes the table, and the rides with missing, repeated or unreadable events
    to a quarantine table, under ``output_dir``.
    """
    with run_folder(spark, data_dir, output_dir, "ride_event_quality") as out:
        return _write_event_quality(spark, ride_event_checks(spark, data_dir), out)


def _write_event_quality(spark: SparkSession, checks: DataFrame, out: str) -> DataFrame:
    checks.write.mode("overwrite").parquet(f"{out}/quality/ride_event_quality")
    written = spark.read.parquet(f"{out}/quality/ride_event_quality")
    flagged = written.where((F.size("missing_stages") > 0) | (F.col("n_rows") > F.col("n_distinct"))
                            | (F.col("n_unreadable") > 0))
    flagged.write.mode("overwrite").parquet(f"{out}/quality/ride_event_quarantine")
    return written


def ride_event_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-ride event checks, not written."""
    data = RideData(spark, data_dir)
    per_ride = events_by_ride(data.raw("ride_events")).drop("n_events", "n_unreadable")
    # Distinct event rows are distinct (ride, stage) pairs, since repeats are identical copies.
    n_distinct = sum(F.coalesce(F.col(f"has_{s}"), F.lit(False)).cast("long") for s in STAGES)
    n_unreadable = sum(F.coalesce(F.col(f"bad_{s}"), F.lit(False)).cast("long") for s in STAGES)
    missing = F.filter(F.array(*[F.when(~F.coalesce(F.col(f"has_{s}"), F.lit(False)), F.lit(s)) for s in STAGES]),
                       lambda x: x.isNotNull())
    ordered = F.lit(True)
    for a, b in zip(STAGES, STAGES[1:]):
        ordered = ordered & (F.col(a) <= F.col(b))
    # Any missing stage time makes a comparison null, so only complete, ordered rides are true.
    in_order = F.coalesce(ordered, F.lit(False))
    ride_ids = data.rides.select("ride_id", F.lit(True).alias("in_rides"))
    joined = ride_ids.join(per_ride, "ride_id", "full")
    return joined.select(
        "ride_id", F.coalesce(F.col("in_rides"), F.lit(False)).alias("in_rides"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        n_distinct.alias("n_distinct"), F.array_sort(missing).alias("missing_stages"),
        n_unreadable.alias("n_unreadable"), in_order.alias("in_order"))
