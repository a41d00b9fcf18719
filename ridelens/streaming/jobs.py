"""Streaming and incremental jobs over the ride tables.

* ``driver_revenue_stream``: running lifetime revenue per driver as ride
  records arrive; each micro-batch adds its new rides to a keyed table.
* ``ride_event_stream_ingest``: the stage log as a clean typed table keyed by
  (ride, stage); each micro-batch adds the keys that the table does not have.
* ``weekly_revenue_stream``: revenue per driver and week of acceptance from
  the event stream joined to static priced rides (written once per start);
  the first readable acceptance of a ride counts, however late it arrives.
* ``FeatureUpsert``: keeps the written feature table equal to the batch
  feature job over all rows received so far, recomputing only the drivers a
  batch touches.

Copies of a row may arrive at any time, so every key ever received must be
remembered.  The streams keep them as Parquet files, one folder per micro-batch,
and find repeats by a join: memory stays bounded and no key is looked up by itself.

Progress lives in checkpoint folders under the output folder, so a stopped
job resumes without losing or double-counting rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.calendar import week_from_january_first
from ridelens.functions.fares import DEFAULT_RATES, RateCard
from ridelens.functions.parsing import parse_event_time
from ridelens.operators.rides import distinct_drivers, distinct_rides, priced_rides
from ridelens.plans.context import RideData
from ridelens.session import dropping_shuffles
from ridelens.sources.tables import RIDE_EVENTS_SCHEMA, RIDES_SCHEMA
from ridelens.streaming.keyed_table import KeyedTable


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def add_first_deliveries(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str]) -> DataFrame:
    """Write the rows of ``batch`` whose keys no earlier batch had to ``path`` and return them.

    Each batch has its own folder, so that a batch that is run again after a stop
    replaces its rows.  Hashes of the keys are compared first: only rows that share
    one with an earlier row are compared by the keys themselves.  Rows stay together
    by the first key, which keeps the stages of a ride side by side and the files small.
    """
    spark = batch.sparkSession
    fresh = batch.repartition(keys[0]).dropDuplicates(list(keys))
    if batch_id > 0:
        key_hash = F.xxhash64(*keys).alias("_hash")
        seen = spark.read.parquet(f"{path}/rows").where(F.col("batch") < batch_id).select(*keys)
        # Written, so that Spark knows how few they are before it plans the join of full keys.
        shared = write_batch(seen.select(key_hash).join(batch.select(key_hash), "_hash", "left_semi").distinct(),
                             f"{path}/shared_hashes", batch_id)
        repeats = (seen.withColumn("_hash", key_hash).join(shared, "_hash", "left_semi")
                   .select(*[F.col(k).alias(f"_{k}") for k in keys]))
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        fresh = fresh.join(repeats, same, "left_anti")
    return write_batch(fresh, f"{path}/rows", batch_id)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write what belongs to one batch to its own folder under ``path`` and read it back."""
    folder = f"{path}/batch={int(batch_id)}"
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def add_to_totals(table: KeyedTable, new: DataFrame, batch_id: int) -> None:
    """Add the sums in ``new`` to those of the same keys in ``table``; a batch that is run again adds nothing twice."""
    if table.committed(batch_id):
        return
    totals = new
    if table.exists():
        sums = [c for c in new.columns if c not in table.keys]
        old = table.read().select(*table.keys, "batch", *[F.col(c).alias(f"_{c}") for c in sums])
        merged = F.col("batch") == batch_id
        # ``sum`` of a driver without any fare is null; it counts as nothing until there is one.
        added = [F.when(merged, F.col(f"_{c}")).otherwise(
            F.coalesce(F.col(f"_{c}") + F.col(c), F.col(f"_{c}"), F.col(c))).alias(c) for c in sums]
        totals = new.join(old, table.keys, "left").select(*table.keys, *added)
    table.merge(totals.withColumn("batch", F.lit(int(batch_id))))
    table.mark(batch_id)


def driver_revenue_stream(spark: SparkSession, rides_source: str, drivers: DataFrame, output_dir: str,
                          rates: RateCard = DEFAULT_RATES, files_per_trigger: int = 1) -> DataFrame:
    """Consume a folder of ride files as a stream and return the running totals table."""
    table = KeyedTable(spark, f"{output_dir}/driver_revenue_running", ["driver_id"])
    known = distinct_drivers(drivers).select("driver_id")

    def merge(batch: DataFrame, batch_id: int) -> None:
        rides = add_first_deliveries(batch, batch_id, f"{output_dir}/rides_received", ["ride_id"])
        totals = priced_rides(rides, rates).groupBy("driver_id").agg(
            F.count(F.lit(1)).alias("num_rides"), F.sum("price_per_trip_adj").alias("revenue_sum"),
            F.count_if(F.col("price_per_trip_adj").isNull()).alias("n_null_fare"))
        add_to_totals(table, totals.join(known, "driver_id", "left_semi"), batch_id)

    stream = spark.readStream.schema(RIDES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(rides_source)
    with dropping_shuffles(spark):
        _run(stream.writeStream.foreachBatch(merge), f"{output_dir}/_checkpoints/driver_revenue")
    return (table.read().where(F.col("n_null_fare") == 0)
            .select("driver_id", "num_rides", F.col("revenue_sum").alias("driver_revenue")))


def ride_event_stream_ingest(spark: SparkSession, events_source: str, output_dir: str,
                             files_per_trigger: int = 1) -> DataFrame:
    """Consume a folder of stage-log files as a stream into a typed table keyed by (ride_id, event)."""
    target = f"{output_dir}/ride_events_typed"
    stream = spark.readStream.schema(RIDE_EVENTS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(events_source)
    clean = stream.select("ride_id", "event", parse_event_time(F.col("timestamp")).alias("event_time"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_first_deliveries(batch, batch_id, target, ["ride_id", "event"])

    with dropping_shuffles(spark):
        _run(clean.writeStream.foreachBatch(merge), f"{output_dir}/_checkpoints/ride_events")
    return spark.read.parquet(f"{target}/rows").select("ride_id", "event", "event_time")


def revenue_drivers_rides(drivers: DataFrame, rides: DataFrame, rates: RateCard = DEFAULT_RATES) -> DataFrame:
    """Priced rides (ride_id, driver_id, fare) of known drivers whose every ride is priced."""
    priced = priced_rides(distinct_rides(rides), rates)
    # Counted before any join, so that the busiest driver's rides are summed up where they lie.
    ok = (priced.groupBy("driver_id").agg(F.count_if(F.col("price_per_trip_adj").isNull()).alias("_nulls"))
          .where(F.col("_nulls") == 0).join(distinct_drivers(drivers), "driver_id", "left_semi").select("driver_id"))
    return priced.join(ok, "driver_id", "left_semi").select("ride_id", "driver_id", "price_per_trip_adj")


def weekly_revenue_stream(spark: SparkSession, events_source: str, drivers: DataFrame, rides: DataFrame,
                          output_dir: str, rates: RateCard = DEFAULT_RATES, files_per_trigger: int = 1) -> DataFrame:
    """Revenue per revenue driver and (year, week) of acceptance, maintained from the event stream."""
    table = KeyedTable(spark, f"{output_dir}/weekly_revenue_running", ["driver_id", "year", "week"])
    # The static side is deduplicated, priced and filtered once and written, so
    # each micro-batch joins a plain table instead of recomputing it.
    fares_path = f"{output_dir}/weekly_revenue_fares"
    revenue_drivers_rides(drivers, rides, rates).write.mode("overwrite").parquet(fares_path)
    fares = spark.read.parquet(fares_path)
    stream = spark.readStream.schema(RIDE_EVENTS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(events_source)
    accepted = (stream.where(F.col("event") == "accepted_at")
                .select("ride_id", parse_event_time(F.col("timestamp")).alias("event_time"))
                .where(F.col("event_time").isNotNull()))

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = add_first_deliveries(batch, batch_id, f"{output_dir}/acceptances_received", ["ride_id"])
        weekly = (new.join(fares, "ride_id")
                  .groupBy("driver_id", F.year("event_time").alias("year"),
                           week_from_january_first(F.col("event_time")).alias("week"))
                  .agg(F.count(F.lit(1)).alias("rides"), F.sum("price_per_trip_adj").alias("revenue")))
        add_to_totals(table, weekly, batch_id)

    with dropping_shuffles(spark):
        _run(accepted.writeStream.foreachBatch(merge), f"{output_dir}/_checkpoints/weekly_revenue")
    return table.read().select("driver_id", "year", "week", "rides", "revenue")


class FeatureUpsert:
    """Merge batches of raw rows into the written feature table, touching only affected drivers."""

    TABLES = ("drivers", "rides", "ride_events")

    def __init__(self, spark: SparkSession, output_dir: str, rates: RateCard = DEFAULT_RATES):
        self.spark = spark
        self.output_dir = output_dir.rstrip("/")
        self.rates = rates
        self.table = KeyedTable(spark, f"{self.output_dir}/driver_features", ["driver_id"])

    def _raw_path(self, name: str) -> str:
        return f"{self.output_dir}/received/{name}"

    def _received(self, name: str, upto: int) -> DataFrame:
        return self.spark.read.parquet(self._raw_path(name)).where(F.col("batch") <= upto).drop("batch")

    def last_merged(self) -> int | None:
        return self.table.last_committed()

    def merge_batch(self, batch_id: int, batch: dict[str, DataFrame]) -> None:
        """Record a batch's rows and bring the affected drivers' feature rows up to date."""
        if self.table.committed(batch_id):
            return
        with dropping_shuffles(self.spark):
            for name in self.TABLES:
                (batch[name].withColumn("batch", F.lit(int(batch_id))).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self._raw_path(name)))
            # Written before they are used: a merge reads the changed rows and the affected drivers several times.
            affected = write_batch(self._affected(batch_id), f"{self.output_dir}/merging/affected_drivers", batch_id)
            new_rows = write_batch(self._features_of(affected, batch_id), f"{self.output_dir}/merging/changed_features",
                                   batch_id)
            self.table.merge(new_rows, affected)
        self.table.mark(batch_id)

    def _affected(self, batch_id: int) -> DataFrame:
        """Drivers with a row of their own, a ride or a ride's event in the batch."""
        drivers, rides, events = (self.spark.read.parquet(self._raw_path(n)) for n in self.TABLES)
        in_batch = F.col("batch") == batch_id
        # Rides of the batch itself count in any case; only earlier ones are looked up by its events.
        by_event = (rides.where(F.col("batch") < batch_id).select("driver_id", "ride_id")
                    .join(events.where(in_batch).select("ride_id"), "ride_id", "left_semi"))
        return (drivers.where(in_batch).select("driver_id")
                .unionByName(rides.where(in_batch).select("driver_id"))
                .unionByName(by_event.select("driver_id"))
                .distinct())

    def _features_of(self, affected: DataFrame, batch_id: int) -> DataFrame:
        """Feature rows of the affected drivers over all rows received up to the batch."""
        drivers, rides, events = (self._received(n, batch_id) for n in self.TABLES)
        # Events need no filter of their own: they are summed up per ride before they are shuffled,
        # and joined to the rides that are left.
        return RideData.from_frames(self.spark, drivers.join(affected, "driver_id", "left_semi"),
                                    rides.join(affected, "driver_id", "left_semi"), events, self.rates).features

    def current(self) -> DataFrame:
        return self.table.read()
