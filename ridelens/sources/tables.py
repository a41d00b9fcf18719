"""Declared schemas of the three raw tables and their readers.

Raw tables arrive as exported text and numbers before any cleaning, so dates
and times stay strings here; :mod:`ridelens.functions.parsing` reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The five ride stages, in the order they happen.
STAGES = ("requested_at", "accepted_at", "arrived_at", "picked_up_at", "dropped_off_at")

DRIVERS_SCHEMA = T.StructType([
    T.StructField("driver_id", T.StringType(), False),
    T.StructField("driver_onboard_date", T.StringType(), True),
])

RIDES_SCHEMA = T.StructType([
    T.StructField("driver_id", T.StringType(), False),
    T.StructField("ride_id", T.StringType(), False),
    T.StructField("ride_distance", T.DoubleType(), True),
    T.StructField("ride_duration", T.DoubleType(), True),
    T.StructField("ride_prime_time", T.DoubleType(), True),
])

RIDE_EVENTS_SCHEMA = T.StructType([
    T.StructField("ride_id", T.StringType(), False),
    T.StructField("event", T.StringType(), False),
    T.StructField("timestamp", T.StringType(), True),
])

RAW_SCHEMAS = {"drivers": DRIVERS_SCHEMA, "rides": RIDES_SCHEMA, "ride_events": RIDE_EVENTS_SCHEMA}

# Rows equal in these columns are redeliveries of one record.
TABLE_KEYS = {"drivers": ("driver_id",), "rides": ("ride_id",), "ride_events": ("ride_id", "event")}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_schema(name: str) -> T.StructType:
    """The raw schema with every column as text, for reading CSV exports."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in RAW_SCHEMAS[name].fields])
