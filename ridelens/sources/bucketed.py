"""Ride tables stored in buckets of ``ride_id``, so that joins on rides need no shuffle.

Rides and their events are joined on ``ride_id`` by nearly every analysis.  Stored
in as many buckets by that key, each task reads the matching buckets of both
tables and joins them on the spot.  Spark keeps the number of buckets with a table
and not with its files, so a small file beside the tables holds it, and a session
that has not seen the tables yet registers them from there.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

KEY = "ride_id"


def _table_name(path: str) -> str:
    return f"ridelens_{hashlib.sha1(path.encode()).hexdigest()[:20]}"


def write_bucketed(table: DataFrame, path: str, buckets: int) -> DataFrame:
    """Write ``table`` (in ``buckets`` partitions by ride already) to ``path`` and read it back in buckets."""
    (table.write.format("parquet").mode("overwrite").option("path", path).bucketBy(buckets, KEY).sortBy(KEY)
     .saveAsTable(_table_name(path)))
    spark = table.sparkSession
    spark.createDataFrame([(str(buckets),)], "buckets string").coalesce(1).write.mode("overwrite").text(f"{path}.buckets")
    return read_bucketed(spark, path)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_bucketed`, in this session or an earlier one."""
    name = _table_name(path)
    if not spark.catalog.tableExists(name):
        buckets = int(spark.read.text(f"{path}.buckets").first()[0])
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                  f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)
