"""Histograms with bins centred on multiples of the bin width.

The width is (max - min) / (bins - 1); bin k covers ((k - 0.5) w, (k + 0.5) w]
so a value v falls in bin ceil(v / w - 0.5).  Counting is one partially
aggregated ``groupBy``; empty bins come from joining a generated range of at
most ``bins + 1`` ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def centred_histogram(df: DataFrame, value: str, bins: int, label: str | None = None) -> DataFrame:
    """Rows (k, x, xmin, xmax, count) of non-null ``value``; with ``label`` a leading ``variable`` column."""
    spark = df.sparkSession
    values = df.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    lo, hi = values.agg(F.min("_v"), F.max("_v")).first()
    schema = "k bigint, x double, xmin double, xmax double, count bigint"
    if lo is None:
        out = spark.createDataFrame([], schema)
    elif hi == lo:
        n = values.count()
        out = spark.createDataFrame([(0, lo, lo, lo, n)], schema)
    else:
        width = (hi - lo) / (bins - 1)
        k = F.ceil(F.col("_v") / F.lit(width) - F.lit(0.5)).cast("long")
        counts = values.groupBy(k.alias("k")).agg(F.count(F.lit(1)).alias("count"))
        k_lo, k_hi = _bin_of(lo, width), _bin_of(hi, width)
        ids = spark.range(k_lo, k_hi + 1).withColumnRenamed("id", "k")
        out = (ids.join(F.broadcast(counts), "k", "left")
               .select("k",
                       (F.col("k") * F.lit(width)).alias("x"),
                       ((F.col("k") - F.lit(0.5)) * F.lit(width)).alias("xmin"),
                       ((F.col("k") + F.lit(0.5)) * F.lit(width)).alias("xmax"),
                       F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))
    if label is not None:
        out = out.select(F.lit(label).alias("variable"), *out.columns)
    return out


def _bin_of(v: float, width: float) -> int:
    import math
    return int(math.ceil(v / width - 0.5))
