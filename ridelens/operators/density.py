"""Gaussian kernel density on an evenly spaced grid, per type.

Values are first counted per distinct value (dates collapse to one row per
day), so the grid evaluation works on a table bounded by the calendar span,
not by the number of drivers.  Bandwidth is the rule of thumb
0.9 * min(sd, IQR / 1.34) * n^(-1/5).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.quantiles import exact_quantiles


def _bandwidth(sd: float | None, iqr: float, n: int) -> float | None:
    robust = iqr / 1.34
    candidates = [v for v in (sd, robust) if v is not None and v > 0]
    if not candidates:
        return None
    return 0.9 * min(candidates) * n ** (-0.2)


def kernel_density(df: DataFrame, type_col: str, value: str, points: int = 512) -> DataFrame:
    """Rows (type, point, x, density, n, bandwidth) with a grid shared by all types."""
    spark = df.sparkSession
    vals = df.select(F.col(type_col).alias("_t"), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counts = vals.groupBy("_t", "_v").agg(F.count(F.lit(1)).alias("_c"))
    moments = {r["_t"]: r for r in vals.groupBy("_t").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("_v").alias("sd"),
        F.min("_v").alias("lo"), F.max("_v").alias("hi")).collect()}
    schema = f"{type_col} string, point int, x double, density double, n bigint, bandwidth double"
    if not moments:
        return spark.createDataFrame([], schema)
    quart = {r["_g"]: r for r in exact_quantiles(vals.withColumnRenamed("_t", "_g"), "_v", (0.25, 0.75), ["_g"])}
    lo = min(r["lo"] for r in moments.values())
    hi = max(r["hi"] for r in moments.values())
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    params = {}
    for t, r in moments.items():
        n = r["n"]
        h = _bandwidth(r["sd"], quart[t]["q1"] - quart[t]["q0"], n)
        params[t] = (n, h)
    h_map = F.create_map(*[x for t, (n, h) in params.items() for x in (F.lit(t), F.lit(h))])
    n_map = F.create_map(*[x for t, (n, h) in params.items() for x in (F.lit(t), F.lit(n))])
    grid = counts.select("_t", "_v", "_c", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    grid = grid.withColumns({"x": F.lit(lo) + (F.col("point") - 1) * F.lit(step),
                             "_h": F.element_at(h_map, F.col("_t")), "_n": F.element_at(n_map, F.col("_t"))})
    z = (F.col("x") - F.col("_v")) / F.col("_h")
    kernel = F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2.0 * math.pi))
    out = (grid.groupBy("_t", "point", "x")
           .agg((F.sum(F.col("_c") * kernel) / (F.first("_n") * F.first("_h"))).alias("density"),
                F.first("_n").alias("n"), F.first("_h").alias("bandwidth")))
    return out.select(F.col("_t").alias(type_col), F.col("point").cast("int"), "x", "density",
                      F.col("n").cast("long"), "bandwidth")

