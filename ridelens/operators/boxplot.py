"""Box-plot statistics per group: quartiles, whiskers inside 1.5 IQR, outlier counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.operators.quantiles import exact_quantiles


def box_stats(df: DataFrame, group: str, value: str, coef: float = 1.5) -> DataFrame:
    """One row per group: n, lower, q1, median, q3, upper, n_outliers.

    Quartiles are exact (interpolated); a second aggregation finds the
    extreme values inside the fences and counts those outside, with the
    fences passed as a small literal map keyed by group.
    """
    spark = df.sparkSession
    vals = df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    qs = exact_quantiles(vals, "_v", (0.25, 0.5, 0.75), ["_g"])
    group_type = df.schema[group].dataType
    out_schema = T.StructType([
        T.StructField(group, group_type), T.StructField("n", T.LongType()), T.StructField("lower", T.DoubleType()),
        T.StructField("q1", T.DoubleType()), T.StructField("median", T.DoubleType()), T.StructField("q3", T.DoubleType()),
        T.StructField("upper", T.DoubleType()), T.StructField("n_outliers", T.LongType())])
    if not qs:
        return spark.createDataFrame([], out_schema)
    fences = {}
    for r in qs:
        iqr = r["q2"] - r["q0"]
        fences[r["_g"]] = (r["q0"] - coef * iqr, r["q2"] + coef * iqr)
    lo_map = F.create_map(*[x for g, (lo, _) in fences.items() for x in (F.lit(g), F.lit(lo))])
    hi_map = F.create_map(*[x for g, (_, hi) in fences.items() for x in (F.lit(g), F.lit(hi))])
    inside = (F.col("_v") >= F.element_at(lo_map, F.col("_g"))) & (F.col("_v") <= F.element_at(hi_map, F.col("_g")))
    whiskers = {r["_g"]: r for r in vals.where(F.col("_g").isNotNull()).groupBy("_g").agg(
        F.min(F.when(inside, F.col("_v"))).alias("lower"), F.max(F.when(inside, F.col("_v"))).alias("upper"),
        F.count_if(~inside).alias("n_outliers")).collect()}
    rows = []
    for r in qs:
        w = whiskers[r["_g"]]
        rows.append((r["_g"], r["n"], w["lower"], r["q0"], r["q1"], r["q2"], w["upper"], w["n_outliers"]))
    return spark.createDataFrame(rows, out_schema)
