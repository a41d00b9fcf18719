"""Global order without a single-task window.

``row_number()`` or a running sum over an unpartitioned window pulls every row
into one task.  Here the rows are range-partitioned and sorted by Spark
(``orderBy``), each partition numbers its rows, and a table with one row per
partition (its size and totals) turns local numbers into global ones.  The
sorted, numbered rows are checkpointed to the cluster's checkpoint folder so
that partition numbers stay fixed across the two passes and survive executor
loss.  The order must be total (break ties by a key) for results to be
reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.session import checkpoint_dir

_PART = "_part"
_LOCAL = "_local"


def _sorted_and_numbered(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    numbered = (df.orderBy(*order)
                .withColumn(_PART, F.spark_partition_id())
                .withColumn(_LOCAL, F.monotonically_increasing_id() - F.col(_PART).cast("long") * F.lit(1 << 33)))
    return numbered.checkpoint(eager=True)


def with_position(df: DataFrame, order: Sequence[Column], position: str = "position",
                  running_sums: dict[str, Column] | None = None) -> DataFrame:
    """Add a 1-based global ``position`` in ``order`` and optional running sums.

    ``running_sums`` maps an output name to a numeric column; the output holds
    the sum of that column over all rows up to and including this one.
    """
    running_sums = running_sums or {}
    staged = df
    for name, value in running_sums.items():
        staged = staged.withColumn(f"_v_{name}", value.cast("double"))
    numbered = _sorted_and_numbered(staged, order)
    spark = df.sparkSession
    totals = numbered.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in running_sums])
    # One row per partition: prefix sums of sizes and totals are tiny driver-side work.
    rows = sorted(totals.collect(), key=lambda r: r[_PART])
    offsets, acc_n, acc = [], 0, {n: 0.0 for n in running_sums}
    for r in rows:
        offsets.append((r[_PART], acc_n, *[acc[n] for n in running_sums]))
        acc_n += r["_n"]
        for n in running_sums:
            acc[n] += r[f"_t_{n}"] or 0.0
    schema = ", ".join([f"{_PART} int", "_offset long", *[f"_o_{n} double" for n in running_sums]])
    offset_df = spark.createDataFrame(offsets, schema) if offsets else spark.createDataFrame([], schema)
    out = numbered.join(F.broadcast(offset_df), _PART)
    out = out.withColumn(position, F.col("_offset") + F.col(_LOCAL) + F.lit(1))
    if running_sums:
        within = Window.partitionBy(_PART).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for n in running_sums:
            out = out.withColumn(n, F.col(f"_o_{n}") + F.sum(f"_v_{n}").over(within))
    drop = [_PART, _LOCAL, "_offset", *[f"_o_{n}" for n in running_sums], *[f"_v_{n}" for n in running_sums]]
    return out.drop(*drop)


def average_rank(df: DataFrame, position: str, tie_key: str, rank: str = "rank") -> DataFrame:
    """Rank from positions where rows tied on ``tie_key`` share the mean of their positions.

    Positions of a tie group are contiguous, so the mean is (first + last) / 2.
    """
    ties = df.groupBy(tie_key).agg(F.min(position).alias("_first"), F.max(position).alias("_last"))
    return (df.join(ties, tie_key)
            .withColumn(rank, (F.col("_first") + F.col("_last")) / F.lit(2.0))
            .drop("_first", "_last"))
