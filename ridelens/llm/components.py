"""Connected components of a link table, as rounds of joins and groupings.

Large-star and small-star steps alternate: each node's larger neighbours, then
its smaller ones, are linked to the smallest node in sight.  Links shrink to one
star per component in a number of rounds that follows the logarithm of its size.
No neighbour list is ever collected, so a node may have any number of links; each
round ends in a reliable checkpoint, which bounds the lineage and survives lost
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component``, its smallest reachable node, for nodes of ``links`` (a, b).

    Rows with a null or with equal ends are ignored; nodes without links are not
    returned.
    """
    checkpoint_dir(links.sparkSession)
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct().checkpoint())
    seen = _fingerprint(edges)
    while seen[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    stars = edges.select("node", F.col("low").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("node", "low").cast("decimal(38,0)")).alias("sum")).first()
    return row["n"], row["sum"]


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("node", F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("node").alias("other")))
    smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("smallest"))
    return (both.where("other > node").join(smallest, "node")
            .select(F.col("other").alias("node"), F.col("smallest").alias("low")).where("node <> low").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("low").alias("smallest"))
    moved = edges.join(smallest, "node").where("low <> smallest").select(F.col("low").alias("node"), "smallest")
    return (smallest.select("node", "smallest").unionByName(moved)
            .select("node", F.col("smallest").alias("low")).distinct())
