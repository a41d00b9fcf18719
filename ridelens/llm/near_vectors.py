"""Near-duplicate vectors: k-means cells, blocked cosine products, one representative per group.

Spherical k-means on a bounded sample gives the cells; every vector is assigned
to its nearest centre.  Two vectors within the wanted angle may still lie on
either side of a border, so a vector also visits each cell whose border it is
close enough to.  That makes the search exact: every pair above the threshold
meets in exactly one cell.

Identical vectors are folded into one row with a count before anything is
compared.  Cells too large for one task are split into blocks and compared block
by block, so a cell holding a large share of all rows is spread over many tasks.
A comparison gives back one link count and one tree edge per vector, never its
pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.components import connected_components
from ridelens.llm.vectors import as_matrix, plain_doubles, sample_vectors, spherical_k_means, unit, usable
from ridelens.session import checkpoint_dir

MIN_COSINE = 0.98
#: Rows the centres are fitted on, and distinct vectors per block of a comparison.
SAMPLE_SIZE = 20_000
BLOCK_SIZE = 2048


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, cells: int | None = None,
                           block_size: int = BLOCK_SIZE) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine`` and group them.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (smallest id
    reachable over links) and ``kept`` (whether this is that id) for every row.

    Rows without a label, and vectors that are null, zero or not finite, link
    with nothing and are kept; vectors of different length never link.  Repeated
    rows are separate vectors that link with each other.  ``cells`` defaults to
    an eighth of the square root of the number of distinct vectors.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select("vec_id", plain_doubles(F.col("embedding")).alias("embedding"), "label")
    fit = F.col("label").isNotNull() & usable(F.col("embedding"))
    distinct = (rows.where(fit).groupBy("label", "embedding")
                .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                .withColumn("node", F.xxhash64("label", "embedding")).checkpoint())
    links, edges = _links(distinct, min_cosine, cells, block_size)
    degree = links.groupBy("node").agg(F.sum("n").alias("linked"))
    classes = connected_components(edges)
    grouped = (distinct.select("node", "label", "embedding", "first_id", "copies").join(degree, "node", "left")
               .join(classes, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = grouped.join(smallest, "component").select(
        "node", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (rows.select("vec_id", F.when(fit, F.xxhash64("label", "embedding")).alias("node"))
            .join(known, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _links(distinct: DataFrame, min_cosine: float, cells: int | None,
           block_size: int) -> tuple[DataFrame, DataFrame]:
    """Link counts (node, n) and tree edges (a, b) between distinct vectors."""
    sizes = {row[0]: row[1] for row in distinct.groupBy(F.size("embedding")).count().collect()}
    centres = {}
    for dimension, total in sizes.items():
        same = distinct.where(F.size("embedding") == dimension)
        sample = unit(sample_vectors(same, "embedding", total, SAMPLE_SIZE))
        centres[dimension] = spherical_k_means(sample, cells or max(1, round(math.sqrt(total) / 8)))
    reach = math.sqrt(1 / min_cosine ** 2 - 1)

    def assign(batches):
        for batch in batches:
            if not len(batch):
                continue
            for dimension, part in batch.groupby(batch["embedding"].str.len()):
                points, centre = unit(as_matrix(part["embedding"])), centres[dimension]
                cosine = points @ centre.T
                home = cosine.argmax(axis=1)
                # Distance to the border between two cells, against how far the angle can carry a vector.
                homes, at = np.unique(home, return_inverse=True)
                between = np.stack([np.linalg.norm(centre - centre[cell], axis=1) for cell in homes])[at]
                near = cosine[np.arange(len(part)), home][:, None] - cosine <= reach * between + 1e-9
                near &= np.arange(len(centre)) >= home[:, None]
                near[np.arange(len(part)), home] = True
                yield part.assign(dimension=dimension, cells=[np.flatnonzero(row) for row in near], home=home)

    label = distinct.schema["label"].dataType.simpleString()
    placed = distinct.select("node", "label", "copies", "embedding").mapInPandas(
        assign, f"node long, label {label}, copies long, embedding array<double>, dimension int, cells array<int>, home int")
    key = ["label", "dimension", "cell"]
    # A vector leaves Python once, however many cells it visits.
    placed = placed.checkpoint().select("*", F.explode("cells").alias("cell")).drop("cells")
    placed = placed.withColumn("home", F.col("cell") == F.col("home"))
    blocks = placed.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / block_size).alias("blocks"))
    placed = placed.join(blocks, key).withColumn("block", F.pmod("node", "blocks"))
    # Each pair of blocks is one comparison; a row takes part in as many as its cell has blocks.
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return _compare(rows, min_cosine)

    found = placed.groupBy(*key, "low", "high").applyInPandas(compare, "node long, n long, root long").checkpoint()
    return (found.where("n > 0").select("node", "n"),
            found.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))


def _compare(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links among the rows of one pair of blocks: partners counted with their copies, and a tree root each."""
    rows = rows.sort_values("node", kind="stable")
    points = unit(as_matrix(rows["embedding"]))
    block, home = rows["block"].to_numpy(), np.flatnonzero(rows["home"].to_numpy())
    across = rows["low"].iat[0] != rows["high"].iat[0]
    # Two visitors of a cell meet elsewhere, so only the rows at home are held against all.
    close = np.empty((len(home), len(rows)), dtype=bool)
    for start in range(0, len(home), 512):
        part = home[start:start + 512]
        close[start:start + 512] = points[part] @ points.T >= min_cosine
        if across:
            close[start:start + 512] &= block[part, None] != block[None, :]
    close[np.arange(len(home)), home] = False
    # Rows without a partner take no further part.
    partnered = close.any(axis=0)
    partnered[home] |= close.any(axis=1)
    some, near_home = np.flatnonzero(partnered), partnered[home]
    size = len(some)
    linked = np.zeros((size, size), dtype=bool)
    linked[np.searchsorted(some, home[near_home])] = close[np.ix_(near_home, partnered)]
    del close
    linked |= linked.T
    node, copies = rows["node"].to_numpy()[some], rows["copies"].to_numpy()[some]
    counts = linked @ copies
    root = np.arange(size)
    waiting = np.ones(size, dtype=bool)
    for first in range(size):
        if not waiting[first]:
            continue
        waiting[first] = False
        border = np.array([first])
        while len(border):
            border = np.flatnonzero(linked[border].any(axis=0) & waiting)
            waiting[border] = False
            root[border] = first
    return pd.DataFrame({"node": node, "n": counts, "root": node[root]})


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings that share a label."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
