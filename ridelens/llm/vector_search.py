"""Approximate nearest neighbours by inner product over balanced posting lists.

Vectors get one more component that lifts them onto a sphere, where the largest
inner product is the smallest distance.  Centres fitted on a bounded sample name
the posting lists.  A vector near a border is stored in several lists; a list
longer than the others is cut into equal pieces, each searched in its own task.
A query finds its nearest centres by walking a neighbour graph that every task
holds in memory, keeps the lists whose centre is not much farther than the
nearest, and compares itself with their members exactly.  Where those lists hold too
few ids, as in a small cluster with a centre of its own, the next nearest are added.

Identical vectors are searched once, each with its smallest ids: no query can
need more of them, however many copies there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.vectors import as_matrix, plain_doubles, sample_vectors, spherical_k_means, unit, usable
from ridelens.session import checkpoint_dir

SAMPLE_SIZE = 20_000
LIST_SIZE = 4096
#: A vector is also stored under centres up to this much farther than its nearest, at most this many in all.
STORE_RATIO, MAX_STORED = 1.05, 4
#: Lists searched for a query: centres up to this much farther than its nearest.
SEARCH_RATIO = 1.3
_NEIGHBOURS, _BEAM = 24, 48


@dataclass
class CentreGraph:
    """Centres of the posting lists with links from each to its nearest others."""

    centres: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, centres: np.ndarray) -> CentreGraph:
        cosine = centres @ centres.T
        np.fill_diagonal(cosine, -2)
        near = np.argsort(-cosine, axis=1, kind="stable")[:, :_NEIGHBOURS]
        # A ring through all centres keeps every one of them within reach.
        return cls(centres, np.concatenate((near, (np.arange(len(centres))[:, None] + 1) % len(centres)), axis=1))

    def reachable(self, points: np.ndarray, ratio: float, beam: int = _BEAM) -> tuple[np.ndarray, np.ndarray]:
        """(row, centre) pairs with a distance of at most ``ratio`` times the row's nearest one found.

        All rows walk at the same time.  A row's walk goes on from every centre
        inside its ratio or among its ``beam`` best, until it meets no new one.
        """
        size = len(self.centres)
        entry = np.unique(np.linspace(0, size - 1, min(size, 16)).astype(int))
        distance = np.full((len(points), size), np.inf)
        expanded = np.zeros((len(points), size), dtype=bool)
        distance[:, entry] = self._distance(points, np.repeat(entry[None, :], len(points), axis=0))
        while True:
            worth = distance <= ratio * distance.min(axis=1, keepdims=True)
            if size > beam:
                worth |= distance <= np.partition(distance, beam - 1, axis=1)[:, beam - 1:beam]
            else:
                worth |= np.isfinite(distance)
            row, centre = np.nonzero(worth & np.isfinite(distance) & ~expanded)
            if not len(row):
                break
            expanded[row, centre] = True
            fresh = np.zeros_like(expanded)
            fresh[np.repeat(row, self.neighbours.shape[1]), self.neighbours[centre].ravel()] = True
            row, centre = np.nonzero(fresh & ~np.isfinite(distance))
            if len(row):
                cosine = np.einsum("ij,ij->i", points[row], self.centres[centre])
                distance[row, centre] = np.sqrt(np.maximum(2 - 2 * cosine, 0))
        return np.nonzero(distance <= ratio * distance.min(axis=1, keepdims=True) + 1e-12)

    def with_enough(self, points: np.ndarray, row: np.ndarray, centre: np.ndarray, held: np.ndarray,
                    need: int) -> tuple[np.ndarray, np.ndarray]:
        """The pairs given, and for rows whose centres hold fewer than ``need`` ids the nearest ones that hold as many."""
        size = len(self.centres)
        short = np.flatnonzero(np.bincount(row, weights=held[centre], minlength=len(points)) < need)
        order = np.argsort(-(points[short] @ self.centres.T), axis=1, kind="stable")
        more, place = np.nonzero(np.cumsum(held[order], axis=1) - held[order] < need)
        pairs = np.unique(np.concatenate((row * size + centre, short[more] * size + order[more, place])))
        return pairs // size, pairs % size

    def _distance(self, points: np.ndarray, centre: np.ndarray) -> np.ndarray:
        cosine = np.einsum("ij,ikj->ik", points, self.centres[centre])
        return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def lifted(rows: np.ndarray, longest: float) -> np.ndarray:
    """Rows over ``longest`` with the component that makes their length one."""
    rows = rows / longest
    return np.concatenate((rows, np.sqrt(np.maximum(1 - (rows ** 2).sum(axis=1, keepdims=True), 0))), axis=1)


def search_nearest(vectors: DataFrame, is_query: Column, k: int = 20, lists: int | None = None,
                   search_ratio: float = SEARCH_RATIO) -> DataFrame:
    """Find the ``k`` rows with the largest inner product for every query row.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are its rows for which
    ``is_query`` holds, and every other row is a candidate.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product;
    equal scores go by the smaller id.

    Vectors that are null, zero or not finite take no part, nor do rows without
    an id.  Vectors are only compared with those of their own length.  Repeated
    ids count once per distinct vector.  ``lists`` defaults to half the square
    root of the number of distinct vectors.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = (vectors.select("vec_id", plain_doubles(F.col("embedding")).alias("embedding"), is_query.alias("asks"))
            .where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
            .withColumn("node", F.xxhash64("embedding")))
    # k + 1 ids of identical vectors are enough: one of them may be the query itself.
    first = Window.partitionBy("node").orderBy("vec_id")
    distinct = (rows.select("node", "embedding", "vec_id").withColumn("at", F.dense_rank().over(first))
                .where(F.col("at") <= k + 1).groupBy("node")
                .agg(F.first("embedding").alias("embedding"), F.sort_array(F.collect_set("vec_id")).alias("ids"))
                .withColumn("dimension", F.size("embedding")).checkpoint())
    asking = rows.where("asks").select("vec_id", "node").distinct()
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    graphs = {}
    for row in distinct.groupBy("dimension").agg(F.count(F.lit(1)).alias("n"), F.max(length).alias("longest")).collect():
        same = distinct.where(F.col("dimension") == row["dimension"])
        sample = lifted(sample_vectors(same, "embedding", row["n"], SAMPLE_SIZE), row["longest"])
        count = lists or max(1, round(math.sqrt(row["n"]) / 2))
        graphs[row["dimension"]] = row["longest"], CentreGraph.build(spherical_k_means(sample, count))

    def place(batches, asks: bool):
        for batch in batches:
            for dimension, part in batch.groupby("dimension"):
                longest, graph = graphs[dimension]
                points = as_matrix(part["embedding"])
                if asks:
                    points = np.pad(unit(points), ((0, 0), (0, 1)))
                    row, at = graph.reachable(points, search_ratio)
                    row, at = graph.with_enough(points, row, at, held[dimension], k + 1)
                else:
                    points = lifted(points, longest)
                    row, at = graph.reachable(points, STORE_RATIO)
                    row, at = _nearest_only(points, graph.centres, row, at)
                yield part.iloc[row].assign(list=at)

    stored = (distinct.select("node", "embedding", "ids", "dimension")
              .mapInPandas(lambda b: place(b, False),
                           "node long, embedding array<double>, ids array<long>, dimension int, list int").checkpoint())
    # Each id counts for one of its lists, so that sums over lists never count it twice.
    held = {dimension: np.zeros(len(graph.centres), dtype=np.int64) for dimension, (_, graph) in graphs.items()}
    for row in (stored.select("dimension", "list", F.explode("ids").alias("vec_id")).groupBy("dimension", "vec_id")
                .agg(F.min("list").alias("list")).groupBy("dimension", "list").agg(F.count(F.lit(1)).alias("n")).collect()):
        held[row["dimension"]][row["list"]] = row["n"]
    wanted = (distinct.join(asking.select("node").distinct(), "node", "left_semi")
              .select("node", "embedding", "dimension")
              .mapInPandas(lambda b: place(b, True), "node long, embedding array<double>, dimension int, list int"))
    pieces = stored.groupBy("dimension", "list").agg(F.ceil(F.count(F.lit(1)) / LIST_SIZE).alias("pieces"))
    stored = stored.join(pieces, ["dimension", "list"]).withColumn("piece", F.pmod("node", "pieces"))
    wanted = wanted.join(pieces, ["dimension", "list"]).select(
        F.col("node").alias("asked_node"), F.col("embedding").alias("asked"), F.col("dimension").alias("in_dimension"),
        F.col("list").alias("in_list"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("in_piece"))
    found = (wanted.groupBy("in_dimension", "in_list", "in_piece")
             .cogroup(stored.select("dimension", "list", "piece", "embedding", "ids")
                      .groupBy("dimension", "list", "piece"))
             .applyInPandas(lambda asked, members: _best_in_list(asked, members, k + 1),
                            "node long, vec_id long, score double"))
    best = Window.partitionBy("node").orderBy(F.desc("score"), "vec_id")
    found = (found.groupBy("node", "vec_id").agg(F.max("score").alias("score"))
             .withColumn("at", F.row_number().over(best)).where(F.col("at") <= k + 1))
    rank = Window.partitionBy("query_id", "node").orderBy(F.desc("score"), "vec_id")
    return (asking.withColumnRenamed("vec_id", "query_id").join(found.drop("at"), "node").where("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _nearest_only(points: np.ndarray, centres: np.ndarray, row: np.ndarray,
                  at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``MAX_STORED`` nearest of the centres found for each row."""
    cosine = np.einsum("ij,ij->i", points[row], centres[at])
    order = np.lexsort((at, -cosine, row))
    row, at = row[order], at[order]
    begin = np.searchsorted(row, row, side="left")
    keep = np.arange(len(row)) - begin < MAX_STORED
    return row[keep], at[keep]


def _best_in_list(asked: pd.DataFrame, members: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best ids of one list piece for each query, by exact inner products."""
    if not len(asked) or not len(members):
        return pd.DataFrame({"node": [], "vec_id": [], "score": []}).astype({"node": "int64", "vec_id": "int64"})
    members = members.assign(low=members["ids"].str[0]).sort_values("low", kind="stable")
    points, ids = as_matrix(members["embedding"]), members["ids"].to_numpy()
    # An id may have several vectors; so many members hold k different ids for certain.
    enough = k * int(np.unique(np.concatenate(ids), return_counts=True)[1].max())
    queries, nodes = as_matrix(asked["asked"]), asked["asked_node"].to_numpy()
    parts = []
    for start in range(0, len(queries), 256):
        scores = queries[start:start + 256] @ points.T
        # Members lie in order of their smallest id, so a stable sort settles equal scores by id.
        top = np.argsort(-scores, axis=1, kind="stable")[:, :enough]
        for node, row, best in zip(nodes[start:start + 256], scores, top):
            found = [ids[i] for i in best]
            values = np.concatenate(found)
            weights = np.repeat(row[best], [len(f) for f in found])
            keep = np.lexsort((values, -weights))
            keep = keep[np.sort(np.unique(values[keep], return_index=True)[1])[:k]]
            parts.append((np.full(len(keep), node), values[keep], weights[keep]))
    node, values, weights = (np.concatenate(column) for column in zip(*parts))
    return pd.DataFrame({"node": node, "vec_id": values, "score": weights})


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings by inner product for every row whose id is divisible by 20."""
    return search_nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
