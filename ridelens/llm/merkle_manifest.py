"""A hash tree over a dataset: one root that stands for every row, and a proof for each of them.

Every row is a leaf.  The leaves of one part of the dataset lie in order, and
every eight consecutive nodes become one parent until a single node is left;
the parts' last nodes are joined into the root in the same way.

A parent is hashed child by child, and a copy of the hash state is kept before
each child's place.  To see which root follows from a changed child, the state
kept before its place is resumed with the new child and the siblings to its
right only; what lies to the left is never hashed again.

The tree is built in blocks of a few levels (four by default).  A block is one
group of at most 8**4 nodes on an executor and gives a single node to the blocks
above it, so a tree over any number of rows takes a handful of passes, each over
4,096 times fewer rows than the one before.  On the way back every block receives the
siblings above its top and folds all of its leaves up to the root.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.operators.order import with_position
from ridelens.session import checkpoint_dir

FAN_OUT = 8
#: Levels of the tree that one group builds.
BLOCK_LEVELS = 4
#: The columns of a document that its leaf covers, in this order.
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(values: Sequence[Column]) -> Column:
    """Hex SHA-256 of values, each written as its UTF-8 length, a colon and itself (null: a dash)."""
    fields = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
              for text in (value.cast("string") for value in values)]
    return F.sha2(F.concat(*fields), 256)


class Slot(NamedTuple):
    """A child's place in its parent: the hash state before it and the siblings on both sides."""

    before: object
    left: bytes
    right: bytes

    def resume(self, child: bytes) -> bytes:
        """The parent's digest with ``child`` in this place."""
        state = self.before.copy()
        state.update(child)
        state.update(self.right)
        return state.hexdigest().encode()


def slots(children: Sequence[bytes]) -> tuple[bytes, list[Slot]]:
    """The parent's digest and the place of every child."""
    state, places = sha256(), []
    for at, child in enumerate(children):
        places.append(Slot(state.copy(), b"".join(children[:at]), b"".join(children[at + 1:])))
        state.update(child)
    return state.hexdigest().encode(), places


def slot_between(left: bytes, right: bytes) -> Slot:
    """A place known by its siblings alone."""
    return Slot(sha256(left), left, right)


class Block:
    """Up to ``height`` levels over consecutive nodes, with the places of all of them."""

    def __init__(self, nodes: Sequence[bytes], height: int):
        self.levels: list[list[Slot]] = []
        for _ in range(height):
            parents, places = [], []
            for start in range(0, len(nodes), FAN_OUT):
                parent, of_children = slots(nodes[start:start + FAN_OUT])
                parents.append(parent)
                places += of_children
            self.levels.append(places)
            nodes = parents
        (self.top,) = nodes

    def path(self, at: int) -> list[Slot]:
        """The places passed from node ``at`` to the top."""
        return [places[at // FAN_OUT ** level] for level, places in enumerate(self.levels)]


def height_of(size: int) -> int:
    """Levels above ``size`` nodes until one is left."""
    height = 0
    while FAN_OUT ** height < size:
        height += 1
    return height


_NODE = "tree long, at long, size long, digest string"
_SIBLING_TYPE = "array<struct<left: string, right: string>>"
_PLACED = f"tree long, at long, path {_SIBLING_TYPE}, subroot string"
_SIBLINGS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def _by_block(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / FAN_OUT ** levels))


def _ordered(nodes: pa.Table, levels: int) -> tuple[pa.Table, Block]:
    nodes = nodes.sort_by("at")
    levels = min(levels, height_of(nodes["size"][0].as_py()))
    return nodes, Block([digest.encode() for digest in nodes["digest"].to_pylist()], levels)


def _block_tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The node on top of every block."""
    width = FAN_OUT ** levels

    def top(table: pa.Table) -> pa.Table:
        table, block = _ordered(table, levels)
        tree, at, size = (table[name][0].as_py() for name in ("tree", "at", "size"))
        return pa.table({"tree": [tree], "at": [at // width], "size": [-(-size // width)],
                         "digest": [block.top.decode()]})

    return (_by_block(nodes, levels).select("tree", "at", "size", "digest", "block").groupBy("tree", "block")
            .applyInArrow(top, _NODE))


def _climb(nodes: DataFrame, largest: int, levels: int) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, over and over until every tree has one node left."""
    stages = [nodes]
    while len(stages) == 1 or largest > 1:
        stages.append(_block_tops(stages[-1], levels).checkpoint())
        largest = -(-largest // FAN_OUT ** levels)
    return stages


def _place(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Siblings on the way from every node to the root, given those of the blocks' tops."""

    def paths(table: pa.Table, top: pa.Table) -> pa.Table:
        table, block = _ordered(table, levels)
        rest = top["path"][0].as_py()
        path = [[{"left": slot.left.decode(), "right": slot.right.decode()} for slot in block.path(i)] + rest
                for i in range(table.num_rows)]
        return pa.table({"tree": table["tree"], "at": table["at"], "path": pa.array(path, _SIBLINGS),
                         "subroot": pa.array(top["subroot"].to_pylist() * table.num_rows, pa.string())})

    return (_by_block(nodes, levels).groupBy("tree", "block").cogroup(above.groupBy("tree", "at"))
            .applyInArrow(paths, _PLACED))


def _fold_leaves(leaves: DataFrame, above: DataFrame, root: str, levels: int) -> DataFrame:
    """Proof and folded root of every leaf; each resumes the states kept on its way up."""
    id_type = leaves.schema["row_id"].dataType.simpleString()

    def fold(table: pa.Table, top: pa.Table) -> pa.Table:
        table, block = _ordered(table, levels)
        upper = [slot_between(s["left"].encode(), s["right"].encode()) for s in top["path"][0].as_py()]
        proofs, folded = [], []
        for i, digest in enumerate(table["changed"].to_pylist()):
            digest, proof = digest.encode(), sha256()
            for slot in block.path(i) + upper:
                proof.update(slot.left + slot.right)
                digest = slot.resume(digest)
            proofs.append(proof.hexdigest())
            folded.append(digest.decode())
        return pa.table({"row_id": table["row_id"], "leaf": table["digest"],
                         "subroot": top["subroot"].to_pylist() * table.num_rows, "root": [root] * table.num_rows,
                         "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})

    return (_by_block(leaves, levels).groupBy("tree", "block").cogroup(above.groupBy("tree", "at"))
            .applyInArrow(fold, f"row_id {id_type}, leaf string, subroot string, root string, proof_sha256 string, "
                                "folded_root string, verified boolean"))


def build_manifest(rows: DataFrame, leaf: Column, changed: Column | None = None, part_column: str = "lang",
                   id_column: str = "doc_id", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Leaf, subroot of its part, root and proof of every row, and the root that follows from ``changed``.

    ``leaf`` is the digest of a row as it should be, ``changed`` that of the row as
    it was found (by default the same).  ``folded_root`` is worked out from the
    changed digest and the row's siblings; ``verified`` tells whether it is the
    root.  ``proof_sha256`` is the hash of all siblings on the way up, each level's
    from left to right; it is that of the empty string in a table of one row.

    Parts lie in the order of their value, null first, and rows in that of their
    id, null first; rows that share an id follow their leaves' digests.  An empty
    table gives no rows.  Other columns are ignored unless a digest covers them.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    # Texts are read once: everything from here on handles digests.
    leaves = rows.select(F.col(part_column).alias("part"), F.col(id_column).alias("row_id"), leaf.alias("digest"),
                         (leaf if changed is None else changed).alias("changed")).checkpoint()
    placed = with_position(leaves, [F.col(c).asc_nulls_first() for c in ("part", "row_id", "digest", "changed")])
    parts = placed.groupBy("part").agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("size")).checkpoint()
    n_parts, largest = parts.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    # A tree is known by the position of its first leaf.
    leaves = (placed.join(parts.withColumnRenamed("part", "its_part"), F.col("part").eqNullSafe(F.col("its_part")))
              .select("tree", (F.col("position") - F.col("tree")).alias("at"), "size", "digest", "row_id", "changed"))
    stages = _climb(leaves, largest, block_levels)
    subroots = with_position(stages[-1], [F.col("tree")])
    joined = _climb(subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("position") - 1).alias("at"),
                                    F.lit(n_parts).cast("long").alias("size"), "digest"), n_parts, block_levels)
    top = joined[-1].select("digest").first()
    # From the root down again, every block hands its nodes the siblings above them.
    above = joined[-1].select("tree", "at", F.array().cast(_SIBLING_TYPE).alias("path"), F.lit("").alias("subroot"))
    for nodes in reversed(joined[:-1]):
        above = _place(nodes, above, block_levels)
    above = (above.join(subroots.select(F.col("tree").alias("part_tree"), "position", "digest"),
                        F.col("at") == F.col("position") - 1)
             .select(F.col("part_tree").alias("tree"), F.lit(0).cast("long").alias("at"), "path",
                     F.col("digest").alias("subroot")))
    for nodes in reversed(stages[1:-1]):
        above = _place(nodes, above, block_levels)
    root = top["digest"] if top else ""
    return _fold_leaves(leaves, above, root, block_levels).withColumnRenamed("row_id", id_column)
