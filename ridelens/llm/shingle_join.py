"""Exact Jaccard join of texts on word n-grams, as a blocked sparse matrix product.

Think of a matrix with a row per text and a column per n-gram.  The product of
the matrix with itself holds the size of every overlap.  It is worked out in
blocks of columns.  The first block holds each text's rarest n-grams, just enough
of them that two similar texts must share one: those columns are nearly empty, so
their product is cheap and names the pairs to look at.  The other blocks are
ranges of n-gram hashes, which keeps every row small however long a text is.  The
overlap of a pair is added up over them, and what the two sets do not share is
held against the most that their sizes allow; pairs beyond that bound are dropped.

Most pairs do not get that far.  Every text has a map of bits, the parity of its
n-grams in as many hash ranges: two sets differ in at least as many n-grams as
their maps differ in bits, which is held against the same bound.  A map of 512
bits goes with every pair, one of at least two bits per n-gram only with what that
leaves of longer texts.

Rarity comes from a sketch of fixed size that counts the n-grams of all texts.
The order it gives decides the cost, never the result.

Groups of copies do not turn into all their pairs.  Texts with equal sets are
one class.  In each column every class is first compared with one leader, in two
rounds with different leaders; only classes that this leaves in different groups
are then compared with each other.  Two texts that share many columns are paired in
the first of them only: each entry knows the few columns before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ridelens.llm.components import connected_components
from ridelens.llm.hashing import mix, text_slices, word_hashes
from ridelens.llm.words import release_kept
from ridelens.session import bound_text_batches, checkpoint_dir, dropping_shuffles

#: Counters of the rarity sketch, and how many of them travel in one row.
SKETCH_BITS = 18
_SEGMENT = 256
#: Bits of a text's small parity map, kept as 64-bit words.
PARITY_BITS = 512
#: Hash ranges of the product over all columns (a power of two).
BLOCKS = 8
#: Per round, how many bits of an n-gram decide which text of a group of near copies leads its column.
LEADER_BITS = (2, 4)
#: How many of a text's earlier columns an entry knows, to leave out pairs that one of those already gave.
EARLIER_COLUMNS = 12


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``width``-word n-grams of each text.

    A text with fewer words has one n-gram, all of it; a text without words, or
    null, has none.
    """
    words, counts = word_hashes(texts)
    grams = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for i in range(width):
        grams = mix(grams + words[i:i + len(grams)]) if len(grams) else grams
    at = 0
    for count in counts.tolist():
        if count >= width:
            own = np.sort(grams[at:at + count - width + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif count:
            whole = np.array([count], dtype=np.uint64)
            for i in range(at, at + count):
                whole = mix(whole + words[i:i + 1])
            yield whole
        else:
            yield np.zeros(0, dtype=np.uint64)
        at += count


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def rarity_sketch(docs: DataFrame, width: int) -> np.ndarray:
    """How many texts hold an n-gram of each hash range, over all rows of ``docs`` (text)."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_kept()
        counts = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for batch in batches:
            texts = batch.column("text")
            for start, end in text_slices(texts):
                sets = list(shingle_sets(texts.slice(start, end - start), width))
                counts += np.bincount(_slots(np.concatenate(sets)), minlength=len(counts))
        table = counts.reshape(-1, _SEGMENT)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array([row.tobytes() for row in table[used]], pa.binary())], names=["segment", "counts"])

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(value, dtype=np.int64) for value in rows["counts"])
        return pd.DataFrame({"segment": rows["segment"].iloc[:1], "counts": [counts.tobytes()]})

    schema = "segment long, counts binary"
    sketch = np.zeros((1 << SKETCH_BITS) // _SEGMENT * _SEGMENT, dtype=np.int64).reshape(-1, _SEGMENT)
    for row in docs.select("text").mapInArrow(tally, schema).groupBy("segment").applyInPandas(total, schema).collect():
        sketch[row["segment"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return sketch.ravel()


def _parity(grams: np.ndarray, bits: int = PARITY_BITS) -> np.ndarray:
    """Which of ``bits`` hash ranges (a power of two) hold an odd number of the n-grams, as 64-bit words."""
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _fine_parity(grams: np.ndarray) -> np.ndarray | None:
    """A parity map of at least two bits per n-gram; none if the small map has as many."""
    return _parity(grams, 2 << (len(grams) - 1).bit_length()) if 2 * len(grams) > PARITY_BITS else None


def _fits(differing: Column, percent: int) -> Column:
    """Whether sets of ``a_size`` and ``b_size`` n-grams may differ in so many and still be similar."""
    return differing * (100 + percent) <= (F.col("a_size") + F.col("b_size")) * (100 - percent)


def _may_be_similar(percent: int) -> Column:
    """Whether sizes and small parity maps leave the pair any chance; never false for a similar pair."""
    differing = sum((F.bit_count(F.col("a_parity")[i].bitwiseXOR(F.col("b_parity")[i]))
                     for i in range(PARITY_BITS // 64)), F.lit(0))
    return (F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent) & _fits(differing, percent)


def _fine_difference(a: Column, b: Column) -> Column:
    """Differing bits of two fine parity maps (0 if one is missing); the longer one is folded to the other's length."""
    def folded(long: Column, short: Column) -> Column:
        half = F.size(short)
        return F.when(F.size(long) > half, F.zip_with(F.slice(long, 1, half), F.slice(long, half + 1, half),
                                                      lambda x, y: x.bitwiseXOR(y))).otherwise(long)

    bits = F.zip_with(folded(a, b), folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.when(a.isNull() | b.isNull(), 0).otherwise(F.aggregate(bits, F.lit(0), lambda total, n: total + n))


def group_similar_texts(docs: DataFrame, width: int = 3, min_percent: int = 90) -> DataFrame:
    """Group texts whose n-gram sets overlap by at least ``min_percent`` of their union.

    ``docs`` has ``doc_id`` and ``text``.  Returns, per row, ``doc_id``,
    ``n_shingles`` (size of its set) and ``component_id`` (smallest id reachable
    over links, its own included).  Words are what lies between ASCII white
    space, with A to Z in lower case.

    Null texts and texts without words have an empty set and link with nothing.
    Repeated rows and other texts with equal sets share a group.  Rows with one
    id but different texts keep their own groups.  A null id stays null unless
    its group has an id.
    """
    with dropping_shuffles(docs.sparkSession):
        return _groups(docs, width, min_percent).select("doc_id", "n_shingles", "component_id")


def _groups(docs: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Groups with the ``node`` of each row's set, null if empty, and the smallest one of its group, ``low_node``."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    bound_text_batches(spark)
    docs = docs.select("doc_id", "text")
    sketch = rarity_sketch(docs, width)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_kept()
        for batch in batches:
            texts = batch.column("text")
            for start, end in text_slices(texts):
                sizes, nodes, parities, fine, rarest = [], [], [], [], []
                for grams in shingle_sets(texts.slice(start, end - start), width):
                    size = len(grams)
                    columns = size - -(-size * min_percent // 100) + 1 if size else 0
                    order = np.lexsort((grams, sketch[_slots(grams)]))[:columns]
                    sizes.append(size)
                    nodes.append(_set_hash(grams))
                    parities.append(_parity(grams))
                    fine.append(_fine_parity(grams))
                    rarest.append(grams[order].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), pa.array(sizes, pa.int64()),
                     pa.array(nodes, pa.int64()), pa.array(parities, pa.list_(pa.int64())),
                     pa.array(fine, pa.list_(pa.int64())), pa.array(rarest, pa.list_(pa.int64()))],
                    names=["doc_id", "size", "node", "parity", "fine", "rarest"])

    described = docs.mapInArrow(
        describe, f"doc_id {id_type}, size long, node long, parity array<long>, fine array<long>, "
                  "rarest array<long>").checkpoint()
    classes = (described.where("size > 0").groupBy("node")
               .agg(F.min("doc_id").alias("first_id"), *(F.first(c).alias(c) for c in ("size", "parity", "fine", "rarest")))
               .checkpoint())

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The n-grams of each set, one row per hash range."""
        release_kept()
        for batch in batches:
            texts = batch.column("text")
            for start, end in text_slices(texts):
                nodes, parts = [], []
                for grams in shingle_sets(texts.slice(start, end - start), width):
                    nodes += [_set_hash(grams)] * BLOCKS
                    # Sets are sorted, so each range is one stretch.
                    edges = np.arange(1, BLOCKS, dtype=np.uint64) << np.uint64(64 - BLOCKS.bit_length() + 1)
                    parts += [part.view(np.int64) for part in np.split(grams, np.searchsorted(grams, edges))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes, pa.int64()), pa.array(list(range(BLOCKS)) * (len(nodes) // BLOCKS), pa.int32()),
                     pa.array(parts, pa.list_(pa.int64()))], names=["node", "block", "grams"])

    def product(pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` (a, b, a_size, b_size) whose overlap over all columns is large enough."""
        fine = classes.select("node", "fine")
        pairs = (pairs.join(fine.toDF("a", "a_fine"), "a").join(fine.toDF("b", "b_fine"), "b")
                 .where(_fits(_fine_difference(F.col("a_fine"), F.col("b_fine")), min_percent))
                 .select("a", "b", "a_size", "b_size").checkpoint())
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        ids = classes.select("node", F.col("first_id").alias("doc_id")).join(nodes, "node", "left_semi")
        schema = "node long, block int, grams array<long>"
        rows = (docs.join(ids.select("doc_id").distinct(), "doc_id", "left_semi").select("text").mapInArrow(spell, schema))
        # Sets that only texts without an id have are found by their hash.
        nameless = (docs.where("doc_id is null").select("text").mapInArrow(spell, schema)
                    .join(ids.where("doc_id is null").select("node"), "node", "left_semi"))
        rows = rows.unionByName(nameless.dropDuplicates(["node", "block"])).checkpoint()
        shared = F.size(F.array_intersect("a_grams", "b_grams"))
        return (pairs.join(rows.toDF("a", "block", "a_grams"), "a").join(rows.toDF("b", "block", "b_grams"), ["b", "block"])
                .select("a", "b", "a_size", "b_size", "block",
                        (F.size("a_grams") + F.size("b_grams") - 2 * shared).alias("differing"))
                # A set whose text occurs in several rows of one id comes more than once.
                .distinct().groupBy("a", "b", "a_size", "b_size").agg(F.sum("differing").alias("differing"))
                .where(_fits(F.col("differing"), min_percent)).select("a", "b"))

    def grouped(rows: DataFrame, groups: DataFrame) -> DataFrame:
        """``rows`` with the ``component`` of each ``node``: itself where it has no links yet."""
        return (rows.drop("component").join(groups, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))

    members = classes.select("node", F.col("node").alias("component"), "size", "parity")
    columns = classes.select(F.explode("rarest").alias("gram"), "node", F.col("node").alias("component"))
    groups = spark.createDataFrame([], "node long, component long")
    for bits in LEADER_BITS:
        # Bits of the n-gram turn the order of the nodes, so texts that share many columns meet several leaders.
        turn = F.shiftleft("gram", 64 - bits)
        leaders = (_mixed(columns, F.min(F.col("node").bitwiseXOR(turn)).alias("first"))
                   .select("gram", F.col("first").bitwiseXOR(turn).alias("leader")))
        columns = columns.join(leaders, "gram").checkpoint()
        pairs = (columns.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
                 .join(_named(members, "a"), "a").join(_named(members, "b"), "b")
                 .where((F.col("a_component") != F.col("b_component")) & _may_be_similar(min_percent))
                 .select("a", "b", "a_size", "b_size"))
        groups = connected_components(product(pairs).unionByName(groups.toDF("a", "b"))).checkpoint()
        members, columns = grouped(members, groups), grouped(columns.drop("leader"), groups)

    # What is left to compare: columns whose texts are not yet all in one group.
    left = (_with_earlier_columns(columns.join(_mixed(columns), "gram"))
            .join(members.select("node", "size", "parity"), "node").checkpoint())
    pairs = _column_pairs(left, min_percent).distinct()
    groups = connected_components(product(pairs).unionByName(groups.toDF("a", "b")))

    final = grouped(classes.select("node", "first_id"), groups)
    smallest = final.groupBy("component").agg(F.min("first_id").alias("component_id"), F.min("node").alias("low_node"))
    named = final.join(smallest, "component").select("node", "component_id", "low_node")
    return (described.select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("node")).alias("node"))
            .join(named, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "node", "low_node"))


def _named(members: DataFrame, name: str, *more: str | Column) -> DataFrame:
    return members.select(*more, F.col("node").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("component", "size", "parity")))


def _with_earlier_columns(columns: DataFrame) -> DataFrame:
    """Add ``earlier``, the n-grams of the same text that come just before, to each entry."""
    before = Window.partitionBy("node").orderBy("gram").rowsBetween(-EARLIER_COLUMNS, -1)
    return columns.withColumn("earlier", F.collect_list("gram").over(before))


def _column_pairs(left: DataFrame, min_percent: int) -> DataFrame:
    """Pairs of texts of different groups that share a column and may be similar.

    A column leaves out pairs that also share one of the columns just before it.  The
    first column that two texts share never does, so every pair comes at least once.
    """
    a, b = (_named(left, name, "gram", F.col("earlier").alias(f"{name}_earlier")) for name in "ab")
    return (a.join(b, "gram")
            .where((F.col("a") < F.col("b")) & (F.col("a_component") != F.col("b_component")) & _may_be_similar(min_percent)
                   & ~F.arrays_overlap("a_earlier", "b_earlier"))
            .select("a", "b", "a_size", "b_size"))


def _mixed(columns: DataFrame, *more: Column) -> DataFrame:
    """The n-grams held by more than one group of texts."""
    return (columns.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"), *more)
            .where("low <> high").drop("low", "high"))


def _set_hash(grams: np.ndarray) -> int:
    """One number for a set of n-grams, the same in any order."""
    return int(mix(np.array([mix(grams).sum() + np.uint64(len(grams))], dtype=np.uint64)).view(np.int64)[0])


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return group_similar_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_one_of_each_group(docs: DataFrame, width: int = 5, min_percent: int = 80) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` of every group of similar texts, with all its columns.

    Exactly repeated rows count once.  A group without any id keeps one of its rows.
    """
    with dropping_shuffles(docs.sparkSession):
        groups = _groups(docs, width, min_percent)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id").checkpoint()
    single = docs.join(kept, "doc_id", "left_semi")
    nameless = docs.where("doc_id is null")
    if not nameless.isEmpty():
        single = single.unionByName(_one_of_each_nameless_group(nameless, groups, width))
    if repeated.isEmpty():
        return single
    # Only rows whose id occurs more than once need comparing as a whole.
    return (single.join(repeated, "doc_id", "left_anti")
            .unionByName(single.join(repeated, "doc_id", "left_semi").distinct()))


def _one_of_each_nameless_group(docs: DataFrame, groups: DataFrame, width: int) -> DataFrame:
    """One row of every group in which no row has an id, and different rows without words."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            nodes = [_set_hash(grams) if len(grams) else None for start, end in text_slices(texts)
                     for grams in shingle_sets(texts.slice(start, end - start), width)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nodes, pa.int64())],
                                             names=[*batch.schema.names, "set_node"])

    marked = docs.mapInArrow(mark, StructType([*docs.schema.fields, StructField("set_node", LongType())]))
    chosen = groups.where("component_id is null and node = low_node").select(F.col("node").alias("set_node")).distinct()
    return (marked.join(chosen, "set_node", "left_semi").dropDuplicates(["set_node"]).drop("set_node")
            .unionByName(marked.where("set_node is null").drop("set_node").distinct()))
