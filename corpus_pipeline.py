"""From raw documents to packed training sequences.

Four stages, each over everything the one before kept: drop documents in no
recognisable language, keep one document of each group of near copies, redact
personal data, and pack what is left into fixed windows of tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm import language_id, packing, personal_data, shingle_join
from ridelens.llm.tokenizer_files import tokenizer_path
from ridelens.session import checkpoint_dir

#: Least share of a document's words that must belong to its main language.
MIN_LANGUAGE_SHARE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and documents that no language holds a fair share of."""
    labelled = language_id.label_languages(docs, language_id.fit_on(docs.select("doc_id", "text", "lang")))
    return (labelled.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SHARE))
            .select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word sequences."""
    return shingle_join.keep_one_of_each_group(docs).select(*docs.columns)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    return (personal_data.redact_personal_data(docs)
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay all documents out in windows of 2048 tokens; each row holds the ids of its piece."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("known_languages", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each result is written to the shared checkpoint folder and read back."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
