"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. See ``hoplake.llm.stages`` for how each stage
handles edge cases. Every stage except the last returns the columns of ``docs``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hoplake.llm import stages
from hoplake.llm.corpus import store
from hoplake.llm.queries import read_corpus


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are not in one of the corpus languages."""
    return stages.keep_known_languages(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace."""
    return stages.drop_exact_duplicates(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose 4-word-shingle SimHashes are within Hamming distance 4."""
    return stages.drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that appear in an earlier document."""
    return stages.drop_repeated_passages(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return stages.pack_sequences(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_dedup", simhash_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet for the next stage."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(spark, name, partial(stage, spark, docs, sf_dir))
    return docs
