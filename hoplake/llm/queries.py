"""Queries that run each corpus operator on a directory's ``documents`` or ``embeddings`` table.

Results contain digests instead of long texts and id lists, so runs are cheap to compare.
"""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.llm import bpe
from hoplake.llm.corpus import select_texts
from hoplake.llm.embedding_dedup import embedding_duplicates
from hoplake.llm.exact_dedup import exact_duplicates
from hoplake.llm.katz import train_and_score
from hoplake.llm.language_id import identify_languages, train_language_id_model
from hoplake.llm.line_dedup import remove_similar_lines
from hoplake.llm.sharding import assign_shards
from hoplake.llm.simhash import simhash_duplicates
from hoplake.llm.stages import pack_sequences
from hoplake.llm.substring_dedup import remove_repeated_passages
from hoplake.llm.words import WHITESPACE_PATTERN

N_SHARDS = 8
RANK_FILE = "byte_bpe_50k.tiktoken"

# DuckDB reference implementations of two of the queries.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS length,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents WHERE doc_id IS NOT NULL
)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY length DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM contents
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents WHERE doc_id IS NOT NULL
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts
), windows AS (
    SELECT *, count(*) OVER ahead = 13 AS whole, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    )
), judged AS (
    SELECT *, whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN 12 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), ''))
        AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    rank_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = bpe.Tokenizer.from_file(Path(rank_dir, RANK_FILE))

    @F.arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        id_arrays = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in id_arrays], pa.string()
        )

    return bpe.encode(read_corpus(spark, data_dir), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        F.sha2(bpe.decode("ids", tokenizer), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language and span count, holding 25% of rows out of training."""
    docs = read_corpus(spark, data_dir)
    held_out = _fold_id(4) == 2
    predictions = identify_languages(
        docs, train_language_id_model(docs.filter(~held_out))
    )
    n_spans = F.size("spans").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign eight byte-balanced shards by text size, mean line length and bytes per character."""
    size = F.octet_length("text").cast("long") + 1
    n_lines = size - F.octet_length(F.replace("text", F.lit("\n")))
    dimensions = {
        "log_size": F.log2(size),
        "log_line_size": F.log2(size / n_lines),
        "bytes_per_char": size / (F.length("text") + 1),
    }
    metadata = select_texts(read_corpus(spark, data_dir)).withColumns(
        {"size": size, "text_crc32": F.crc32("text"), **dimensions}
    )
    shards = assign_shards(
        metadata.drop("text"),
        list(dimensions),
        n_shards=N_SHARDS,
        together="text_crc32",
    )
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return word counts and remaining-text digests."""
    digest = F.sha2(
        F.trim(F.regexp_replace("text", WHITESPACE_PATTERN, " ")), 256
    ).alias("kept_sha256")
    deduplicated = remove_repeated_passages(select_texts(read_corpus(spark, data_dir)))
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    return pack_sequences(read_corpus(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz bigram model with a 10% holdout."""
    held_out = _fold_id(10) == 0
    model, scores = train_and_score(read_corpus(spark, data_dir), held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.frequencies.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a word-level Jaccard similarity of at least 0.8 to an earlier line."""
    deduplicated = remove_similar_lines(select_texts(read_corpus(spark, data_dir)))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components at cosine similarity >= 0.9 and flag the vector kept in each."""
    groups = embedding_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def simhash_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group at Hamming distance <= 4."""
    groups = simhash_duplicates(read_corpus(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts that differ only in whitespace and flag the document kept in each group."""
    return exact_duplicates(read_corpus(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _fold_id(n_folds: int) -> Column:
    """Assign a document to one of ``n_folds``. Other tools can reproduce this from the id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
