"""Pipeline stages that wrap the corpus operators to filter, deduplicate and pack documents.

Every stage drops rows with a null id and returns an empty result for empty input. All stages except
packing preserve the input columns, regardless of their names.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.llm.corpus import struct_other_columns, select_texts
from hoplake.llm.exact_dedup import exact_duplicates, without_spaces
from hoplake.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_id_model,
)
from hoplake.llm.packing import pack_documents
from hoplake.llm.simhash import simhash_duplicates
from hoplake.llm.substring_dedup import remove_repeated_passages
from hoplake.llm.words import WORD_PATTERN
from hoplake.operators.skew import lookup_join

# Low enough to keep a text that mixes three languages evenly.
MIN_LANGUAGE_SCORE = 0.3
SEQUENCE_TOKENS = 2048
MAX_PER_SOURCE = 3


def keep_known_languages(
    docs: DataFrame, min_score: float = MIN_LANGUAGE_SCORE
) -> DataFrame:
    """Keep documents written in one of the languages that appear in the ``lang`` column.

    Drops texts with no letters and texts whose top language scores below ``min_score``, such as
    those in a script that no known language uses. If no row has a language label, all texts with
    letters are kept. Retained rows are unchanged, including duplicates.
    """
    model = train_language_id_model(docs)
    threshold = 0 if model.languages == (UNDETERMINED,) else min_score
    predictions = identify_languages(docs, model)
    rejected_ids = predictions.filter(
        (F.col("n_letters") == 0) | (F.col("score") < threshold)
    ).select("doc_id")
    rows = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", struct_other_columns(docs)
    )
    filtered = lookup_join(
        rows, rejected_ids, ["doc_id"], spread_by="doc_id", how="left_anti"
    )
    return filtered.select("carried.*")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Retained rows are unchanged. Null, empty and blank texts count as duplicates of each other, as
    do identical rows.
    """
    groups = exact_duplicates(docs)
    return _select_one_row_per_id(
        docs, groups.filter(F.col("doc_id") == F.col("keep_id"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster, unchanged.

    Texts with no words, including nulls, share a cluster, as do identical rows.
    """
    groups = simhash_duplicates(docs)
    return _select_one_row_per_id(
        docs, groups.filter(F.col("doc_id") == F.col("component_id"))
    )


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove passages that appear in an earlier document, updating ``n_chars`` if present.

    Documents with all words removed are dropped. Documents with no words removed are unchanged,
    including those with null text.
    """
    text_is_null = F.col("text").isNull().alias("no_text")
    rows = docs.select(
        "doc_id",
        "text",
        text_is_null,
        struct_other_columns(docs, "text").alias("others"),
    )
    deduplicated = remove_repeated_passages(rows)
    is_modified = F.col("n_removed") > 0
    text = F.when(~F.col("no_text"), F.col("text"))
    columns = {name: F.col("others")[name] for name in docs.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            columns["n_chars"]
        )
    filtered = deduplicated.filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered.select(*(column.alias(name) for name, column in columns.items()))


def pack_sequences(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    max_per_source: int = MAX_PER_SOURCE,
) -> DataFrame:
    """Pack documents into training sequences. See ``pack_documents`` for the output schema.

    The token count is the word count plus one end-of-document token, so empty documents are packed
    too. Texts that differ only in whitespace form a duplicate cluster.
    """
    metadata = select_texts(docs, "source").select(
        "doc_id",
        "source",
        (F.regexp_count("text", F.lit(WORD_PATTERN)) + 1).alias("n_tokens"),
        F.xxhash64(without_spaces(F.col("text"))).alias("cluster"),
    )
    return pack_documents(metadata, capacity, max_per_source=max_per_source)


def _select_one_row_per_id(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Filter to the selected ids and deduplicate by id. The join and group-by share one shuffle."""
    rows = docs.select("doc_id", struct_other_columns(docs))
    matched = rows.join(
        selected_ids.select("doc_id").hint("merge"), "doc_id", "left_semi"
    )
    representative = F.max_by("carried", F.coalesce("carried.text", F.lit(""))).alias(
        "carried"
    )
    return matched.groupBy("doc_id").agg(representative).select("carried.*")
