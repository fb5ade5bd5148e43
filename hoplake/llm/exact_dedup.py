"""Exact duplicate detection using map-side, salted and then global aggregation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplake.llm.corpus import stored_result, select_texts
from hoplake.llm.words import WHITESPACE_PATTERN
from hoplake.operators.skew import lookup_join
from hoplake.scratch import materialize


def without_spaces(text: Column) -> Column:
    return F.regexp_replace(text, WHITESPACE_PATTERN, "")


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


@stored_result
def exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Callable[[Column], Column] = without_spaces,
    digest: Callable[[Column], Column] = sha256,
    salts: int = 256,
) -> DataFrame:
    """Return each ``doc_id`` with the ``keep_id``, ``group_size`` and ``digest`` of its group.

    Texts are grouped if they are equal after ``normalise``. The longest original text, in code
    points, is kept, with ties broken by smallest id. Digests are only partition and join keys:
    full contents are compared at every stage, so hash collisions do not affect grouping.

    Null, empty and blank texts form one group. Duplicate rows are each counted and returned.
    Rows with a null id and extra columns are ignored. Empty input produces empty output.
    """
    contents = select_texts(docs).select(
        "doc_id",
        F.length("text").alias("length"),
        normalise(F.col("text")).alias("content"),
    )
    contents = contents.withColumn("digest", digest(F.col("content")))
    groups = materialize(_assign_group_variants(_combine(contents, salts)), "groups")

    # Join rows to their group by digest. The variant is only needed to resolve hash collisions.
    collisions = groups.filter(F.col("variant").isNotNull()).select(
        "digest", "content", "variant"
    )
    members = lookup_join(
        contents, collisions, ["digest", "content"], spread_by="doc_id", how="left"
    )
    members = materialize(members.select("doc_id", "digest", "variant"), "members")
    duplicate_groups = groups.filter(F.col("group_size") > 1).drop("content")
    joined = lookup_join(
        members, duplicate_groups, ["digest", "variant"], spread_by="doc_id", how="left"
    )
    return joined.select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        "digest",
    )


def _combine(contents: DataFrame, salts: int) -> DataFrame:
    """Return the ``winner`` and ``group_size`` of each distinct content, partitioned by digest.

    Each partition has one salt, so the map side of the first aggregation emits one row per
    distinct content. The reduce side merges rows with the same salt, so the second aggregation
    receives at most ``salts`` rows per content, regardless of the number of duplicates.
    """
    sort_key = F.struct((-F.col("length")).alias("shortness"), "doc_id")
    partial_aggregates = (
        contents.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.min(sort_key).alias("winner"), F.count("*").alias("group_size"))
    )
    return (
        partial_aggregates.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("winner").alias("winner"), F.sum("group_size").alias("group_size"))
    )


def _assign_group_variants(groups: DataFrame) -> DataFrame:
    """Null out the content of each digest's first group, and give colliding ones a ``variant``."""
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("content"))
    return groups.select(
        "digest",
        F.when(row_number > 1, row_number).alias("variant"),
        F.when(row_number > 1, F.col("content")).alias("content"),
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
    )
