"""Deterministic deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplake.operators.skew import null_safe_join


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per ``keys``, numbered from 1. Null keys form a group.

    For ``n`` up to 1,000 Spark plans this as a partial ``WindowGroupLimit`` before the shuffle,
    so even a heavily skewed key shuffles only ``n`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per ``keys``. Unlike ``dropDuplicates``, a retry picks the same row."""
    return top_n_per_key(df, keys, order_by, 1, "_number").drop("_number")


def filter_new_records(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``incoming`` rows whose keys are not in ``existing``, using null-safe equality.

    Expects one incoming row per ``keys``. The existing keys are first semi-joined to the incoming
    ones, so a small batch only scans a large table, where a plain anti join would shuffle it.
    """
    matched_keys = null_safe_join(
        existing.select(*keys), incoming.select(*keys), keys, "left_semi"
    )
    return null_safe_join(incoming, matched_keys, keys, "left_anti")


def get_latest_listings(silver: DataFrame) -> DataFrame:
    """Return the row with the latest run date for each non-null id."""
    return keep_first_per_key(
        silver.filter(F.col("id").isNotNull()), ["id"], [F.desc("run_date")]
    )
