"""Skew-resistant joins and group aggregates for data with hot keys.

All key comparisons are null-safe. ``spread_by`` names the column used for salting, which should
vary within a key. Join strategies are always hinted explicitly: Spark bases its estimates on
compressed file sizes and would otherwise broadcast millions of rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hoplake.scratch import materialize

# Broadcast size limit. Each row is estimated as its size as a string plus hash table overhead.
BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 100

_SALT_COLUMN = "_salt"
_SALTS_PER_PARTITION = 4


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows and drop groups that fail ``having``.

    A window function would shuffle each group into a single task. Instead, groups are aggregated
    map-side and joined back to the rows with a salted join. Aggregates are replicated only to the
    salts that the group's rows use, so small groups add no overhead.
    """
    salted = _with_salt(rows, spread_by)
    groups = salted.groupBy(*keys).agg(
        *aggregates, F.collect_set(_SALT_COLUMN).alias(_SALT_COLUMN)
    )
    if having is not None:
        groups = groups.filter(having)
    replicated = groups.withColumn(_SALT_COLUMN, F.explode(_SALT_COLUMN))
    return null_safe_join(salted, replicated.hint("merge"), [*keys, _SALT_COLUMN]).drop(
        _SALT_COLUMN
    )


def salted_join(
    skewed: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Salt ``skewed`` to split hot keys, then join it to ``lookup``, which has few rows per key."""
    salted = _with_salt(skewed, spread_by)
    replicated = null_safe_join(
        salted.select(*keys, _SALT_COLUMN).distinct(), lookup.hint("merge"), keys
    )
    return null_safe_join(
        salted, replicated.hint("merge"), [*keys, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)


def lookup_join(
    skewed: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, otherwise fall back to ``salted_join``.

    ``lookup`` is materialized and measured first. Broadcasting it avoids shuffling ``skewed``.
    """
    observation = Observation()
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    materialized = materialize(
        lookup.observe(observation, F.sum(row_bytes).alias("bytes")), "lookup"
    )
    if (observation.get.get("bytes") or 0) > BROADCAST_BYTES:
        return salted_join(skewed, materialized, keys, spread_by=spread_by, how=how)
    return null_safe_join(skewed, F.broadcast(materialized), keys, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn(
        _SALT_COLUMN, F.pmod(F.hash(spread_by), n_partitions * _SALTS_PER_PARTITION)
    )
