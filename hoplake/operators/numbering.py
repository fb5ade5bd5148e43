"""Prefix sums and row numbers over groups that are too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# Number of low-order bits of the sort key covered by each block level. This limits a window
# partition to 2**16 input rows, or 2**24 block totals of a few numeric columns each.
_INT_LEVELS = (16,)
_LONG_LEVELS = (16, 24)


def with_prefix_sums(
    rows: DataFrame, keys: Sequence[str], order: str, **weights: Column
) -> DataFrame:
    """Add a column named after each weight, holding its exclusive prefix sum within the group.

    ``order`` must be a non-null integer column that is unique within a group. Each group is split
    into blocks of adjacent ``order`` values. Each block is summed in its own window partition and
    offset by the total of the preceding blocks, which is computed recursively. Block boundaries
    depend only on the values, so results are deterministic when a task is recomputed.
    """
    levels = (
        _LONG_LEVELS
        if isinstance(rows.schema[order].dataType, LongType)
        else _INT_LEVELS
    )
    return _prefix_sum_by_block(
        rows.withColumns(weights), keys, order, list(weights), levels
    )


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: str, name: str
) -> DataFrame:
    """Add 1-based row numbers per group by ``order``, without moving a whole group to one task."""
    numbered = with_prefix_sums(rows, keys, order, **{name: F.lit(1)})
    return numbered.withColumn(name, F.col(name) + 1)


def _prefix_sum_by_block(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    weights: Sequence[str],
    levels: Sequence[int],
) -> DataFrame:
    if not levels:
        return _prefix_sum_by_window(rows, keys, order, weights)
    block_col = f"_block_{len(levels)}"
    with_blocks = rows.withColumn(block_col, F.shiftright(order, levels[0]))
    totals = with_blocks.groupBy(*keys, block_col).agg(
        *(F.sum(name).alias(name) for name in weights)
    )
    offsets = _prefix_sum_by_block(totals, keys, block_col, weights, levels[1:])
    # Add each block's starting offset as an extra row with a null sort key, so it sorts first.
    with_offsets = with_blocks.unionByName(offsets, allowMissingColumns=True)
    summed = _prefix_sum_by_window(with_offsets, [*keys, block_col], order, weights)
    return summed.filter(F.col(order).isNotNull()).drop(block_col)


def _prefix_sum_by_window(
    rows: DataFrame, keys: Sequence[str], order: str, weights: Sequence[str]
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {name: F.coalesce(F.sum(name).over(window), F.lit(0)) for name in weights}
    )
