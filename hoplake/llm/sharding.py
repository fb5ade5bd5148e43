"""Partition similar documents into equal-size shards, the leaves of a k-d tree over metadata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplake.llm.corpus import struct_other_columns, stored_result, with_group_index
from hoplake.scratch import materialize

# Each tree level's splits are broadcast. This limit keeps the broadcast under 64 MB.
MAX_SHARDS = 2**20

_HISTOGRAM_BINS = 1024
# Sort key for rows within a node: the coordinate, then two tie-breaking hashes.
_KEY_FIELDS = ("coordinate", "group", "row")


@stored_result
def assign_shards(
    metadata: DataFrame,
    dimensions: Sequence[str],
    *,
    size: str = "size",
    target_bytes: int | None = None,
    n_shards: int | None = None,
    together: str = "doc_id",
    tolerance: float = 0.005,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns to ``metadata``, which should exclude the text.

    Pass either ``target_bytes`` or ``n_shards``; the latter sets the target to total bytes divided
    by ``n_shards``. A node above the target is split at the ``size``-weighted median of the numeric
    dimension with the widest range relative to the whole table. A node covering an odd number of
    shards is split proportionally. Rows with equal values in ``together`` and all dimensions stay
    co-located unless the split would be off by more than one row and by more than ``tolerance``
    times the target.

    Null or non-finite coordinates and null or negative sizes are treated as 0. Duplicate rows share
    a shard but get distinct slots. Shards may be empty if there are few rows or one row exceeds the
    target. Existing ``shard`` and ``slot`` columns are overwritten. Rows with a null id are dropped
    and other columns are passed through. Empty input returns an empty result.
    """
    if (target_bytes is None) == (n_shards is None):
        raise ValueError("Give either target_bytes or n_shards.")
    points = metadata.filter(F.col("doc_id").isNotNull()).select(
        struct_other_columns(metadata, "shard", "slot"),
        "doc_id",
        F.greatest(F.col(size).cast("long"), F.lit(0)).alias("bytes"),
        F.array(*map(_finite_or_zero, dimensions)).alias("point"),
        _tie_breaker(together).alias("group"),
        F.lit(0).alias("shard"),
    )
    points = materialize(points, "points")
    total_bytes, spans = points.agg(
        F.sum("bytes"), F.array(*_axis_spans(len(dimensions)))
    ).first()
    if n_shards is None:
        n_shards = max(1, -(-(total_bytes or 0) // target_bytes))
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"There must be 1 to {MAX_SHARDS} shards, not {n_shards}.")

    # A node is identified by its first shard; ``leaves`` is the number of shards in its subtree.
    points = points.withColumn("leaves", F.lit(n_shards))
    tolerance_bytes = tolerance * (total_bytes or 0) / n_shards
    for _ in range((n_shards - 1).bit_length()):
        medians = _weighted_medians(
            points, _find_nodes_to_split(points, spans), tolerance_bytes
        )
        points = materialize(_assign_child_nodes(points, medians), "points")
    with_slots = with_group_index(points, "shard", ["doc_id"], "slot")
    return with_slots.select("carried.*", "shard", "slot")


def _find_nodes_to_split(
    points: DataFrame, root_spans: Sequence[float | None]
) -> DataFrame:
    """Return non-leaf nodes with their widest ``axis`` and left-child target bytes (``wanted``)."""
    spans = _axis_spans(len(root_spans))
    widths = F.array(
        *(span / (root_span or 1.0) for span, root_span in zip(spans, root_spans))
    )
    nodes = points.filter(F.col("leaves") > 1).groupBy("shard", "leaves")
    return nodes.agg(
        (F.array_position(widths, F.array_max(widths)) - 1).cast("int").alias("axis"),
        (F.sum("bytes") * (F.shiftright("leaves", 1) / F.col("leaves"))).alias(
            "wanted"
        ),
        F.array(*(F.min(F.col("point")[axis]) for axis in range(len(spans)))).alias(
            "lows"
        ),
        F.array(*(F.max(F.col("point")[axis]) for axis in range(len(spans)))).alias(
            "highs"
        ),
    ).select(
        "shard",
        "axis",
        "wanted",
        _key_struct(F.get("lows", "axis"), F.lit(0.0), F.lit(0.0)).alias("low"),
        _key_struct(F.get("highs", "axis"), F.lit(1.0), F.lit(1.0)).alias("high"),
    )


def _weighted_medians(
    points: DataFrame, nodes: DataFrame, tolerance_bytes: float
) -> DataFrame:
    """Recursively narrow each node's key range (``low`` to ``high``) to its weighted median."""
    split_error = F.least("wanted", F.col("bytes") - F.col("wanted"))
    converged = (F.col("low") == F.col("high")) | (
        (F.col("low.coordinate") == F.col("high.coordinate"))
        & (split_error <= F.greatest("largest", F.lit(tolerance_bytes)))
    )
    median_bins = materialize(_find_median_bins(points, nodes), "medians")
    pending = median_bins.filter(~converged).drop("bytes", "largest")
    if pending.isEmpty():
        return median_bins
    return median_bins.filter(converged).unionByName(
        _weighted_medians(points, pending, tolerance_bytes)
    )


def _find_median_bins(points: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node's first histogram bin whose cumulative bytes reach the target."""
    bin_index = F.lit(0)
    for field in reversed(_KEY_FIELDS):
        key, low, high = (F.col(name)[field] for name in ("key", "low", "high"))
        bin_index = F.when(
            low < high, F.width_bucket(key, low, high, _HISTOGRAM_BINS)
        ).otherwise(bin_index)
    histogram = (
        points.join(F.broadcast(nodes), "shard")
        .withColumn("key", _row_key())
        .filter(F.col("key").between(F.col("low"), F.col("high")))
        .groupBy("shard", "axis", "wanted", bin_index.alias("bar"))
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("bytes").alias("bytes"),
            F.max("bytes").alias("largest"),
        )
    )
    node_window = Window.partitionBy("shard").orderBy("bar")
    return (
        histogram.withColumn("reached", F.sum("bytes").over(node_window))
        .filter(F.col("reached") >= F.col("wanted"))
        .withColumn("place", F.row_number().over(node_window))
        .filter(F.col("place") == 1)
        .withColumn("wanted", F.col("wanted") - (F.col("reached") - F.col("bytes")))
        .drop("bar", "reached", "place")
    )


def _assign_child_nodes(points: DataFrame, medians: DataFrame) -> DataFrame:
    """Assign rows to child nodes. Rows at the median go to the side that gives better balance."""
    splits = medians.select(
        "shard",
        "axis",
        "low",
        "high",
        (2 * F.col("wanted") < F.col("bytes")).alias("median_right"),
    )
    key = _row_key()
    left_leaves = F.shiftright("leaves", 1)
    is_right = F.when(F.col("median_right"), key >= F.col("low")).otherwise(
        key > F.col("high")
    )
    updates = {
        "shard": F.col("shard") + F.when(is_right, left_leaves).otherwise(0),
        "leaves": F.when(is_right, F.col("leaves") - left_leaves).otherwise(
            F.greatest(left_leaves, F.lit(1))
        ),
    }
    return (
        points.join(F.broadcast(splits), "shard", "left")
        .withColumns(updates)
        .select(points.columns)
    )


def _row_key() -> Column:
    return _key_struct(F.get("point", "axis"), F.col("group"), _tie_breaker("doc_id"))


def _key_struct(*values: Column) -> Column:
    return F.struct(*(value.alias(field) for value, field in zip(values, _KEY_FIELDS)))


def _tie_breaker(column: str) -> Column:
    """Hash a column to a double in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(column), 11) / float(2**53)


def _finite_or_zero(column: str) -> Column:
    value = F.col(column).cast("double")
    return F.when(F.abs(value) < float("inf"), value).otherwise(0.0)


def _axis_spans(n_dimensions: int) -> list[Column]:
    coordinates = (F.col("point")[axis] for axis in range(n_dimensions))
    return [F.max(coordinate) - F.min(coordinate) for coordinate in coordinates]
