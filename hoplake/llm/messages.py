"""Batch many small entries into message rows to reduce shuffle overhead between partitions.

Shuffling one row per token would cost several times the payload in overhead. Instead, documents
are hashed into blocks, and tables that grow with the corpus into logical partitions, both of
bounded size. A block sends each partition one row of deduplicated entries, so even the most
frequent entry arrives only once per block. Replies list values in request order, so they need no
keys. In every message, ``part`` identifies the destination block or partition.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.llm.arrays import (
    to_list_array,
    from_raw_bytes,
    sizes_to_offsets,
    to_raw_bytes,
    run_offsets,
)

HEADER_SCHEMA = "part long, sender long, size long"

Entries = np.ndarray | pa.Array


def required_partitions(total_size: int, partition_size: int) -> int:
    return max(1, -(-total_size // partition_size))


def assign_blocks(texts: DataFrame, n_blocks: int) -> DataFrame:
    return texts.withColumn("part", F.pmod(F.xxhash64("doc_id"), n_blocks))


def apply_per_partition(
    df: DataFrame, func: Callable[[int, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by ``part`` and call ``func`` with each partition's id and rows."""
    groups = df.groupBy("part")
    return groups.applyInArrow(lambda key, group: func(key[0].as_py(), group), schema)


def cogroup_per_partition(
    left_df: DataFrame,
    right_df: DataFrame,
    func: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema,
) -> DataFrame:
    """Cogroup by ``part`` and call ``func`` with each partition's id and rows from both sides."""
    groups = left_df.groupBy("part").cogroup(right_df.groupBy("part"))
    return groups.applyInArrow(
        lambda key, left, right: func(key[0].as_py(), left, right), schema
    )


def scatter(sender: int, parts: np.ndarray, **columns: Entries) -> pa.Table:
    """Build one message per destination partition, preserving the order of its entries."""
    sort_idx = _argsort_by_partition(parts)
    offsets = run_offsets(parts[sort_idx])
    sorted_columns = {
        name: (
            values.take(sort_idx, axis=0)
            if isinstance(values, np.ndarray)
            else values.take(sort_idx)
        )
        for name, values in columns.items()
    }
    return _build_messages(
        parts[sort_idx[offsets[:-1]]].astype(np.int64), sender, offsets, sorted_columns
    )


def build_replies(sender: int, requests: pa.Table, values: Entries) -> pa.Table:
    """Build messages that return ``values``, one per entry in ``requests``, to the requesters."""
    offsets = sizes_to_offsets(requests["size"].to_numpy())
    return _build_messages(
        requests["sender"].to_numpy(), sender, offsets, {"answers": values}
    )


def gather_replies(parts: np.ndarray, replies: pa.Table) -> np.ndarray:
    """Return the reply value for each entry scattered to ``parts``, in the original order."""
    received = unpack(replies.sort_by("sender")["answers"])
    if len(received) != len(parts):
        raise RuntimeError("The input changed between two passes over it.")
    values = np.empty_like(received)
    values[_argsort_by_partition(parts)] = received
    return values


def pack(values: Entries, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into lists, or LEB128 bytes for 2-D non-negative integers."""
    if isinstance(values, pa.Array) or values.ndim == 1:
        return to_list_array(values, offsets)
    remaining = values.ravel()
    sizes = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= 1 << bits
    starts = sizes_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(remaining):
        data[positions] = remaining.astype(np.uint8) | 128
        pending_idx = np.flatnonzero(remaining > 127)
        remaining = remaining[pending_idx] >> 7
        positions = positions[pending_idx] + 1
    data[starts[1:] - 1] &= 127
    return from_raw_bytes(data, starts[offsets * values.shape[1]]).cast(pa.binary())


def unpack(packed: pa.ChunkedArray) -> np.ndarray:
    """Decode a column produced by ``pack`` into a flat array."""
    packed = packed.combine_chunks()
    if pa.types.is_list(packed.type):
        return packed.flatten().to_numpy(zero_copy_only=False)
    data, _ = to_raw_bytes(packed)
    end_positions = np.flatnonzero(data < 128)
    sizes = np.diff(end_positions, prepend=-1)
    values = data[end_positions].astype(np.int64)
    pending_idx = np.flatnonzero(sizes > 1)
    bytes_read = 1
    while len(pending_idx):
        values[pending_idx] = (
            values[pending_idx] << 7
            | data[end_positions[pending_idx] - bytes_read] & 127
        )
        bytes_read += 1
        pending_idx = pending_idx[sizes[pending_idx] > bytes_read]
    return values


def _argsort_by_partition(parts: np.ndarray) -> np.ndarray:
    # Downcast so that NumPy can use radix sort, which it applies to narrow integer types.
    return np.argsort(
        parts.astype(np.min_scalar_type(parts.max(initial=0))), kind="stable"
    )


def _build_messages(
    parts: np.ndarray, sender: int, offsets: np.ndarray, columns: dict
) -> pa.Table:
    header = {
        "part": parts,
        "sender": np.full(len(parts), sender),
        "size": np.diff(offsets),
    }
    return pa.table(
        header | {name: pack(values, offsets) for name, values in columns.items()}
    )
