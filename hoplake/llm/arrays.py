"""Array helpers for the work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier whose multiples spread evenly over 64 bits.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of several consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``sizes[i]`` consecutive integers from ``starts[i]``, for each ``i`` in turn."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binary values in one array, and their offsets in it."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The stretches of ``data`` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each integer: the finaliser of SplitMix64."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, int]:
    """Number the distinct rows of an integer matrix by first appearance, and count them."""
    keys, span = np.zeros(len(rows), np.int64), 1
    for column in rows.T:
        width = int(column.max(initial=0)) + 1
        if width > 2**31 or column.min(initial=0) < 0:
            column, width = _factorize(column)
        if span * width >= 2**63:
            keys, span = _factorize(keys)
        keys, span = keys * width + column, span * width
    return _factorize(keys)


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of an integer matrix, and which of them each row is."""
    codes, count = factorize_rows(rows)
    examples = np.empty(count, np.int64)
    examples[codes] = np.arange(len(rows))
    return rows.take(examples, axis=0), codes


def sum_by_code(codes: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """The sum of the values with each code, in the values' own type."""
    sums = np.zeros(count, values.dtype)
    np.add.at(sums, codes, values)
    return sums


def slice_by_size(sizes: np.ndarray, total: int) -> list[slice]:
    """Consecutive ranges of rows, whose ``sizes`` add up to about ``total`` in each."""
    cuts = run_offsets(sizes_to_offsets(sizes)[:-1] // total).tolist()
    return list(map(slice, cuts, cuts[1:]))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """The batches, cut between rows into slices of about ``size`` bytes of ``text``."""
    for batch in batches:
        for some in slice_by_size(pc.binary_length(batch["text"]).to_numpy(), size):
            yield batch[some]


def _factorize(values: np.ndarray) -> tuple[np.ndarray, int]:
    codes, distinct = pd.factorize(values, size_hint=len(values))
    return codes, len(distinct)
