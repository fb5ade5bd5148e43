"""Byte pair encoding of pre-tokens: merge the lowest-ranked adjacent pair first, leftmost on ties."""

from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hoplake.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    to_raw_bytes,
    run_offsets,
)

# Vectorized merging is quadratic in a pre-token's byte length, so longer pre-tokens use a heap.
_MAX_VECTORIZED_BYTES = 64
_NO_MERGE = 2**31 - 1


class BpeMerger:
    """A BPE encoder that stores its tokens and the merge result of each token pair as arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._n_ids = max(ranks.values()) + 1
        self._tokens = pa.array(list(ranks))
        self._ids = np.array(list(ranks.values()))
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        pair_ranks = {
            ranks[token[:split]] * self._n_ids + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), dtype=np.int64)
        self._merged = np.array([*pair_ranks.values(), _NO_MERGE])

    def __call__(self, pretokens: pa.Array) -> pa.ListArray:
        """Encode each pre-token as token ids. Those in the vocabulary map directly to their id."""
        pretokens = pretokens.cast(pa.binary())
        vocab_indices = pc.index_in(pretokens, self._tokens).fill_null(-1).to_numpy()
        sizes = np.where(vocab_indices < 0, pc.binary_length(pretokens), 0)
        encoded = [
            (
                np.flatnonzero(vocab_indices >= 0),
                self._ids[vocab_indices[vocab_indices >= 0]],
            )
        ]

        short_indices = np.flatnonzero((sizes > 0) & (sizes <= _MAX_VECTORIZED_BYTES))
        data, _ = to_raw_bytes(pretokens.take(short_indices))
        encoded += self._merge_in_step(
            np.repeat(short_indices, sizes[short_indices]), self._byte_ids[data]
        )
        for long_idx in np.flatnonzero(sizes > _MAX_VECTORIZED_BYTES):
            ids = merge_bytes(pretokens[long_idx].as_py(), self._ranks)
            encoded.append((np.full(len(ids), long_idx), np.array(ids)))

        parent_indices, ids = map(np.concatenate, zip(*encoded))
        offsets = sizes_to_offsets(
            np.bincount(parent_indices, minlength=len(pretokens))
        )
        return to_list_array(
            ids[np.argsort(parent_indices, kind="stable")].astype(np.int32), offsets
        )

    def _merge_in_step(
        self, parent_indices: np.ndarray, ids: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """Apply one merge to every pre-token per iteration, collecting those that are fully merged."""
        finished = []
        while len(ids):
            offsets = run_offsets(parent_indices)
            ranks = self._merged[
                self._pairs.get_indexer(ids * self._n_ids + np.roll(ids, -1))
            ]
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            has_merge = best_pairs >> 32 != _NO_MERGE
            is_active = np.repeat(has_merge, np.diff(offsets))
            positions = best_pairs[has_merge] % 2**32
            finished.append((parent_indices[~is_active], ids[~is_active]))
            ids[positions], is_active[positions + 1] = ranks[positions], False
            parent_indices = parent_indices[is_active]
            ids = ids[is_active]
        return finished


def merge_bytes(pretoken: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a single pre-token of any length as token ids, using a heap of candidate merges."""
    get_rank, size = ranks.get, len(pretoken)
    if pretoken in ranks:
        return [ranks[pretoken]]
    # Segments form a linked list indexed by start position. An end of 0 marks a removed segment.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(pretoken[start : start + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heappop(merge_heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(pretoken[prev_starts[start] : end])) is not None:
            heappush(merge_heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(pretoken[start : ends[end]])) is not None:
            heappush(merge_heap, (rank, start, end, ends[end]))
    return [
        ranks[pretoken[start : ends[start]]] for start in range(size) if ends[start]
    ]
