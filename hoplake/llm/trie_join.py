"""Self-join 64-bit fingerprints by Hamming distance using binary tries.

Trie nodes are traversed in pairs, and a pair is pruned once the Hamming distance between its paths
exceeds the threshold. Pairs of large nodes are expanded with Spark joins; once a pair is small
enough, a single task traverses it down to the leaves.

Near the root, a threshold of a few bits prunes almost nothing. The bits are therefore split into
blocks, a few of which must match exactly between close fingerprints. One trie is built for each
combination of shared blocks, with those blocks as the prefix. This allows an exact match on the
prefix without missing any pair.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.llm.arrays import sizes_to_offsets, sizes_to_parent_indices, run_offsets
from hoplake.llm.components import UnionFind
from hoplake.llm.corpus import stored_result
from hoplake.operators.skew import lookup_join
from hoplake.scratch import materialize

_FINGERPRINT_BITS = 64
_LEVELS_PER_JOIN = 4
_PAIR_BATCH_SIZE = 2**16
# Key columns of a node pair. Each node is identified by its path from the root.
_NODE_PAIR_KEY = ("trie", "depth", "left", "right")


@stored_result
def spanning_links(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    shared_blocks: int = 2,
    node_size: int = 2**15,
) -> DataFrame:
    """Return edges ``a``-``b`` with the same components as all pairs within ``max_distance`` bits.

    ``fingerprints`` has distinct ``fingerprint`` values, each with a ``node`` id. A task emits
    fewer edges than it has leaves, rather than all pairs, and never traverses a node with more than
    ``node_size`` leaves. Increasing ``shared_blocks`` creates more tries with smaller nodes.
    """
    n_blocks = max_distance + shared_blocks
    if max_distance < 0 or shared_blocks < 1 or n_blocks > _FINGERPRINT_BITS:
        raise ValueError(
            "max_distance and shared_blocks must fit into the bits of a fingerprint."
        )
    keys = F.posexplode(
        F.array(*_permute_blocks(F.col("fingerprint"), n_blocks, shared_blocks))
    )
    leaves = fingerprints.select("node", keys.alias("trie", "key"))
    depth = _FINGERPRINT_BITS // n_blocks * shared_blocks

    leaves = leaves.withColumn("path", _path(depth))
    large_nodes = _node_sizes(leaves).filter(F.col("size") > node_size)
    large_nodes = materialize(large_nodes, "large-nodes")
    self_pair_columns = {
        "depth": F.lit(depth),
        "left": F.col("path"),
        "right": F.col("path"),
    }
    if large_nodes.isEmpty():
        pair_leaves = leaves.withColumns(self_pair_columns)
    else:
        leaves = lookup_join(
            leaves, large_nodes, ["trie", "path"], spread_by="key", how="left"
        )
        skewed_leaves = leaves.filter(F.col("size").isNotNull()).drop("size")
        pairs = large_nodes.withColumns(self_pair_columns).select(*_NODE_PAIR_KEY)
        expanded = _traverse_large_nodes(
            materialize(skewed_leaves, "leaves"), pairs, depth, max_distance, node_size
        )
        pair_leaves = (
            leaves.filter(F.col("size").isNull())
            .drop("size")
            .withColumns(self_pair_columns)
        )
        pair_leaves = reduce(DataFrame.unionByName, expanded, pair_leaves)
    sorted_leaves = pair_leaves.repartition(*_NODE_PAIR_KEY).sortWithinPartitions(
        *_NODE_PAIR_KEY, "path", "key"
    )
    return sorted_leaves.mapInArrow(
        partial(_traverse_small_nodes, max_distance), "a long, b long"
    ).distinct()


def _permute_blocks(
    fingerprint: Column, n_blocks: int, shared_blocks: int
) -> Iterator[Column]:
    """Yield the fingerprint with each combination of shared blocks moved to the high bits."""
    blocks = list(
        pairwise(_FINGERPRINT_BITS * i // n_blocks for i in range(n_blocks + 1))
    )
    for shared in combinations(blocks, shared_blocks):
        key, used_bits = F.lit(0).cast("long"), 0
        for start, end in (
            *shared,
            *(block for block in blocks if block not in shared),
        ):
            bits = F.shiftrightunsigned(
                F.shiftleft(fingerprint, start), _FINGERPRINT_BITS - (end - start)
            )
            used_bits += end - start
            key = key.bitwiseOR(F.shiftleft(bits, _FINGERPRINT_BITS - used_bits))
        yield key


def _path(depth: int) -> Column:
    return F.shiftrightunsigned("key", _FINGERPRINT_BITS - depth)


def _node_sizes(leaves: DataFrame) -> DataFrame:
    return leaves.groupBy("trie", "path").agg(F.count("*").alias("size"))


def _traverse_large_nodes(
    leaves: DataFrame, pairs: DataFrame, depth: int, max_distance: int, node_size: int
) -> Iterator[DataFrame]:
    """Expand pairs until both nodes are small, and yield the leaves of each unpruned pair."""
    while not pairs.isEmpty():
        step = min(_LEVELS_PER_JOIN, _FINGERPRINT_BITS - depth)
        depth += step
        leaves = leaves.withColumn("path", _path(depth))
        nodes = materialize(_node_sizes(leaves), "nodes")
        for side in ("left", "right"):
            children = nodes.withColumn(side, F.shiftrightunsigned("path", step))
            pairs = pairs.join(children.hint("merge"), ["trie", side]).drop(side)
            pairs = pairs.withColumnsRenamed({"path": side, "size": f"{side}_size"})
        distance = F.bit_count(F.col("left").bitwiseXOR(F.col("right")))
        pairs = pairs.filter(
            (F.col("left") <= F.col("right")) & (distance <= max_distance)
        )
        pairs = materialize(pairs.withColumn("depth", F.lit(depth)), "pairs")

        is_small = F.greatest("left_size", "right_size") <= node_size
        paths = F.explode(F.array_distinct(F.array("left", "right"))).alias("path")
        yield leaves.join(
            pairs.filter(is_small).select(*_NODE_PAIR_KEY, paths).hint("merge"),
            ["trie", "path"],
        )
        pairs = pairs.filter(~is_small).select(*_NODE_PAIR_KEY)


def _traverse_small_nodes(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges between leaves, which must be sorted by node pair, path and key."""
    for leaves, pair_offsets in _rebatch_by_pair(batches):
        path, left, right = (
            leaves[name].to_numpy() for name in ("path", "left", "right")
        )
        start, end = pair_offsets[:-1], pair_offsets[1:]
        n_left = np.diff(sizes_to_offsets(path == left)[pair_offsets])
        n_right = np.diff(sizes_to_offsets(path == right)[pair_offsets])
        pairs = np.array([start, start + n_left, end - n_right, end])
        keys = leaves["key"].to_numpy().view(np.uint64)
        roots = connect_leaves(
            keys, pairs, int(leaves["depth"].to_numpy().min()), max_distance
        )
        nodes = leaves["node"].to_numpy()
        is_linked = nodes != nodes[roots]
        yield pa.record_batch({"a": nodes[roots[is_linked]], "b": nodes[is_linked]})


def _rebatch_by_pair(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch rows so that no node pair is split, and yield each table with its pair offsets."""
    remainder = None
    for batch in batches:
        rows = pa.Table.from_batches(
            [*(remainder.to_batches() if remainder else ()), batch]
        )
        offsets = run_offsets(*(rows[name].to_numpy() for name in _NODE_PAIR_KEY))[:-1]
        if len(offsets) > 1:
            yield rows.slice(0, offsets[-1]), offsets
        remainder = rows.slice(offsets[-1])
    if remainder:
        yield remainder, np.array([0, remainder.num_rows])


def connect_leaves(
    keys: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> np.ndarray:
    """Link keys within ``max_distance`` bits in each node pair, and return each key's root.

    The root is the index of the first key in the component. A node is a sorted range of ``keys``
    sharing their first ``depth`` bits. Each column of ``pairs`` holds the start and end of two
    nodes. The traversal is depth-first over bounded batches. It also prunes pairs whose leaves are
    all connected already, which is the common case among near-duplicates.
    """
    union_find = UnionFind(len(keys))
    zero_prefix_counts = {}
    # Consecutive keys share a run id as long as they are in the same component.
    run_ids = np.arange(len(keys))
    stack = [(depth, pairs)]
    while stack:
        depth, pairs = stack.pop()
        a, a_end, b, b_end = pairs
        diff_bits = keys[a] ^ keys[b]
        # Compare the first leaves of each pair at every depth to connect dense clusters early.
        is_new_edge = (np.bitwise_count(diff_bits) <= max_distance) & (
            union_find.roots[a] != union_find.roots[b]
        )
        if is_new_edge.any():
            union_find.link(a[is_new_edge], b[is_new_edge])
            run_ids = sizes_to_parent_indices(np.diff(run_offsets(union_find.roots)))

        is_leaf_pair = (a_end - a == 1) & (b_end - b == 1)
        each_connected = (run_ids[a] == run_ids[a_end - 1]) & (
            run_ids[b] == run_ids[b_end - 1]
        )
        fully_connected = each_connected & (union_find.roots[a] == union_find.roots[b])
        prefix_distance = np.bitwise_count(
            diff_bits >> np.uint64(_FINGERPRINT_BITS - depth)
        )
        a, a_end, b, b_end = pairs[
            :, ~is_leaf_pair & ~fully_connected & (prefix_distance <= max_distance)
        ]
        if not len(a) or depth == _FINGERPRINT_BITS:
            continue
        if depth not in zero_prefix_counts:
            zero_prefix_counts[depth] = sizes_to_offsets(
                keys & np.uint64(1 << (_FINGERPRINT_BITS - 1 - depth)) == 0
            )
        n_zeros = zero_prefix_counts[depth]
        a_split, b_split = (
            a + n_zeros[a_end] - n_zeros[a],
            b + n_zeros[b_end] - n_zeros[b],
        )
        children = np.hstack(
            [
                (*left, *right)
                for left in ((a, a_split), (a_split, a_end))
                for right in ((b, b_split), (b_split, b_end))
            ]
        )
        a, a_end, b, b_end = children
        # When a node is paired with itself, pair its two children only once.
        children = children[:, (a < a_end) & (b < b_end) & (a <= b)]
        for offset in range(0, children.shape[1], _PAIR_BATCH_SIZE):
            stack.append((depth + 1, children[:, offset : offset + _PAIR_BATCH_SIZE]))
    return union_find.roots
