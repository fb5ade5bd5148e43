"""Best-fit bin packing of documents into mixed-source, duplicate-free training sequences."""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.scratch import materialize


def pack_documents(
    docs: DataFrame,
    capacity: int,
    *,
    length: str = "n_tokens",
    source: str = "source",
    cluster: str = "cluster",
    max_per_source: int = 1,
    pool_size: int = 4096,
) -> DataFrame:
    """Pack documents into bins of ``capacity`` tokens without dropping any tokens.

    Only documents longer than a bin are split, into full-size pieces plus a remainder. Returns one
    row per piece: ``doc_id``, ``piece``, ``start`` (offset in the document), ``n_tokens``,
    ``source``, ``cluster``, ``bin_id`` and ``bin_offset``. A bin holds at most one piece per
    duplicate cluster and at most ``max_per_source`` pieces per source.

    Pieces are hash-partitioned into pools of about ``pool_size``, which evenly distributes skewed
    sources and clusters. Within a pool, long and conflict-prone pieces are packed first and the
    rest fill the gaps. Both groups are sorted by descending length, then id, so the result is
    deterministic.

    A null source or cluster never conflicts. Rows with a null id, a null length or no tokens are
    dropped, and duplicate rows are packed separately. Other columns are ignored. Empty input
    returns an empty result.
    """
    if min(capacity, max_per_source, pool_size) < 1:
        raise ValueError("capacity, max_per_source and pool_size must be positive.")
    valid_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.col(length).cast("long").alias("length"),
        F.col(source).alias("source"),
        F.col(cluster).alias("cluster"),
    ).filter(F.col("doc_id").isNotNull() & (F.col("length") > 0))
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(capacity))
    pieces = valid_docs.select(
        "*", F.posexplode(starts).alias("piece", "start")
    ).select(
        "doc_id",
        F.col("piece").cast("long"),
        "start",
        F.least(F.col("length") - F.col("start"), F.lit(capacity)).alias("n_tokens"),
        "source",
        "cluster",
    )
    pieces = materialize(pieces, "pieces")
    n_pools = max(1, -(-pieces.count() // pool_size))

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.append_column(
            "hard", pa.array(_find_priority_pieces(pool, capacity, max_per_source))
        )
        tie_breakers = [
            (name, "ascending") for name in ("doc_id", "piece", "source", "cluster")
        ]
        pool = pool.sort_by(
            [("hard", "descending"), ("n_tokens", "descending"), *tie_breakers]
        )
        items = zip(
            pool["n_tokens"].to_pylist(),
            _to_bitmasks(pool["source"]),
            _to_bitmasks(pool["cluster"]),
        )
        bins, offsets = np.array(
            list(best_fit(items, capacity, max_per_source)), np.int64
        ).T
        packed = pool.append_column("bin_id", pa.array(bins * n_pools + key[0].as_py()))
        return packed.append_column("bin_offset", pa.array(offsets)).drop_columns(
            ["hard", "pool"]
        )

    pooled = pieces.withColumn("pool", F.pmod(F.xxhash64("doc_id", "piece"), n_pools))
    bin_columns = {name: F.lit(None).cast("long") for name in ("bin_id", "bin_offset")}
    return pooled.groupBy("pool").applyInArrow(
        pack_pool, pieces.withColumns(bin_columns).schema
    )


@dataclass(slots=True)
class _Bin:
    """A bin's conflict state: bitmasks of ``sources`` at their limit and ``clusters`` present."""

    sources: int = 0
    clusters: int = 0
    per_source: Counter = field(default_factory=Counter)

    def add(self, source: int, cluster: int, max_per_source: int) -> None:
        self.clusters |= cluster
        self.per_source[source] += 1
        if self.per_source[source] == max_per_source:
            self.sources |= source


def best_fit(
    items: Iterable[tuple[int, int, int]], capacity: int, max_per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin index and offset for each (size, source bitmask, cluster bitmask) item.

    Open bins are sorted by remaining capacity. The search starts at the first bin with enough
    space and scans forward until it finds one that does not conflict with the item.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size, source, cluster in items:
        for i in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            remaining, bin_index = open_bins[i]
            if not (
                bins[bin_index].sources & source or bins[bin_index].clusters & cluster
            ):
                del open_bins[i]
                break
        else:
            remaining, bin_index = capacity, len(bins)
            bins.append(_Bin())
        bins[bin_index].add(source, cluster, max_per_source)
        if remaining > size:
            insort(open_bins, (remaining - size, bin_index))
        yield bin_index, capacity - remaining


def _find_priority_pieces(
    pool: pa.Table, capacity: int, max_per_source: int
) -> np.ndarray:
    """Flag pieces that, if packed last, would fit no existing bin and open nearly empty ones.

    These are pieces larger than half a bin, duplicates, and pieces whose source needs at least a
    third of the slots available to it across all bins.
    """
    sizes = pool["n_tokens"].to_numpy()
    slots_per_source = sizes.sum() / capacity * max_per_source
    source_counts, cluster_counts = (
        np.where(codes > 0, np.bincount(codes)[codes], 0)
        for codes in (_factorize(pool["source"]), _factorize(pool["cluster"]))
    )
    return (
        (2 * sizes > capacity)
        | (cluster_counts > 1)
        | (3 * source_counts >= slots_per_source)
    )


def _to_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Encode each distinct value as a unique single-bit mask, and null as 0."""
    return [code and 1 << code for code in _factorize(values).tolist()]


def _factorize(values: pa.ChunkedArray) -> np.ndarray:
    """Encode distinct values as integer codes starting at 1, and null as 0."""
    return (
        pc.dictionary_encode(values.combine_chunks()).indices.fill_null(-1).to_numpy()
        + 1
    )
