"""Near-duplicate detection by Hamming distance between 64-bit SimHash fingerprints."""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hoplake.llm.arrays import (
    sizes_to_parent_indices,
    concat_ranges,
    slice_text_batches,
)
from hoplake.llm.components import connected_components
from hoplake.llm.corpus import stored_result, select_texts
from hoplake.llm.trie_join import spanning_links
from hoplake.llm.words import Words
from hoplake.operators.skew import lookup_join
from hoplake.scratch import materialize

# Matches the seed of Spark's built-in xxhash64.
HASH_SEED = 42

_SLICE_BYTES = 2**20
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


@stored_result
def simhash_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives.
    ``component_id`` is the smallest id in the document's connected component. Fingerprints are
    deduplicated before the search, so exact duplicates add no search cost.

    A text with no words has fingerprint 0, which is matched like any other. Duplicate rows are
    preserved. Rows with a null id are dropped and other columns are ignored. Empty input returns
    an empty result.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    min_id = F.min("doc_id").alias("node")
    n_docs = F.count("*").alias("n")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(min_id, n_docs), "classes"
    )
    components = connected_components(spanning_links(nodes, max_distance))
    duplicates = (
        nodes.join(components.hint("shuffle_hash"), "node", "left")
        .filter((F.col("n") > 1) | (F.col("component") != F.col("node")))
        .select("fingerprint", F.coalesce("component", "node").alias("component"))
    )
    joined = lookup_join(
        fingerprints, duplicates, ["fingerprint"], spread_by="doc_id", how="left"
    )
    component_id = F.coalesce("component", "doc_id").alias("component_id")
    return joined.select("doc_id", "fingerprint", component_id)


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, the bitwise majority of its shingle hashes.

    Shingles are word n-grams, ASCII-lowercased and joined by single spaces. Every occurrence
    counts. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            words = Words.of(pc.ascii_lower(batch["text"]))
            widths = np.minimum(words.counts, shingle_words)
            n_shingles = np.where(words.counts > 0, words.counts - widths + 1, 0)
            starts = concat_ranges(words.offsets[:-1], n_shingles)
            shingles = words.phrases(starts, starts + np.repeat(widths, n_shingles))
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
            )
            fingerprints = _majority_bits(hashes, n_shingles)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return select_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def _majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the bits set in over half of each group's hashes, counted with per-byte histograms."""
    offsets = sizes_to_parent_indices(sizes) * 256
    bit_counts = [
        np.bincount(offsets + values, minlength=256 * len(sizes)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > sizes[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
