"""Deduplicate passages across documents, using a count-min sketch as a prefilter.

1. Each block of documents counts its windows into a sparse sketch. The sketches are merged per
   partition, so the full sketch scales with the corpus, never saturates and is never broadcast.
2. A count-min sketch never underestimates, so only windows with an estimate above one are grouped
   by the 128-bit digest of their words to find the first document containing each.
3. Each block removes the windows that occur in an earlier document.

The three passes form a single plan over the same blocks, so the texts are shuffled only once.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from hoplake.llm import messages
from hoplake.llm.arrays import (
    GOLDEN_RATIO,
    distinct_rows,
    from_raw_bytes,
    sizes_to_offsets,
    concat_ranges,
    to_raw_bytes,
    splitmix64_mix,
)
from hoplake.llm.corpus import struct_other_columns, total_text_bytes, select_texts
from hoplake.llm.words import Words, hash_words, find_word_starts

# Odd multipliers, one per sketch row, that hash a key to its counter in that row.
_ROW_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
# Bytes of text per counter in a sketch row, which gives about four counters per window.
_BYTES_PER_COUNTER = 1.5
_REPLY_SCHEMA = f"{messages.HEADER_SCHEMA}, answers array<boolean>"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window_words: int = 13,
    block_bytes: int = 2**22,
    part_bits: int = 23,
) -> DataFrame:
    """``docs`` with the repeated passages cut from ``text``, plus ``n_words`` and ``n_removed``.

    A word goes, with the white space after it, if it lies in a window of ``window_words`` that also
    occurs in a document with a smaller id. Windows are judged on the input, and repeats within one
    document stay. A task holds ``block_bytes`` of text, or ``2**part_bits`` counters; neither
    changes the result. Among 10**13 windows, two share a digest with a chance below 10**-12.

    A null text becomes empty, and one shorter than a window stays as it is. A repeated row is not
    earlier than itself, and is returned each time. Columns named like the new ones are replaced.
    Rows without an id are left out, other columns are passed on, and no rows give none.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive.")
    texts = select_texts(
        docs, struct_other_columns(docs, "text", "n_words", "n_removed")
    )
    total_bytes = total_text_bytes(texts)
    n_parts = messages.required_partitions(
        total_bytes, int(2**part_bits * _BYTES_PER_COUNTER)
    )
    blocks = messages.assign_blocks(
        texts, messages.required_partitions(total_bytes, block_bytes)
    )
    load_block = partial(_Block, window_words, n_parts)

    sketches = messages.apply_per_partition(
        blocks,
        lambda block_id, rows: load_block(rows).sketch(block_id),
        f"{messages.HEADER_SCHEMA}, keys array<int>, again array<boolean>",
    )
    estimates = messages.apply_per_partition(
        sketches, partial(_merge_sketches, part_bits), _REPLY_SCHEMA
    )
    # Both later passes reuse this shuffle, so the sketches are merged only once.
    estimates = estimates.repartition("part")
    candidates = messages.cogroup_per_partition(
        blocks,
        estimates,
        lambda block_id, rows, replies: load_block(rows)
        .candidates(replies)
        .messages(block_id),
        f"{messages.HEADER_SCHEMA}, high array<long>, low array<long>, first array<long>",
    )
    duplicate_flags = messages.apply_per_partition(
        candidates, _find_earlier_occurrences, _REPLY_SCHEMA
    )

    replies = estimates.withColumn("pass", F.lit(1)).union(
        duplicate_flags.withColumn("pass", F.lit(2))
    )
    count_columns = {
        name: F.lit(None).cast("long") for name in ("n_words", "n_removed")
    }
    schema = texts.select("carried", "text").withColumns(count_columns).schema
    deduplicated = messages.cogroup_per_partition(
        blocks,
        replies,
        lambda _, rows, block_replies: load_block(rows).cut(block_replies),
        schema,
    )
    return deduplicated.select("carried.*", "text", *count_columns)


def count_min(keys: np.ndarray, counts: np.ndarray, bits: int) -> np.ndarray:
    """Estimate each key's total count using a count-min sketch of width ``2**bits``."""
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for multiplier in _ROW_HASH_MULTIPLIERS:
        buckets = keys * np.uint32(multiplier) >> np.uint32(32 - bits)
        counters = np.zeros(2**bits, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


class _WindowGroups:
    """Windows grouped by digest, with the minimum document id of each group."""

    def __init__(self, digests: np.ndarray, doc_ids: np.ndarray):
        self.digests, self.group = distinct_rows(digests)
        self.first = np.full(len(self.digests), np.iinfo(np.int64).max)
        np.minimum.at(self.first, self.group, doc_ids)
        self.later = doc_ids > self.first[self.group]


class _CandidateWindows(_WindowGroups):
    """A block's candidate duplicate windows, beginning at the word positions ``starts``."""

    def __init__(
        self, starts: np.ndarray, digests: np.ndarray, doc_ids: np.ndarray, n_parts: int
    ):
        super().__init__(digests, doc_ids)
        self.starts = starts
        # A candidate is four times the size of a sketch entry, and every window may be a candidate.
        self.parts = self.digests[:, 0] % (4 * n_parts)

    def messages(self, sender: int) -> pa.Table:
        high, low = self.digests.T
        return messages.scatter(
            sender, self.parts, high=high, low=low, first=self.first
        )

    def repeated_starts(self, duplicate_flags: pa.Table) -> np.ndarray:
        return self.starts[
            self.later
            | messages.gather_replies(self.parts, duplicate_flags)[self.group]
        ]


class _Block:
    """The windows of a block of documents, rebuilt deterministically from its rows in each pass."""

    def __init__(self, width: int, n_parts: int, rows: pa.Table):
        self.width, self.n_parts = width, n_parts
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.words = Words.of(self.rows["text"])
        self.n_windows = np.maximum(self.words.counts - width + 1, 0)
        self.starts = concat_ranges(self.words.offsets[:-1], self.n_windows)

    def sketch(self, sender: int) -> pa.Table:
        """Return this block's sketch keys, flagging those that occur more than once."""
        addresses, counts = np.unique(self._addresses(), return_counts=True)
        keys = addresses.astype(np.int32)
        return messages.scatter(sender, addresses >> 32, keys=keys, again=counts > 1)

    def candidates(self, estimates: pa.Table) -> _CandidateWindows:
        addresses, inverse = np.unique(self._addresses(), return_inverse=True)
        is_candidate = messages.gather_replies(addresses >> 32, estimates)[inverse]
        starts = self.starts[is_candidate]
        digests = b"".join(
            map(xxh3_128_digest, self.words.phrases(starts, starts + self.width))
        )
        digests = np.frombuffer(digests, "<i8").reshape(-1, 2)
        doc_ids = np.repeat(self.rows["doc_id"].to_numpy(), self.n_windows)[
            is_candidate
        ]
        return _CandidateWindows(starts, digests, doc_ids, self.n_parts)

    def cut(self, replies: pa.Table) -> pa.Table:
        estimates, duplicate_flags = (
            replies.filter(replies["pass"].to_numpy() == n) for n in (1, 2)
        )
        starts = self.candidates(estimates).repeated_starts(duplicate_flags)
        removed = np.zeros(len(self.words.values), bool)
        for position in range(self.width):
            removed[starts + position] = True
        return pa.table(
            {
                "carried": self.rows["carried"],
                "text": self._without(removed),
                "n_words": self.words.counts,
                "n_removed": np.diff(sizes_to_offsets(removed)[self.words.offsets]),
            }
        )

    def _addresses(self) -> np.ndarray:
        """Return each window's sketch partition (high 32 bits) and key (low 32 bits)."""
        distinct_words, codes = self.words.distinct()
        word_hashes = hash_words(distinct_words)[codes]
        window_hashes = np.zeros(max(len(word_hashes) - self.width + 1, 0), np.uint64)
        for position in range(self.width):
            window_hashes *= GOLDEN_RATIO
            window_hashes += word_hashes[position : position + len(window_hashes)]
        return (
            splitmix64_mix(window_hashes[self.starts]) % np.uint64(self.n_parts << 32)
        ).view(np.int64)

    def _without(self, removed: np.ndarray) -> pa.Array:
        """Drop the ``removed`` words and their trailing whitespace, keeping leading whitespace."""
        data, text_offsets = to_raw_bytes(self.rows["text"].combine_chunks())
        first_words = self.words.offsets[:-1]
        starts = np.insert(
            find_word_starts(data, text_offsets), first_words, text_offsets[:-1]
        )
        sizes = np.diff(starts, append=len(data))
        keep_mask = np.insert(~removed, first_words, True)
        offsets = sizes_to_offsets(sizes * keep_mask)[
            self.words.offsets + np.arange(len(text_offsets))
        ]
        return from_raw_bytes(data[np.repeat(keep_mask, sizes)], offsets).cast(
            pa.string()
        )


def _merge_sketches(bits: int, part: int, sketches: pa.Table) -> pa.Table:
    """Merge one partition of the sketches and reply to each block with its possible duplicates."""
    keys = messages.unpack(sketches["keys"]).view(np.uint32)
    counts = messages.unpack(sketches["again"]) + np.uint32(1)
    return messages.build_replies(part, sketches, count_min(keys, counts, bits) > 1)


def _find_earlier_occurrences(part: int, candidates: pa.Table) -> pa.Table:
    """Flag each block's candidates that also occur in an earlier document of another block."""
    high, low, first = (
        messages.unpack(candidates[name]) for name in ("high", "low", "first")
    )
    return messages.build_replies(
        part, candidates, _WindowGroups(np.column_stack((high, low)), first).later
    )
