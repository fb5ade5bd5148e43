"""Candidate filters for an exact Jaccard similarity join on lines, with no false negatives.

Prefix filtering: with words in a global order from rare to common, two lines with enough overlap
must share a word in their prefixes (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection", 2008). Each line has one entry per prefix word, with these fields:

* ``token``: word hash. ``doc_id``, ``line_no``: line key. ``n_words``: distinct word count.
* ``reach``: upper bound on the overlap with a line that is first matched on this word.
* ``bits_low``, ``bits_high``: a bitmap in which each word of the line toggles one bit. The Hamming
  distance of two bitmaps is a lower bound on the number of words in which the lines differ.
"""

from fractions import Fraction

import numpy as np

from hoplake.llm.arrays import sizes_to_parent_indices, concat_ranges, run_offsets
from hoplake.llm.words import Words, hash_words

Entries = dict[str, np.ndarray]

_BITMAP_BITS = 128
_PAIR_BATCH_SIZE = 2**19


def rarity_cell_indices(tokens: np.ndarray, n_cells: int) -> np.ndarray:
    """Return each token's index in a frequency table. ``n_cells`` must be a power of two."""
    return (tokens >> 8) & (n_cells - 1)


def min_prefix_matches(n_words: np.ndarray) -> np.ndarray:
    """Return the minimum number of prefix entries that a line shares with any true match.

    Long lines saturate their bitmap, so their prefix is extended by a few words to compensate.
    """
    return 1 + n_words // _BITMAP_BITS


def required_overlap(total_words: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the overlap needed for two lines totaling ``total_words`` to meet the threshold."""
    return -(
        -total_words
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def build_prefix_entries(
    words: Words, rarity: np.ndarray, threshold: Fraction
) -> Entries:
    """Build prefix entries keyed by ``line`` index instead of ids. Every line must have words."""
    vocabulary, codes = words.distinct()
    tokens = hash_words(vocabulary).view(np.int64)
    order = np.argsort(tokens)
    order = order[
        np.argsort(
            rarity[rarity_cell_indices(tokens[order], len(rarity))], kind="stable"
        )
    ]
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))

    line_rank_keys = np.sort(sizes_to_parent_indices(words.counts) << 32 | ranks[codes])
    line_rank_keys = line_rank_keys[run_offsets(line_rank_keys)[:-1]]
    offsets = run_offsets(line_rank_keys >> 32)
    tokens = tokens[order][line_rank_keys & 0xFFFFFFFF]
    starts, n_words = offsets[:-1], np.diff(offsets)
    token_bits = 1 << (tokens & 63)
    bits_high = np.bitwise_xor.reduceat(token_bits * (tokens >> 6 & 1), starts)
    bits_low = np.bitwise_xor.reduceat(token_bits, starts) ^ bits_high

    overlap_bound = n_words + min_prefix_matches(n_words) - 1
    min_overlap = -(-n_words * threshold.numerator // threshold.denominator)
    prefix_lengths = np.minimum(overlap_bound - min_overlap + 1, n_words)
    line = sizes_to_parent_indices(prefix_lengths)
    position = concat_ranges(0, prefix_lengths)
    return {
        "token": tokens[starts[line] + position],
        "line": line,
        "n_words": n_words[line],
        "reach": overlap_bound[line] - position,
        "bits_low": bits_low[line],
        "bits_high": bits_high[line],
    }


def find_candidates(
    entries: Entries, is_probe: np.ndarray, threshold: Fraction, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each probe entry with up to ``limit`` entries from earlier lines that pass all filters.

    ``entries`` must be sorted by token and size. Returns the probe indices, the candidate indices
    and a mask of the entries whose candidates were truncated at the limit.
    """
    n_words = entries["n_words"]
    overlap_bound = entries["reach"]
    numerator = threshold.numerator
    denominator = threshold.denominator
    bucket = sizes_to_parent_indices(np.diff(run_offsets(entries["token"]))) << 40
    # The length filter and the probe-side positional filter bound the candidate size.
    min_size = -(-n_words * numerator // denominator)
    max_size = (
        np.minimum(overlap_bound, n_words) * (numerator + denominator) // numerator
        - n_words
    )
    start = np.searchsorted(bucket + n_words, bucket + min_size)
    n_candidates = (
        np.searchsorted(bucket + n_words, bucket + max_size, side="right") - start
    )

    n_found = np.zeros(len(n_words), np.int64)
    pairs = [np.empty((2, 0), np.int64)]
    active = np.flatnonzero(is_probe & (n_candidates > 0))
    n_scanned = 0
    while len(active):
        stride = max(1, min(n_scanned + limit + 1, _PAIR_BATCH_SIZE // len(active)))
        batch_sizes = np.minimum(n_candidates[active] - n_scanned, stride)
        a = np.repeat(active, batch_sizes)
        # Scan circularly from each entry's own position, so the most likely candidates come first
        # and entries do not all pick the same ones.
        b = (
            concat_ranges(active - start[active] - n_scanned - batch_sizes, batch_sizes)
            % n_candidates[a]
            + start[a]
        )
        a, b = _filter_pairs(entries, a, b, threshold)
        run_bounds = run_offsets(a)
        pairs.append(
            np.array([a, b])[
                :, n_found[a] + concat_ranges(0, np.diff(run_bounds)) < limit
            ]
        )
        n_found[a[run_bounds[:-1]]] += np.diff(run_bounds)
        n_scanned += stride
        active = active[(n_candidates[active] > n_scanned) & (n_found[active] <= limit)]
    return *np.hstack(pairs), n_found > limit


def _filter_pairs(
    entries: Entries, a: np.ndarray, b: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs that pass the bitmap and positional filters and have ``b`` as the earlier line."""
    total_words = entries["n_words"][a] + entries["n_words"][b]
    min_overlap = required_overlap(total_words, threshold)
    # View as unsigned: for signed integers, NumPy counts the bits of the absolute value.
    bitmap_halves = (
        entries[name].view(np.uint64) for name in ("bits_low", "bits_high")
    )
    passes_bitmap = (
        sum(np.bitwise_count(bits[a] ^ bits[b]) for bits in bitmap_halves)
        <= total_words - 2 * min_overlap
    )
    a, b, min_overlap = a[passes_bitmap], b[passes_bitmap], min_overlap[passes_bitmap]
    doc_id = entries["doc_id"]
    line_no = entries["line_no"]
    is_earlier = (doc_id[b] < doc_id[a]) | (
        (doc_id[b] == doc_id[a]) & (line_no[b] < line_no[a])
    )
    is_candidate = is_earlier & (entries["reach"][b] >= min_overlap)
    return a[is_candidate], b[is_candidate]
