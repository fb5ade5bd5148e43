"""Tokenize texts into words on ASCII whitespace."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from hoplake.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    to_raw_bytes,
    splitmix64_mix,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PHRASE_BATCH_SIZE = 2**16
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as one flat array, with the word count of each text."""

    values: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        token_lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        tokens = token_lists.flatten()
        # Leading or trailing whitespace produces an empty token.
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        offsets = token_lists.offsets.to_numpy()
        offsets = offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets)
        return cls(tokens.filter(non_empty), np.diff(offsets))

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return sizes_to_offsets(self.counts)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words in first-seen order and each position's dictionary index."""
        encoded = pc.dictionary_encode(self.values)
        return encoded.dictionary, encoded.indices.to_numpy()

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words of each range joined by a single space. Ranges must be non-empty."""
        empty, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
        joined, offsets = to_raw_bytes(
            pc.binary_join_element_wise(self.values, empty, space)
        )
        data = joined.tobytes()
        for batch_start in range(0, len(starts), _PHRASE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _PHRASE_BATCH_SIZE)
            bounds = zip(
                offsets[starts[batch]].tolist(), (offsets[ends[batch]] - 1).tolist()
            )
            yield from [data[start:end] for start, end in bounds]


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a uint64 hash of each word. Words of up to 16 bytes take a vectorized fast path."""
    data, offsets = to_raw_bytes(words)
    starts, sizes = offsets[:-1], np.diff(offsets)
    padded = np.append(data, np.zeros(16, np.uint8))
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = sizes.view(np.uint64) * GOLDEN_RATIO
    for byte_offset in (0, 8):
        byte_masks = _LOW_BYTE_MASKS.take(sizes - byte_offset, mode="clip")
        hashes = splitmix64_mix(hashes ^ uint64_view[starts + byte_offset] & byte_masks)
    long_indices = np.flatnonzero(sizes > 16)
    hashes[long_indices] = [
        xxh64_intdigest(data[offsets[i] : offsets[i + 1]]) for i in long_indices
    ]
    return hashes


def find_word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each word in a buffer of concatenated UTF-8 texts."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.concatenate(([True], is_space))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary[:-1] & ~is_space)
