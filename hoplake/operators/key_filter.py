"""Bloom filter pre-filtering, so that joins and deduplication shuffle only candidate rows.

The filter is a table of 64-bit words that is always small enough to broadcast. It has no false
negatives. The false positive rate grows with the number of keys, which adds shuffle cost but does
not affect results. A row rejected by a filter is also rejected by a filter built from any subset
of its keys. Key matching is null-safe.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoplake.operators import skew
from hoplake.scratch import materialize

MAYBE_MATCH_COLUMN = "_suspect"

# Memory per filter word, including hash table overhead.
_WORD_BYTES = 64
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class KeyBloomFilter:
    """A materialized Bloom filter. If no word fits, ``words`` is None and every row passes."""

    words: DataFrame | None


@dataclass(frozen=True)
class FilterSplit:
    """A filter result that unpacks into possible matches and non-matches, each scanning the input.

    ``marked`` provides both in a single scan, with possible matches flagged in
    ``MAYBE_MATCH_COLUMN``.
    """

    marked: DataFrame

    def __iter__(self) -> Iterator[DataFrame]:
        return (
            self.marked.filter(predicate).drop(MAYBE_MATCH_COLUMN)
            for predicate in (F.col(MAYBE_MATCH_COLUMN), ~F.col(MAYBE_MATCH_COLUMN))
        )


def build_key_filter(
    build_side: DataFrame, keys: Sequence[str], schema: StructType
) -> KeyBloomFilter:
    """Build a Bloom filter on ``keys``, reusable for probing DataFrames with this ``schema``."""
    cast_keys = (F.col(key).try_cast(schema[key].dataType) for key in keys)
    return _materialize_filter(build_side.select(F.xxhash64(*cast_keys).alias("_hash")))


def split_possible_duplicates(df: DataFrame, keys: Sequence[str]) -> FilterSplit:
    """Split ``df`` into possible duplicates on ``keys`` and rows that are definitely unique."""
    counts = df.groupBy(F.xxhash64(*keys).alias("_hash")).count()
    return _split_by_filter(
        df, keys, _materialize_filter(counts.filter(F.col("count") > 1))
    )


def split_possible_matches(
    df: DataFrame, build_side: DataFrame | KeyBloomFilter, keys: Sequence[str]
) -> FilterSplit:
    """Split ``df`` into rows that may match ``build_side`` on ``keys`` and definite non-matches."""
    bloom_filter = (
        build_side
        if isinstance(build_side, KeyBloomFilter)
        else build_key_filter(build_side, keys, df.schema)
    )
    return _split_by_filter(df, keys, bloom_filter)


def _materialize_filter(hashes: DataFrame) -> KeyBloomFilter:
    if skew.BROADCAST_BYTES < _WORD_BYTES:
        return KeyBloomFilter(None)
    word_index, mask = _word_and_mask()
    words = hashes.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return KeyBloomFilter(materialize(words, "key-filter"))


def _split_by_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter: KeyBloomFilter
) -> FilterSplit:
    if bloom_filter.words is None:
        return FilterSplit(df.withColumn(MAYBE_MATCH_COLUMN, F.lit(True)))
    word_index, mask = _word_and_mask()
    probed = df.withColumn("_hash", F.xxhash64(*keys)).join(
        F.broadcast(bloom_filter.words), word_index == F.col("_word"), "left"
    )
    maybe_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return FilterSplit(
        probed.withColumn(MAYBE_MATCH_COLUMN, maybe_match).drop(
            "_hash", "_word", "_bits"
        )
    )


def _word_and_mask() -> tuple[Column, Column]:
    n_words = skew.BROADCAST_BYTES // _WORD_BYTES
    word_index = F.pmod(F.shiftright("_hash", 6 * _BITS_PER_KEY), F.lit(n_words))
    bits = (
        F.expr(f"shiftleft(1L, int((_hash >> {6 * n}) & 63))")
        for n in range(_BITS_PER_KEY)
    )
    return word_index, reduce(lambda a, b: a.bitwiseOR(b), bits)
