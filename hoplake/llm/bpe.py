"""Byte-level BPE. Long texts are split into overlapping chunks and encoded in parallel."""

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplake.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    slice_by_size,
    slice_text_batches,
)
from hoplake.llm.corpus import select_texts
from hoplake.llm.merges import BpeMerger
from hoplake.llm.pretokens import Pretokenizer

# Pre-tokenisation pattern of the 50k byte-level vocabularies. Matches contractions, letters,
# digits, other symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum lookahead a split pattern may use to decide where a match ends.
LOOKAHEAD_CHARS = 4

_SLICE_BYTES, _SLICE_IDS = 2**20, 2**18
_TEXT_KEY = ("doc_id", "text_hash", "copies")


@dataclass(frozen=True)
class Tokenizer:
    """Token ranks, which are also the token ids, and the pre-tokenisation pattern.

    The pattern's matches must cover any input text, and it must not use lookbehind.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    chunk_chars: int = 2**15,
    overlap_chars: int = 2**10,
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its text, without special tokens.

    Texts are split every ``chunk_chars``, and each chunk overlaps the next by ``overlap_chars``.
    Chunks are pre-tokenised independently and aligned at the first boundary that adjacent chunks
    share. The pieces between those boundaries are also encoded independently. The ids match a
    single-pass encoding for any chunk size. Single-chunk texts need no alignment or shuffle.

    Null or empty text produces no ids, and duplicate rows are preserved.
    Rows with a null id and extra columns are ignored. Empty input produces empty output.
    """
    if not LOOKAHEAD_CHARS < overlap_chars <= chunk_chars:
        raise ValueError(
            f"overlap_chars must be above {LOOKAHEAD_CHARS}, and within chunk_chars."
        )
    texts = select_texts(docs)
    pretokenizer = Pretokenizer(tokenizer.pattern)
    merger = BpeMerger(tokenizer.ranks)
    is_short = F.octet_length("text") <= chunk_chars
    short_docs = _encode_pieces(
        texts.filter(is_short).withColumn("ahead", F.lit("")), pretokenizer, merger
    )

    chunks = _split_into_chunks(texts.filter(~is_short), chunk_chars, overlap_chars)
    with_boundaries = _find_boundaries(chunks, pretokenizer, chunk_chars, overlap_chars)
    pieces = _encode_pieces(
        _align_chunk_boundaries(with_boundaries, chunk_chars), pretokenizer, merger
    )
    reassembled = pieces.groupBy(*_TEXT_KEY).agg(
        F.flatten(_collect_ordered("piece", "ids")).alias("ids")
    )
    long_docs = reassembled.select(
        "doc_id", F.explode(F.array_repeat("ids", "copies")).alias("ids")
    )
    return short_docs.unionByName(long_docs)


def decode(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode token ids to concatenated bytes, which may contain partial UTF-8 characters.

    Returns null if the array is null or contains a null or unknown id.
    """
    tokens = [None] * (max(tokenizer.ranks.values()) + 1)
    for token, rank in tokenizer.ranks.items():
        tokens[rank] = token
    vocab = pa.array(tokens, pa.binary())

    def join_tokens(id_lists: pa.Array, sizes: np.ndarray) -> pa.Array:
        flat_ids = id_lists.flatten()
        offsets = sizes_to_offsets(sizes)
        in_range = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocab)))
        joined = pc.binary_join(
            to_list_array(vocab.take(pc.if_else(in_range, flat_ids, None)), offsets),
            b"",
        )
        return pc.if_else(id_lists.is_valid(), joined, None)

    @F.arrow_udf("binary")
    def token_bytes(id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        joined = [
            join_tokens(id_lists[rows], sizes[rows])
            for rows in slice_by_size(sizes, _SLICE_IDS)
        ]
        return pa.chunked_array(joined, pa.binary()).combine_chunks()

    return token_bytes(ids)


def _split_into_chunks(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split texts into chunks distributed across tasks, deduplicating those of duplicate rows."""

    @F.arrow_udf("array<string>")
    def chunk_texts(full_texts: pa.Array) -> pa.Array:
        width = chunk_chars + overlap_chars
        chunks = (
            [text[start : start + width] for start in range(0, len(text), chunk_chars)]
            for text in full_texts.to_pylist()
        )
        return pa.array(chunks, pa.list_(pa.string()))

    chunked = texts.select(
        "doc_id", F.md5("text").alias("text_hash"), chunk_texts("text").alias("all")
    )
    chunks = chunked.select(
        "doc_id", "text_hash", F.posexplode("all").alias("chunk", "text")
    )
    return chunks.groupBy(*chunks.columns).agg(F.count("*").cast("int").alias("copies"))


def _find_boundaries(
    chunks: DataFrame, pretokenizer: Pretokenizer, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Add the pre-token boundaries in a chunk's two overlaps, relative to each overlap's start."""

    @F.arrow_udf("struct<head: array<long>, tail: array<long>>")
    def find_overlap_boundaries(texts: pa.Array) -> pa.Array:
        heads, tails = [], []
        for text in texts.to_pylist():
            offsets = sizes_to_offsets(list(map(len, pretokenizer(text))))
            # Boundaries near the end of a chunk may be artefacts of truncation.
            offsets = offsets[offsets <= len(text) - LOOKAHEAD_CHARS]
            heads.append(offsets[offsets < overlap_chars])
            tails.append(offsets[offsets >= chunk_chars] - chunk_chars)
        fields = [pa.array(side, pa.list_(pa.int64())) for side in (heads, tails)]
        return pa.StructArray.from_arrays(fields, ["head", "tail"])

    return chunks.withColumn("boundaries", find_overlap_boundaries("text"))


def _align_chunk_boundaries(chunks: DataFrame, chunk_chars: int) -> DataFrame:
    """Return pieces aligned to true pre-token boundaries, with lookahead text in ``ahead``.

    The first chunk starts on a true boundary. The second is correct from the first boundary that
    the two share, and so on. If an overlap has no shared boundary, e.g. inside a pre-token longer
    than the overlap, later chunks cannot be verified and are merged into a single piece.
    """
    window = Window.partitionBy(*_TEXT_KEY).orderBy("chunk")
    shared_boundaries = F.array_intersect(
        "boundaries.tail", F.lead("boundaries.head").over(window)
    )
    is_verified = F.bool_and(F.col("shared").isNotNull()).over(window)
    split_points = chunks.withColumn("shared", F.array_min(shared_boundaries))
    split_points = split_points.withColumn("seam", F.when(is_verified, F.col("shared")))

    start = F.coalesce(F.lag("seam").over(window), F.lit(0))
    end = F.coalesce("seam", F.lit(0)) + chunk_chars
    lookahead = F.substring("text", F.col("seam") + chunk_chars + 1, LOOKAHEAD_CHARS)
    trimmed = split_points.select(
        *_TEXT_KEY,
        "chunk",
        F.count("seam")
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("piece"),
        F.substring("text", start + 1, end - start).alias("text"),
        lookahead.alias("ahead"),
    )
    return (
        trimmed.repartition(*_TEXT_KEY, "piece")
        .groupBy(*_TEXT_KEY, "piece")
        .agg(
            F.array_join(_collect_ordered("chunk", "text"), "").alias("text"),
            F.coalesce(F.max("ahead"), F.lit("")).alias("ahead"),
        )
    )


def _encode_pieces(
    pieces: DataFrame, pretokenizer: Pretokenizer, merger: BpeMerger
) -> DataFrame:
    """Replace ``text`` and ``ahead`` with ``ids``, encoding distinct pre-tokens once per slice."""

    def split_piece(text: str, lookahead: str) -> pa.Array:
        pretokens = pretokenizer(text + lookahead)
        excess_chars = len(lookahead)
        while excess_chars:
            excess_chars -= len(pretokens.pop())
        return pa.array(pretokens, pa.string())

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            row_pretokens = list(
                map(split_piece, batch["text"].to_pylist(), batch["ahead"].to_pylist())
            )
            pretokens = pa.concat_arrays(row_pretokens).dictionary_encode()
            ids = merger(pretokens.dictionary).take(pretokens.indices)
            id_lists = to_list_array(
                ids.values,
                ids.offsets.to_numpy()[sizes_to_offsets(list(map(len, row_pretokens)))],
            )
            yield batch.drop_columns(["text", "ahead"]).append_column("ids", id_lists)

    schema = (
        pieces.drop("text", "ahead")
        .withColumn("ids", F.lit(None).cast("array<int>"))
        .schema
    )
    return pieces.mapInArrow(encode_batches, schema)


def _collect_ordered(order_col: str, value_col: str) -> Column:
    """Collect one text's values in order. The array is no larger than that text or its ids."""
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]
