"""Build a corpus vocabulary with ids by descending frequency, and encode texts as token ids."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoplake.llm import messages
from hoplake.llm.arrays import sizes_to_offsets, slice_text_batches
from hoplake.llm.corpus import (
    stored_result,
    total_text_bytes,
    select_texts,
    with_group_index,
)
from hoplake.llm.words import Words, hash_words
from hoplake.scratch import materialize

# Special token ids: an empty n-gram slot, start and end of text, and out-of-vocabulary words.
NOTHING, START, END, UNKNOWN, FIRST_WORD = range(5)

_SLICE_BYTES = 2**23
# A block looks up each distinct word only once, so one partition can serve several blocks.
_BLOCKS_PER_PARTITION = 4


@dataclass(frozen=True)
class Frequencies:
    """Run-length encoded token counts: ``sizes[i]`` consecutive ids each occur ``counts[i]`` times.

    N tokens have fewer than sqrt(2N) distinct counts, so this stays small even for a large
    vocabulary: at most a few million runs for 100 TB.
    """

    counts: np.ndarray
    sizes: np.ndarray

    @property
    def n_tokens(self) -> int:
        return int(self.counts[NOTHING])

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the count of each id. ``NOTHING``, the empty n-gram, has the total token count."""
        return self.counts[np.searchsorted(np.cumsum(self.sizes), ids, side="right")]

    def spectrum(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the counts and run lengths of the observed tokens: the words and ``END``."""
        observed = END + np.flatnonzero(self.counts[END:])
        return self.counts[observed], self.sizes[observed]


@dataclass(frozen=True)
class Vocabulary:
    """A materialized table of ``word``, ``id`` and count ``n``, plus the counts indexed by id."""

    words: DataFrame
    frequencies: Frequencies


def build_vocabulary(docs: DataFrame) -> Vocabulary:
    """Build a vocabulary by counting ASCII-lowercased words and one ``END`` token per row."""
    texts = select_texts(docs)
    words = _numbered_words(texts)
    n_texts = texts.count()
    runs = words.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    counts = runs["n"].to_numpy()
    sizes = runs["count"].to_numpy()
    special_counts = np.zeros(FIRST_WORD, np.int64)
    special_counts[[NOTHING, START, END]] = counts @ sizes + n_texts, n_texts, n_texts
    frequencies = Frequencies(
        np.append(special_counts, counts),
        np.append(np.ones_like(special_counts), sizes),
    )
    return Vocabulary(words, frequencies)


@stored_result
def as_ids(docs: DataFrame, vocabulary: Vocabulary, block_bytes: int) -> DataFrame:
    """Encode each text as token ids, terminated by ``END``.

    Returns each row's block ``part``, ``doc_id``, ``n_tokens`` and packed ``ids``.
    """
    texts = select_texts(docs)
    n_blocks = messages.required_partitions(total_text_bytes(texts), block_bytes)
    n_words = int(vocabulary.frequencies.sizes.sum())
    n_parts = max(
        messages.required_partitions(n_blocks, _BLOCKS_PER_PARTITION),
        messages.required_partitions(8 * n_words, block_bytes),
    )

    def tokenize_block(rows: pa.Table) -> tuple[pa.Table, Words]:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return rows, Words.of(pc.ascii_lower(rows["text"]))

    def assign_partitions(words: pa.Array) -> np.ndarray:
        return hash_words(words).view(np.int64) % n_parts

    @F.arrow_udf("long")
    def partition_udf(words: pa.Array) -> pa.Array:
        return pa.array(assign_partitions(words))

    def build_requests(block_id: int, rows: pa.Table) -> pa.Table:
        distinct_words, _ = tokenize_block(rows)[1].distinct()
        return messages.scatter(
            block_id,
            assign_partitions(distinct_words),
            words=distinct_words.cast(pa.string()),
        )

    def encode_block(_: int, rows: pa.Table, replies: pa.Table) -> pa.Table:
        rows, words = tokenize_block(rows)
        distinct_words, codes = words.distinct()
        ids = messages.gather_replies(assign_partitions(distinct_words), replies)[codes]
        ids = np.insert(ids, words.offsets[1:], END)
        packed = messages.pack(ids[:, None], sizes_to_offsets(words.counts + 1))
        key_columns = {name: rows[name] for name in ("part", "doc_id")}
        return pa.table(key_columns | {"n_tokens": words.counts + 1, "ids": packed})

    blocks = messages.assign_blocks(texts, n_blocks)
    requests = messages.apply_per_partition(
        blocks, build_requests, f"{messages.HEADER_SCHEMA}, words array<string>"
    )
    word_ids = vocabulary.words.select(
        partition_udf("word").alias("part"), "word", "id"
    )
    reply_schema = f"{messages.HEADER_SCHEMA}, answers binary"
    replies = messages.cogroup_per_partition(
        word_ids, requests, _lookup_word_ids, reply_schema
    )
    schema = "part long, doc_id long, n_tokens long, ids binary"
    return messages.cogroup_per_partition(blocks, replies, encode_block, schema)


@stored_result
def _numbered_words(texts: DataFrame) -> DataFrame:
    partial_counts = texts.mapInArrow(_count_words, "word string, n long")
    words = materialize(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    run_offset = F.sum("count").over(Window.orderBy(F.desc("n"))) - F.col("count")
    runs = (
        words.groupBy("n")
        .count()
        .select("n", (run_offset + FIRST_WORD).alias("first_id"))
    )
    indexed = with_group_index(words, "n", ["word"], "serial").join(
        F.broadcast(runs), "n"
    )
    return indexed.select(
        "word", (F.col("first_id") + F.col("serial")).alias("id"), "n"
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        words, counts = pc.value_counts(
            Words.of(pc.ascii_lower(batch["text"])).values
        ).flatten()
        yield pa.record_batch({"word": words.cast(pa.string()), "n": counts})


def _lookup_word_ids(part: int, word_ids: pa.Table, requests: pa.Table) -> pa.Table:
    requested_words = requests["words"].combine_chunks().flatten()
    ids = (
        word_ids["id"]
        .take(pc.index_in(requested_words, word_ids["word"].combine_chunks()))
        .fill_null(UNKNOWN)
    )
    return messages.build_replies(part, requests, ids.to_numpy()[:, None])
