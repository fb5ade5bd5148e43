"""Remove near-duplicate lines using an exact similarity join on their word sets."""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.llm import messages, set_filters
from hoplake.llm.arrays import splitmix64_mix, slice_text_batches
from hoplake.llm.corpus import struct_other_columns, stored_result, select_texts
from hoplake.llm.set_filters import Entries
from hoplake.llm.words import WORD_PATTERN, Words, hash_words
from hoplake.operators.skew import lookup_join, with_group_aggregates
from hoplake.scratch import materialize

_LINE_KEY = ["doc_id", "line_no"]
_OTHER_LINE_KEY = ["other_doc_id", "other_line_no"]
# Wide entry fields are shuffled as is; narrow ones are small enough to be varint-encoded.
_WIDE_INT_COLUMNS = ("token", "doc_id", "bits_low", "bits_high")
_NARROW_INT_COLUMNS = ("line_no", "n_words", "reach", "open")
_PROBE_SCHEMA = ", ".join(
    f"{name} long"
    for name in (*_WIDE_INT_COLUMNS, *_NARROW_INT_COLUMNS, *_OTHER_LINE_KEY, "meetings")
)

_FIRST_QUOTA, _QUOTA_GROWTH = 2, 64
_SLICE_BYTES = 2**22
_CELLS_PER_PARTITION = 2**14
# Word rarity is stored in one byte: the count on a log scale with this many steps per doubling.
_STEPS_PER_DOUBLING = 4


def remove_similar_lines(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    rarity_bits: int = 22,
    entries_per_task: int = 2**18,
) -> DataFrame:
    """Remove near-duplicate lines from ``text`` and add ``n_lines`` and ``n_removed`` columns.

    Text is split on line feeds. A line is removed if the Jaccard similarity between its word set
    and that of any earlier line is at least ``threshold``, even if that line is also removed. Lines
    are ordered by document id, then line number. Words are ordered by their counts in a broadcast
    table of ``2**rarity_bits`` bytes; a larger table improves filtering for large vocabularies.
    Neither ``rarity_bits`` nor ``entries_per_task`` affects the result.

    Lines without words are kept. Null text becomes empty. Duplicate rows are preserved and are not
    deduplicated against each other. Existing columns with the output names are overwritten, and
    other columns pass through. Rows with a null id are dropped. Empty input yields empty output.
    """
    if not 0.01 <= threshold <= 1:
        raise ValueError("threshold must be from 0.01 to 1.")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    lines_to_keep = _new_lines(
        select_texts(docs), exact_threshold, 2**rarity_bits, entries_per_task
    )
    texts = select_texts(
        docs, struct_other_columns(docs, "text", "n_lines", "n_removed")
    )
    split_docs = texts.join(lines_to_keep.hint("shuffle_hash"), "doc_id", "left")
    split_docs = split_docs.withColumn("lines", F.split("text", "\n"))
    line_numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    blank_line_numbers = F.filter(
        line_numbers, lambda line_no: ~F.get("lines", line_no).rlike(WORD_PATTERN)
    )
    split_docs = split_docs.withColumn(
        "kept", F.sort_array(F.concat(blank_line_numbers, F.coalesce("new", F.array())))
    )
    output_columns = {
        "text": F.array_join(
            F.transform("kept", lambda line_no: F.get("lines", line_no)), "\n"
        ),
        "n_lines": F.size("lines").cast("long"),
        "n_removed": (F.size("lines") - F.size("kept")).cast("long"),
    }
    return split_docs.withColumns(output_columns).select("carried.*", *output_columns)


@stored_result
def _new_lines(
    texts: DataFrame, threshold: Fraction, n_cells: int, entries_per_task: int
) -> DataFrame:
    """Return the numbers of the lines in each document that match no earlier line.

    One match is enough to mark a line as a duplicate, so each pass verifies a limited quota of
    candidates per entry. Unmatched lines are retried with a larger quota until no candidates
    remain. Even thousands of near-duplicates need only a few pairs each, and no match is missed.
    """
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    first_occurrences = lines.filter(F.col("text").rlike(WORD_PATTERN)).groupBy("text")
    first_occurrences = first_occurrences.agg(
        F.min(F.struct(*_LINE_KEY)).alias("first")
    ).select("first.*", "text")
    lines = materialize(first_occurrences, "lines")

    unmatched = lines.select(*_LINE_KEY)
    quota = _FIRST_QUOTA
    probe_results = _first_pass(lines, threshold, n_cells, entries_per_task)
    while True:
        probe_results = materialize(probe_results, "findings")
        matched = _verify(
            probe_results.filter(F.col("meetings").isNotNull()), lines, threshold
        )
        unmatched = unmatched.join(matched.hint("shuffle_hash"), _LINE_KEY, "left_anti")
        entries = probe_results.filter(F.col("meetings").isNull()).select(
            *_WIDE_INT_COLUMNS, *_NARROW_INT_COLUMNS
        )
        resolved = matched.withColumn("settled", F.lit(0)).hint("shuffle_hash")
        entries = entries.join(resolved, _LINE_KEY, "left")
        entries = entries.withColumn("open", F.least("open", "settled"))
        entries = materialize(entries.drop("settled"), "entries")
        if entries.filter(F.col("open") == 1).isEmpty():
            return unmatched.groupBy("doc_id").agg(
                F.collect_list("line_no").alias("new")
            )
        quota *= _QUOTA_GROWTH
        probe_results = _later_pass(entries, threshold, quota, entries_per_task)


def _count_words(lines: DataFrame, n_cells: int) -> tuple[np.ndarray, int]:
    """Return the word rarity for each of ``n_cells`` hash buckets, and the total word count."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.uint32)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            distinct_words, codes = Words.of(batch["text"]).distinct()
            cells = set_filters.rarity_cell_indices(
                hash_words(distinct_words).view(np.int64), n_cells
            )
            np.add.at(counts, cells, np.bincount(codes).astype(np.uint32))
        nonzero_cells = np.flatnonzero(counts)
        partition_ids, cells = np.divmod(nonzero_cells, _CELLS_PER_PARTITION)
        count_messages = messages.scatter(
            0, partition_ids, counts=np.column_stack((cells, counts[nonzero_cells]))
        )
        yield from count_messages.to_batches()

    def merge_counts(partition_id: int, received: pa.Table) -> pa.Table:
        cells, counts = messages.unpack(received["counts"]).reshape(-1, 2).T
        log_counts = np.log2(1 + np.bincount(cells, counts)) * _STEPS_PER_DOUBLING
        rarity = log_counts.astype(np.uint8).tobytes()
        return pa.table(
            {"part": [partition_id], "rarity": [rarity], "n": [counts.sum()]}
        )

    partial_counts = lines.select("text").mapInArrow(
        count_batches, f"{messages.HEADER_SCHEMA}, counts binary"
    )
    partition_rows = messages.apply_per_partition(
        partial_counts, merge_counts, "part long, rarity binary, n long"
    ).collect()
    rarity = np.zeros(n_cells, np.uint8)
    for partition_id, log_counts, _ in partition_rows:
        rarity[partition_id * _CELLS_PER_PARTITION :][: len(log_counts)] = (
            np.frombuffer(log_counts, np.uint8)
        )
    return rarity, sum(row["n"] for row in partition_rows)


def _first_pass(
    lines: DataFrame, threshold: Fraction, n_cells: int, entries_per_task: int
) -> DataFrame:
    """Partition the prefix entries by word and probe all of them for candidate pairs.

    Words that may have too many entries for one task are salted. Their entries are only compared
    within a partition, so they remain open for later passes unless their line is matched.
    """
    rarity, n_words = _count_words(lines, n_cells)
    n_partitions = messages.required_partitions(
        int(n_words * (1 - threshold)) + lines.count(), entries_per_task
    )
    counts = 2 ** (np.arange(256) / _STEPS_PER_DOUBLING)
    # Subtract the median cell count, which comes from hash collisions among many rare words.
    salts_by_rarity = np.clip(
        (counts - counts[int(np.median(rarity))]) // entries_per_task + 1,
        1,
        n_partitions,
    )
    broadcast_rarity = lines.sparkSession.sparkContext.broadcast(rarity)

    def scatter_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            entries = set_filters.build_prefix_entries(
                Words.of(batch["text"]), broadcast_rarity.value, threshold
            )
            entries |= {
                name: batch[name].to_numpy()[entries["line"]] for name in _LINE_KEY
            }
            log_counts = broadcast_rarity.value[
                set_filters.rarity_cell_indices(entries["token"], n_cells)
            ]
            n_salts = salts_by_rarity.astype(np.uint64)[log_counts]
            entries["open"] = n_salts > 1
            salt = splitmix64_mix(entries["doc_id"] + entries["line_no"]) % n_salts
            partition_ids = (splitmix64_mix(entries["token"]) + salt) % np.uint64(
                n_partitions
            )
            wide_columns = {name: entries[name] for name in _WIDE_INT_COLUMNS}
            narrow_columns = np.column_stack(
                [entries[name] for name in _NARROW_INT_COLUMNS]
            )
            yield from messages.scatter(
                0, partition_ids, **wide_columns, small=narrow_columns
            ).to_batches()

    def probe_partition(_: int, received: pa.Table) -> pa.Table:
        narrow_columns = (
            messages.unpack(received["small"]).reshape(-1, len(_NARROW_INT_COLUMNS)).T
        )
        entries = {name: messages.unpack(received[name]) for name in _WIDE_INT_COLUMNS}
        return _probe(
            threshold,
            _FIRST_QUOTA,
            True,
            entries | dict(zip(_NARROW_INT_COLUMNS, narrow_columns)),
        )

    wide_schema = ", ".join(f"{name} array<long>" for name in _WIDE_INT_COLUMNS)
    entry_messages = lines.mapInArrow(
        scatter_entries, f"{messages.HEADER_SCHEMA}, {wide_schema}, small binary"
    )
    return messages.apply_per_partition(entry_messages, probe_partition, _PROBE_SCHEMA)


def _later_pass(
    entries: DataFrame, threshold: Fraction, quota: int, entries_per_task: int
) -> DataFrame:
    """Probe open entries, splitting skewed words into a grid of open (rows) by all entries (columns)."""

    def required_tasks(count: Column) -> Column:
        return F.ceil(count / entries_per_task)

    grids = with_group_aggregates(
        entries.withColumn("hash", F.xxhash64(*_LINE_KEY)),
        ["token"],
        required_tasks(F.sum("open")).alias("rows"),
        required_tasks(F.count("*")).alias("columns"),
        spread_by="hash",
        having=F.col("rows") > 0,
    )
    n_rows = F.col("rows")
    n_columns = F.col("columns")
    is_open = F.col("open") == 1
    row_start = F.pmod("hash", n_rows) * n_columns
    row_cells = F.sequence(row_start, row_start + n_columns - 1)
    column_cells = F.sequence(
        F.pmod("hash", n_columns), n_rows * n_columns - 1, n_columns
    )
    cells = F.when(is_open, F.array_union(row_cells, column_cells)).otherwise(
        column_cells
    )
    n_partitions = messages.required_partitions(entries.count(), entries_per_task)
    # Single-cell words share partitions. Each cell of a larger grid fills a task, so it gets its own.
    cell_hash = F.xxhash64("token", "cell")
    partitioned = grids.withColumn("cell", F.explode(cells)).withColumns(
        {
            "part": F.when(n_columns == 1, F.pmod(cell_hash, n_partitions)).otherwise(
                cell_hash
            ),
            "open": (
                is_open & F.col("cell").between(row_start, row_start + n_columns - 1)
            ),
        }
    )
    probe_entries = partial(_probe, threshold, quota, False)
    return messages.apply_per_partition(
        partitioned.select(
            "part",
            *(
                F.col(name).cast("long")
                for name in (*_WIDE_INT_COLUMNS, *_NARROW_INT_COLUMNS)
            ),
        ),
        lambda _, partition: probe_entries(
            {
                name: partition[name].to_numpy()
                for name in (*_WIDE_INT_COLUMNS, *_NARROW_INT_COLUMNS)
            }
        ),
        _PROBE_SCHEMA,
    )


def _probe(
    threshold: Fraction, quota: int, is_first_pass: bool, entries: Entries
) -> pa.Table:
    """Return candidate pairs, plus all entries (null ``meetings``) of words with an open entry."""
    sort_idx = np.lexsort((entries["doc_id"], entries["n_words"], entries["token"]))
    entries = {name: values[sort_idx] for name, values in entries.items()}
    was_open = entries["open"] == 1
    probe_idx, candidate_idx, has_more = set_filters.find_candidates(
        entries, was_open | is_first_pass, threshold, quota
    )
    is_open = has_more | (was_open & is_first_pass)

    # Requiring a pair to match on several words is only safe if all are searched exhaustively.
    sizes = entries["n_words"][[probe_idx, candidate_idx]]
    required_matches = np.minimum(
        set_filters.min_prefix_matches(sizes.min(axis=0)),
        set_filters.required_overlap(sizes.sum(axis=0), threshold),
    )
    pairs = {name: entries[name][probe_idx] for name in _LINE_KEY}
    pairs |= {
        other_name: entries[name][candidate_idx]
        for other_name, name in zip(_OTHER_LINE_KEY, _LINE_KEY)
    }
    pairs["meetings"] = np.where(
        is_first_pass & ~is_open[probe_idx], required_matches, 1
    )

    entries["open"] = is_open.astype(np.int64)
    pending = pa.table(entries).filter(
        np.isin(entries["token"], entries["token"][is_open])
    )
    return pa.concat_tables([pending, pa.table(pairs)], promote_options="default")


@stored_result
def _verify(candidates: DataFrame, lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the keys of lines whose exact Jaccard similarity to a candidate meets ``threshold``."""
    has_enough_matches = (F.count("*") >= F.min("meetings")).alias("enough")
    pairs = (
        candidates.groupBy(*_LINE_KEY, *_OTHER_LINE_KEY)
        .agg(has_enough_matches)
        .filter("enough")
        .drop("enough")
    )
    pairs = materialize(pairs, "pairs")
    line_keys = pairs.select(
        F.stack(F.lit(2), *_LINE_KEY, *_OTHER_LINE_KEY).alias(*_LINE_KEY)
    ).distinct()
    candidate_lines = lookup_join(
        lines, line_keys, _LINE_KEY, spread_by="line_no", how="left_semi"
    )
    candidate_lines = materialize(candidate_lines, "involved").hint("merge")
    other_lines = candidate_lines.select(*_LINE_KEY, "text").toDF(
        *_OTHER_LINE_KEY, "other_text"
    )
    word_sets = (
        pairs.join(other_lines, _OTHER_LINE_KEY)
        .join(candidate_lines, _LINE_KEY)
        .select(
            *_LINE_KEY,
            _word_set("text").alias("own"),
            _word_set("other_text").alias("other"),
        )
    )
    overlap = F.size(F.array_intersect("own", "other")).cast("long")
    total_size = (F.size("own") + F.size("other")).cast("long")
    is_similar = (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )
    return (
        word_sets.groupBy(*_LINE_KEY)
        .agg(F.bool_or(is_similar).alias("alike"))
        .filter("alike")
        .drop("alike")
    )


def _word_set(column_name: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(column_name, F.lit(WORD_PATTERN), 0))
