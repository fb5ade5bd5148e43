"""Tests that substring deduplication matches brute force regardless of sketch saturation."""

import re

import numpy as np
import pytest

from hoplake.llm.substring_dedup import count_min, remove_repeated_passages
from tests.comparing import to_sorted_rows
from tests.llm.corpora import (
    create_documents_df,
    get_id_text_pairs,
    make_edge_case_documents,
    split_words,
)


def brute_force_dedup(rows: list[dict], window_words: int) -> list[tuple]:
    def enumerate_windows(text: str):
        words = split_words(text)
        return enumerate(zip(*(words[n:] for n in range(window_words))))

    first_doc_ids, result = {}, []
    for doc_id, text in sorted(get_id_text_pairs(rows)):
        starts = [
            i
            for i, window in enumerate_windows(text)
            if first_doc_ids.setdefault(window, doc_id) < doc_id
        ]
        removed_positions = {start + n for start in starts for n in range(window_words)}
        leading_whitespace, *words = re.split(
            r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", text
        )
        retained_text = "".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append(
            (
                doc_id,
                leading_whitespace + retained_text,
                len(words),
                len(removed_positions),
            )
        )
    return result


def test_removes_only_passages_seen_in_earlier_documents(docs, rows):
    deduped_df = remove_repeated_passages(docs)
    assert to_sorted_rows(
        deduped_df.select("doc_id", "text", "n_words", "n_removed")
    ) == brute_force_dedup(rows, 13)
    assert sorted(deduped_df.columns) == sorted(docs.columns)


@pytest.mark.parametrize("width", [1, 13])
def test_matches_brute_force_with_multiple_blocks_and_sketch_partitions(spark, width):
    docs = create_documents_df(spark, make_edge_case_documents())
    deduped_df = remove_repeated_passages(
        docs, window_words=width, block_bytes=20_000, part_bits=15
    )
    result = to_sorted_rows(deduped_df.select("doc_id", "text", "n_words", "n_removed"))
    assert result == brute_force_dedup(make_edge_case_documents(), width)


@pytest.mark.parametrize("bits, most_overestimated", [(4, 1.0), (16, 0.02)])
def test_count_min_never_underestimates(bits, most_overestimated):
    distinct_keys = (
        np.random.default_rng(0).choice(2**32, 2**14, replace=False).astype(np.uint32)
    )
    keys = np.concatenate((distinct_keys, distinct_keys[:100]))
    true_counts = np.where(np.isin(keys, distinct_keys[:100]), 2, 1)
    estimates = count_min(keys, np.ones(len(keys), np.uint32), bits)
    assert (estimates >= true_counts).all() and (
        estimates > true_counts
    ).mean() <= most_overestimated
