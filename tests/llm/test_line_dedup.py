"""Tests that line deduplication by filtered similarity join matches an all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from hoplake.llm import set_filters
from hoplake.llm.line_dedup import remove_similar_lines
from hoplake.llm.words import Words
from tests.comparing import to_sorted_rows
from tests.llm.corpora import (
    create_documents_df,
    make_document,
    replace_random_words,
    get_id_text_pairs,
    generate_text,
    split_words,
)


def brute_force(rows: list[dict], threshold: str) -> list[tuple]:
    min_jaccard = Fraction(threshold)
    seen_sets = []
    results = {}
    for doc_id, text in sorted(set(get_id_text_pairs(rows))):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            words = set(split_words(line))
            if not words or all(
                len(words & other) < min_jaccard * len(words | other)
                for other in seen_sets
            ):
                retained_lines.append(line)
            seen_sets.append(words)
        results[doc_id] = (
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return sorted(results[doc_id] for doc_id, _ in get_id_text_pairs(rows))


def collect_result_rows(deduped_df) -> list[tuple]:
    return to_sorted_rows(deduped_df.select("doc_id", "text", "n_lines", "n_removed"))


def test_removes_only_near_duplicates_of_earlier_lines(docs, rows):
    deduped_df = remove_similar_lines(docs)
    assert collect_result_rows(deduped_df) == brute_force(rows, "0.8")
    assert sorted(deduped_df.columns) == sorted(docs.columns)


@pytest.mark.parametrize(
    "threshold, entries_per_task", [("0.8", 2**18), ("0.8", 40), ("0.5", 400)]
)
def test_matches_brute_force_on_dense_clusters_near_threshold(
    spark, threshold, entries_per_task
):
    rng = Random(8)
    lines = ["a b c d", "a b c d e", "e d c b a a", "a b c x", "", "a b c d e f g h i"]
    lines += [" ".join(rng.sample("pqrstuvw", rng.randint(1, 7))) for _ in range(150)]
    for size, n_copies in [(12, 150), (40, 30), (150, 30), (600, 20)]:
        original = generate_text(rng, size)
        lines += [
            replace_random_words(rng, original, rng.randint(0, size // 3))
            for _ in range(n_copies)
        ]
    rng.shuffle(lines)
    rows = [make_document(n, "\n".join(lines[n::90])) for n in range(90)]
    deduped_df = remove_similar_lines(
        create_documents_df(spark, rows),
        threshold=float(threshold),
        rarity_bits=15,
        entries_per_task=entries_per_task,
    )
    assert collect_result_rows(deduped_df) == brute_force(rows, threshold)


@pytest.mark.parametrize(
    "threshold", [*map(Fraction, ["0.01", "1/3", "0.8", "0.95", "1"])]
)
def test_similar_pairs_reach_min_prefix_matches(threshold):
    rng, word_sets = Random(14), []
    for size in (1, 2, 5, 10, 40, 127, 128, 160, 700):
        words = rng.sample(range(900), size + size // 4)
        word_sets += [
            set(rng.sample(words, rng.randint(size, len(words)))) for _ in range(14)
        ]
    lines = pa.array([" ".join(map(str, words)) for words in word_sets])
    rarity = np.random.default_rng(0).integers(4, size=256, dtype=np.uint8)
    entries = set_filters.build_prefix_entries(Words.of(lines), rarity, threshold)
    order = np.lexsort((entries["n_words"], entries["token"]))
    entries = {name: values[order] for name, values in entries.items()}
    line_ids = entries["doc_id"] = entries["line_no"] = entries["line"]

    later, earlier, has_more = set_filters.find_candidates(
        entries, line_ids >= 0, threshold, len(word_sets)
    )
    match_counts = Counter(zip(line_ids[earlier].tolist(), line_ids[later].tolist()))
    assert not has_more.any()
    for (i, a), (j, b) in combinations(enumerate(word_sets), 2):
        if len(a & b) >= threshold * len(a | b):
            assert match_counts[i, j] >= set_filters.min_prefix_matches(
                min(len(a), len(b))
            )
