"""Tests that best-fit bin packing assigns every token once and respects all constraints."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from hoplake.llm import queries, stages
from hoplake.llm.packing import best_fit, pack_documents
from tests.llm.corpora import get_id_text_pairs, split_words

SCHEMA = "doc_id BIGINT, n_tokens INT, source STRING, cluster BIGINT, piece STRING, pool STRING"
BITMASK_STRATEGY = st.sampled_from([0, 1, 2, 4, 1 << 80])


@given(
    st.lists(st.tuples(st.integers(1, 10), BITMASK_STRATEGY, BITMASK_STRATEGY)),
    st.integers(1, 3),
)
@settings(deadline=None, database=None)
def test_best_fit_selects_fullest_compatible_bin(items, max_per_source):
    bins, expected = [], []
    for size, source, cluster in items:
        candidates = [
            (-used, bin_id)
            for bin_id, bin_items in enumerate(bins)
            if (used := sum(item[0] for item in bin_items)) + size <= 10
            and (
                not source
                or sum(item[1] == source for item in bin_items) < max_per_source
            )
            and (not cluster or all(item[2] != cluster for item in bin_items))
        ]
        neg_used, bin_id = min(candidates, default=(0, len(bins)))
        if not candidates:
            bins.append([])
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -neg_used))
    assert list(best_fit(items, 10, max_per_source)) == expected


def test_constraints_hold_in_all_pools_with_skewed_source_and_cluster(table):
    rng = Random(6)
    input_rows = [
        {
            "doc_id": n,
            "n_tokens": rng.choice([None, 0, 100, 250, *range(1, 60)]),
            "source": rng.choice(["large", "large", "a", "b", "c", None]),
            "cluster": rng.choice([-1, n, None]),
        }
        for n in range(600)
    ]
    packed_rows = pack_documents(
        table(SCHEMA, input_rows), 100, pool_size=128
    ).collect()
    assert sorted(row[:4] for row in packed_rows) == [
        (row["doc_id"], piece, start, min(100, row["n_tokens"] - start))
        for row in input_rows
        for piece, start in enumerate(range(0, row["n_tokens"] or 0, 100))
    ]
    bins = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.bin_offset):
        bins[row.bin_id].append(row)
    for bin_rows in bins.values():
        *offsets, used = accumulate((row.n_tokens for row in bin_rows), initial=0)
        assert [row.bin_offset for row in bin_rows] == offsets and used <= 100
        for field in ("source", "cluster"):
            values = [
                value
                for row in bin_rows
                if (value := input_rows[row.doc_id][field]) is not None
            ]
            assert len(values) == len(set(values))
    repacked_rows = pack_documents(
        table(SCHEMA, input_rows[::-1]), 100, pool_size=128
    ).collect()
    assert sorted(repacked_rows) == sorted(packed_rows)


def test_packs_all_words_plus_one_eos_token_per_row(docs, rows):
    token_counts = Counter()
    for row in stages.pack_sequences(docs).collect():
        token_counts[row.doc_id] += row.n_tokens
    assert token_counts == Counter(
        doc_id
        for doc_id, text in get_id_text_pairs(rows)
        for _ in [*split_words(text), "end"]
    )


def test_packing_efficiency_exceeds_98_percent(spark, sample_dir):
    packed_rows = queries.packed_sequences(spark, sample_dir).collect()
    capacity = len({row.bin_id for row in packed_rows}) * stages.SEQUENCE_TOKENS
    assert sum(row.n_tokens for row in packed_rows) / capacity > 0.98
