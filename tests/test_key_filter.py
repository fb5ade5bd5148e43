"""Tests that key filters split a DataFrame without losing rows, even when saturated."""

import pytest

from hoplake.operators import skew
from hoplake.operators.key_filter import (
    split_possible_matches,
    split_possible_duplicates,
)
from tests.comparing import to_sorted_rows

KEYS = [None, None, "", "", "a", "a", "a", *map(str, range(300))]


@pytest.fixture
def rows(table):
    return table(
        "key STRING, n INT", ({"key": key, "n": n} for n, key in enumerate(KEYS))
    )


def test_splits_duplicate_keys_from_unique_keys(rows):
    duplicates_df, unique_df = split_possible_duplicates(rows, ["key"])
    assert to_sorted_rows(duplicates_df.select("n")) == [(n,) for n in range(7)]
    assert to_sorted_rows(duplicates_df.union(unique_df)) == to_sorted_rows(rows)


@pytest.mark.parametrize("limit", [0, 64, 2048, skew.BROADCAST_BYTES])
def test_no_false_negatives_at_any_filter_size(rows, table, monkeypatch, limit):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    lookup_df = table("key INT", ({"key": key} for key in [None, *range(100)]))
    candidates_df, unmatched_df = split_possible_matches(rows, lookup_df, ["key"])
    assert {key for key, _ in to_sorted_rows(unmatched_df)}.isdisjoint(
        [None, *map(str, range(100))]
    )
    assert to_sorted_rows(candidates_df.union(unmatched_df)) == to_sorted_rows(rows)
