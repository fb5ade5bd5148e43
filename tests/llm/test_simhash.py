"""Tests for SimHash fingerprints and clusters against an all-pairs reference."""

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from hoplake.llm import queries
from hoplake.llm.simhash import simhash_duplicates
from hoplake.llm.trie_join import spanning_links
from tests.comparing import to_sorted_rows
from tests.llm.corpora import (
    create_documents_df,
    find_connected_components,
    make_document,
    get_id_text_pairs,
    split_lowercase_words,
)


def compute_simhash(text: str) -> int:
    words = split_lowercase_words(text)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[n : n + 4]).encode(), 42) for n in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_clusters_documents_by_fingerprint(docs, rows):
    fingerprints = {
        doc_id: compute_simhash(text) for doc_id, text in set(get_id_text_pairs(rows))
    }
    cluster_ids = brute_force_clusters(fingerprints, 4)
    expected = sorted(
        (i, to_signed_int64(fingerprints[i]), cluster_ids[i])
        for i, _ in get_id_text_pairs(rows)
    )
    assert to_sorted_rows(simhash_duplicates(docs)) == expected


@pytest.mark.parametrize("max_distance, node_size", [(4, 2**15), (4, 60), (1, 2**15)])
def test_trie_join_matches_brute_force_hamming_clusters(table, max_distance, node_size):
    rng = Random(11)
    values = {0, 15, 2**63, 2**64 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(6):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            values.add(value)
    # These fingerprints share a long prefix in one trie and branch below it.
    values |= {5 << 60 | rng.getrandbits(22) << 16 for _ in range(300)}
    fingerprints = dict(enumerate(sorted(values)))
    nodes = (
        {"node": node, "fingerprint": to_signed_int64(value)}
        for node, value in fingerprints.items()
    )
    nodes = table("node BIGINT, fingerprint BIGINT", nodes).coalesce(2)
    edges = spanning_links(nodes, max_distance, node_size=node_size).collect()
    assert find_connected_components(fingerprints, edges) == brute_force_clusters(
        fingerprints, max_distance
    )


def test_query_formats_fingerprints_as_16_hex_digits(spark, tmp_path):
    texts = ["", "one", "One two three four five", "b"]
    docs = create_documents_df(
        spark, (make_document(n, text) for n, text in enumerate(texts))
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    groups_df = queries.simhash_duplicate_groups(spark, str(tmp_path))
    assert to_sorted_rows(groups_df) == [
        (n, f"{compute_simhash(text):016x}", n) for n, text in enumerate(texts)
    ]
