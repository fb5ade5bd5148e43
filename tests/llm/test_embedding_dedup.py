"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from hoplake.llm.embedding_dedup import embedding_duplicates
from tests.comparing import to_sorted_rows
from tests.llm.corpora import find_connected_components

SCHEMA = (
    "vec_id BIGINT, embedding ARRAY<DOUBLE>, node STRING, ball STRING, n_links STRING"
)


@pytest.fixture
def groups(table):
    def find_duplicates(vectors, **options) -> list[tuple]:
        rows = ({"vec_id": vec_id, "embedding": vector} for vec_id, vector in vectors)
        return to_sorted_rows(
            embedding_duplicates(table(SCHEMA, rows).coalesce(2), **options)
        )

    return find_duplicates


def brute_force(vectors: np.ndarray) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = normalized @ normalized.T >= 0.9
    roots = find_connected_components(
        range(len(normalized)), zip(*np.nonzero(np.triu(is_similar, 1)))
    )
    return [(n, is_similar[n].sum() - 1, roots[n]) for n in range(len(normalized))]


def test_dense_clusters_duplicates_and_chains_match_brute_force(groups):
    rng = np.random.default_rng(9)
    scattered = rng.normal(size=(200, 24))
    cluster = scattered[0] + rng.normal(size=(250, 24)) * rng.uniform(0, 0.4, (250, 1))
    angles = np.arange(8)[:, None] * 0.35
    chain = np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1]
    duplicates = np.vstack((cluster[:30], scattered[:9] * 3))
    vectors = rng.permutation(np.vstack((scattered, cluster, chain, duplicates)))
    assert groups(enumerate(vectors), tile_rows=64, recall=1 - 1e-9) == brute_force(
        vectors
    )


def test_matches_pairs_just_above_threshold_but_not_below(groups):
    rng = np.random.default_rng(10)
    anchors, orthogonal = np.linalg.qr(rng.normal(size=(800, 64, 2))).Q.transpose(
        2, 0, 1
    )
    cosines = np.repeat([0.9 + 1e-9, 0.9 - 1e-9], 400)[:, None]
    vectors = np.vstack(
        (anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal)
    )
    n_links = np.array([row[1] for row in groups(enumerate(vectors), bucket_rows=30)])
    assert n_links[:400].mean() >= 0.99 and not n_links[400:800].any()


def test_invalid_vectors_have_no_matches(groups):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    valid = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, None),
        (22, [1.0, 1.0, 0.0]),
    ]
    result = groups([*enumerate(invalid), *valid, valid[0], (None, [1.0, 1.0])])
    assert result == [
        *((n, 0, n) for n in range(12)),
        (20, 1, 20),
        (21, 1, 20),
        (22, 0, 22),
    ]


def test_empty_input_returns_no_rows(groups):
    assert groups([]) == []
