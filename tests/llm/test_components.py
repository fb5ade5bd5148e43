"""Test connected components on a graph with far more edges than fit in one task."""

from itertools import pairwise
from random import Random

from hoplake.llm.components import connected_components
from tests.comparing import to_sorted_rows
from tests.llm.corpora import find_connected_components


def test_long_chain_large_star_and_small_components_match_union_find(table):
    rng = Random(12)
    nodes = rng.sample(range(-1_000, 1_000), 1_500)
    edges = [
        *pairwise(nodes[:300]),
        *((nodes[300], leaf) for leaf in nodes[300:900]),
        *(rng.sample(nodes[900:], 2) for _ in range(250)),
    ]
    edges_df = table("a BIGINT, b BIGINT", ({"a": a, "b": b} for a, b in edges))
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert to_sorted_rows(connected_components(edges_df, links_per_task=100)) == sorted(
        expected.items()
    )
