"""Tests for k-d tree sharding: balanced sizes, widest-dimension splits and row numbering."""

from collections import Counter, defaultdict
from random import Random

import pytest

from hoplake.llm import queries
from hoplake.llm.sharding import assign_shards

SCHEMA = "doc_id BIGINT, size BIGINT, x DOUBLE, y DOUBLE, shard STRING, point STRING, bytes STRING"


def get_shard_sizes(rows) -> list[int]:
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row["size"]
    return [sizes[shard] for shard in range(len(sizes))]


def assert_contiguous_positions(rows) -> None:
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def brute_force_shards(
    points: list[dict], global_ranges: dict, first_shard: int, n_shards: int
) -> dict[int, int]:
    if n_shards == 1:
        return {point["doc_id"]: first_shard for point in points}
    axis = max(
        "xy",
        key=lambda dimension: get_coordinate_range(points, dimension)
        / global_ranges[dimension],
    )
    points, n_left = sorted(points, key=lambda point: point[axis]), n_shards // 2
    sizes = [point["size"] for point in points]
    target_size = sum(sizes) * n_left / n_shards
    split_index = min(
        range(len(points) + 1), key=lambda n: abs(sum(sizes[:n]) - target_size)
    )
    left = brute_force_shards(points[:split_index], global_ranges, first_shard, n_left)
    return left | brute_force_shards(
        points[split_index:], global_ranges, first_shard + n_left, n_shards - n_left
    )


def get_coordinate_range(points: list[dict], dimension: str) -> float:
    return max(point[dimension] for point in points) - min(
        point[dimension] for point in points
    )


def test_splits_at_weighted_median_of_widest_dimension(table):
    rng = Random(4)
    points = [
        {
            "doc_id": n,
            "size": rng.randint(1, 10**6),
            "x": rng.random() ** 9,
            "y": n * 7.0,
        }
        for n in range(500)
    ]
    target_bytes = sum(point["size"] for point in points) // 3 + 1
    rows = assign_shards(
        table(SCHEMA, points), ["x", "y"], target_bytes=target_bytes
    ).collect()
    global_ranges = {
        dimension: get_coordinate_range(points, dimension) for dimension in "xy"
    }
    assert {row.doc_id: row.shard for row in rows} == brute_force_shards(
        points, global_ranges, 0, 3
    )
    assert_contiguous_positions(rows)


def test_splits_tied_coordinates_and_assigns_edge_case_rows(table):
    tied_rows = [
        {"doc_id": n, "size": 10, "x": 1.0, "y": 1.0, "point": "kept"}
        for n in range(400)
    ]
    edge_case_rows = [
        {"doc_id": -1, "size": 10, "x": float("nan"), "y": float("inf")},
        {"doc_id": -2},
    ]
    points_df = table(SCHEMA, [*tied_rows, *edge_case_rows, tied_rows[0], {"size": 10}])
    rows = (
        assign_shards(points_df, ["x", "y"], n_shards=2, together="x")
        .fillna(0)
        .collect()
    )
    assert len(rows) == 403 and sum(row.point == "kept" for row in rows) == 401
    assert get_shard_sizes(rows) == pytest.approx([2010, 2010], abs=20)
    assert len({row.shard for row in rows if row.doc_id == 0}) == 1
    assert_contiguous_positions(rows)


@pytest.mark.parametrize("n_rows", [0, 1])
def test_handles_fewer_rows_than_shards(table, n_rows):
    points_df = table(SCHEMA, [{"doc_id": 1, "size": 5}] * n_rows)
    assert [
        row.slot for row in assign_shards(points_df, ["x"], n_shards=2).collect()
    ] == [0] * n_rows


def test_requires_target_bytes_or_shard_count(table):
    with pytest.raises(ValueError, match="either"):
        assign_shards(table(SCHEMA, []), ["x"])


def test_query_returns_eight_balanced_shards(spark, sample_dir):
    rows = queries.document_shards(spark, sample_dir).collect()
    sizes = get_shard_sizes(rows)
    max_doc_size = max(row["size"] for row in rows)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, abs=max_doc_size)
    assert len(rows) == queries.read_corpus(spark, sample_dir).count()
    assert_contiguous_positions(rows)
