"""Tests that clustering, name matching and nearest-neighbor search are exact on dense data."""

from random import Random

import pytest

from hoplake.operators.clusters import listing_clusters
from hoplake.operators.nearest import suggest_locations
from hoplake.operators.similar_names import similar_names
from hoplake.queries import sql
from tests.comparing import assert_same_result, to_sorted_rows, run_sql
from tests.rows import snapshot, write_tables


@pytest.fixture
def brute_force(tmp_path):
    def run(statement_name, listings):
        data_dir = write_tables(tmp_path, silver_breweries=listings)
        return run_sql(data_dir, sql.load_statement(statement_name))

    return run


def test_chain_and_star_graphs_each_form_one_cluster(table):
    # The phone numbers and websites are synthetic.
    chain = [
        snapshot(
            f"c{n * 37 % 101}",
            phone=f"555{n // 2:04}",
            website_url=f"{(n + 1) // 2}.example",
        )
        for n in range(101)
    ]
    star = [snapshot(f"s{n}", website_url="shared.example") for n in range(500)]
    clusters_df = listing_clusters(
        table("silver_breweries", [*chain, *star, snapshot("alone")])
    )
    assert to_sorted_rows(
        clusters_df.groupBy("cluster_id", "cluster_size").count()
    ) == [
        ("alone", 1, 1),
        ("c0", 101, 101),
        ("s0", 500, 500),
    ]


@pytest.mark.parametrize("tile_rows", [2_000, 7])
def test_similar_names_match_brute_force_in_dense_city(table, brute_force, tile_rows):
    rng = Random(2)
    words = ["Old ", "Mill ", "MILL ", "Ale", "Ales", " Brewing Co", "É", "🍺", "\n"]
    names = ("".join(rng.choices(words, k=rng.randint(1, 5))) for _ in range(300))
    listings = [
        snapshot(str(n), name=name, city="Vale") for n, name in enumerate(names)
    ]
    expected = brute_force("similar_name_pairs", listings)
    assert {0.7, 1.0} <= set(expected["similarity"].to_pylist())
    pairs_df = similar_names(table("silver_breweries", listings), tile_rows=tile_rows)
    assert_same_result(pairs_df, expected)


def test_emits_each_pair_once_for_large_duplicate_group(table):
    duplicates = [
        snapshot(str(n), name="Old Mill Brewing Company", city="Vale")
        for n in range(1_100)
    ]
    pair_counts_df = (
        similar_names(table("silver_breweries", duplicates))
        .groupBy("id_a", "similarity")
        .count()
    )
    ids = sorted(listing["id"] for listing in duplicates)
    assert to_sorted_rows(pair_counts_df) == [
        (id_a, 1.0, len(ids) - n) for n, id_a in enumerate(ids[:-1], 1)
    ]


def test_finds_nearest_location_in_dense_areas_and_near_pole_and_antimeridian(
    table, brute_force
):
    rng = Random(4)
    coordinates = [
        *((rng.gauss(10, 0.003), rng.gauss(50, 0.003)) for _ in range(300)),
        *((rng.gauss(10, 0.2), rng.gauss(50, 0.2)) for _ in range(100)),
        *((rng.uniform(-180, 180), rng.uniform(89.9, 90)) for _ in range(40)),
        *((rng.choice([-1, 1]) * rng.uniform(179.9, 180), 0) for _ in range(20)),
        *((rng.choice([-0.01, 0, 0.01]), rng.choice([0.0, -0.0])) for _ in range(30)),
    ]
    listings = [
        snapshot(
            str(n),
            longitude=str(lon),
            latitude=str(lat),
            state_province=rng.choice([None, "Unknown", f"Place {n}"]) if lon else None,
        )
        for n, (lon, lat) in enumerate(coordinates)
    ]
    suggestions_df = suggest_locations(
        table("silver_breweries", listings), cell_points=8
    )
    assert_same_result(suggestions_df, brute_force("nearest_location_fill", listings))
