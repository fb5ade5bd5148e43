"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from hoplake.operators import paging, skew
from hoplake.operators.silver import to_silver
from hoplake.queries import history, quality, silver
from hoplake.sources.tables import read_table
from tests.rows import snapshot


@pytest.fixture
def final_plan(capsys):
    """Execute a DataFrame and return its final adaptive query execution (AQE) plan."""

    def explain(df) -> str:
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_lookup_pushes_down_id_predicate(spark, odd_dir, final_plan):
    assert "EqualTo(id,1)" in final_plan(silver.silver_lookup_by_id(spark, odd_dir))


def test_location_filter_prunes_other_partitions(lake, table):
    locations = ["Unknown", "unknown", None]
    lake.silver.replace(
        table(
            "silver_breweries", (snapshot(loc, state_province=loc) for loc in locations)
        )
    )
    for file in lake.silver.read().inputFiles():
        if "=Unknown/" not in file:
            with open(file.removeprefix("file:"), "wb") as handle:
                handle.write(b"made unreadable for the test")
    assert lake.silver.read().filter(F.col("state_province") == "Unknown").count() == 1


def test_silver_partially_deduplicates_before_single_shuffle(
    spark, odd_dir, final_plan
):
    plan = final_plan(to_silver(read_table(spark, odd_dir, "raw_breweries")))
    assert re.search(r"WindowGroupLimit .* Partial", plan) and count_shuffles(plan) == 1
    assert "Python" not in plan


def test_pagination_scans_response_bodies_once_without_shuffling_them(
    spark, odd_dir, final_plan
):
    responses_df = read_table(spark, odd_dir, "api_pages")
    plan = final_plan(
        paging.with_pagination_state(paging.summarize_pages(responses_df))
    )
    assert plan.count("FileScan") == plan.count("from_json(ArrayType(ArrayType(") == 1
    assert not re.search(r"Exchange .*body", plan)


@pytest.mark.parametrize("query", [quality.quality_presence, quality.quality_types])
def test_all_fields_are_checked_in_one_scan(spark, odd_dir, final_plan, query):
    plan = final_plan(query(spark, odd_dir))
    assert plan.count("FileScan") == count_shuffles(plan) == 1


def test_field_profile_scans_once_and_shuffles_only_sketches(
    spark, odd_dir, final_plan
):
    plan = re.sub(r"#\d+", "", final_plan(quality.approx_field_profile(spark, odd_dir)))
    assert plan.count("FileScan") == 1
    assert re.findall(r"- Exchange (\w+\(.*?\))", plan) == [
        "hashpartitioning(run_date, field, 8)",
        "hashpartitioning(run_date, lane, 8)",
    ]


@pytest.mark.parametrize("query", [history.snapshot_changes, history.listing_gaps])
def test_snapshots_are_compared_with_one_shuffle_by_id(
    spark, odd_dir, final_plan, query
):
    plan = final_plan(query(spark, odd_dir))
    assert (
        plan.count("Exchange hashpartitioning")
        == plan.count("hashpartitioning(id#")
        == 1
    )


@pytest.mark.parametrize(
    "query", [quality.quality_duplicates, silver.dedup_dropped_records]
)
def test_does_not_broadcast_above_threshold(
    spark, odd_dir, final_plan, monkeypatch, query
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    assert "Broadcast" not in final_plan(query(spark, odd_dir))
