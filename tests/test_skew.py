"""Tests that skew-aware operators match standard results and distribute hot keys across tasks."""

from random import Random

import pytest
from pyspark.sql import functions as F

from hoplake.operators import skew
from hoplake.operators.numbering import with_row_numbers, with_prefix_sums
from hoplake.operators.skew import lookup_join, salted_join, with_group_aggregates
from hoplake.queries import quality, silver, sql
from hoplake.session import temporary_settings
from tests.comparing import assert_same_result, to_sorted_rows, run_sql


@pytest.fixture
def largest_task_share(spark):
    """Measure the fraction of result rows handled by the largest task in the final stage."""

    def measure(df, computed_col: str) -> float:
        with temporary_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            row_counts = dict(
                df.groupBy(F.spark_partition_id()).agg(F.count(computed_col)).collect()
            )
        return max(row_counts.values()) / sum(row_counts.values())

    return measure


@pytest.fixture
def one_hot_key(spark):
    return spark.range(2**21, numPartitions=4).withColumn("key", F.shiftright("id", 30))


@pytest.mark.parametrize("order_type, bits", [("INT", 31), ("BIGINT", 63)])
def test_prefix_sums_handle_dense_sparse_and_extreme_sort_keys(table, order_type, bits):
    rng = Random(5)
    sort_keys = {-(2**bits), 2**bits - 1, *range(-3, 3), *range(2**16 - 3, 2**16 + 3)}
    sort_keys |= {
        rng.randrange(-(2**n), 2**n) for n in range(10, bits) for _ in range(5)
    }
    rows = [
        {
            "key": rng.choice([None, "a"]),
            "place": sort_key,
            "weight": rng.choice([None, 0, 7]),
        }
        for sort_key in sorted(sort_keys)
    ]
    running_totals, expected = {None: 0, "a": 0}, []
    for row in rows:
        expected.append((row["place"], running_totals[row["key"]]))
        running_totals[row["key"]] += row["weight"] or 0
    input_df = table(f"key STRING, place {order_type}, weight INT", rows[::-1])
    totals_df = with_prefix_sums(input_df, ["key"], "place", total=F.col("weight"))
    assert to_sorted_rows(totals_df.select("place", "total")) == expected


def test_group_aggregates_are_added_to_all_rows_of_groups_passing_having_filter(table):
    df = table(
        "key STRING, n INT", ({"key": [None, ""][n % 2], "n": n} for n in range(99))
    )
    group_size = F.count("*").alias("size")
    result_df = with_group_aggregates(
        df, ["key"], group_size, spread_by="n", having=F.col("size") >= 50
    )
    assert to_sorted_rows(result_df) == [(None, n, 50) for n in range(0, 99, 2)]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("join", [salted_join, lookup_join])
def test_skew_join_matches_standard_null_safe_join(table, join, how):
    large_df = table(
        "key INT, n INT", ({"key": [None, 1, 1, 2][n % 4], "n": n} for n in range(99))
    )
    small_df = table(
        "key INT, m INT",
        ({"key": key, "m": m} for m, key in enumerate([None, 1, 1, 3])),
    )
    expected_df = large_df.join(
        small_df, large_df.key.eqNullSafe(small_df.key), how
    ).drop(small_df.key)
    assert to_sorted_rows(
        join(large_df, small_df, ["key"], spread_by="n", how=how)
    ) == to_sorted_rows(expected_df)


@pytest.mark.parametrize(
    "n_rows, strategy", [(100, "BroadcastHashJoin"), (4_000, "SortMergeJoin")]
)
def test_lookup_join_selects_strategy_by_uncompressed_size(
    spark, capsys, n_rows, strategy
):
    lookup_df = spark.range(n_rows).withColumn("text", F.repeat(F.lit("x"), 10_000))
    lookup_join(spark.range(10), lookup_df, ["id"], spread_by="id").explain()
    assert strategy in capsys.readouterr().out


@pytest.mark.parametrize(
    "query", [quality.quality_duplicates, silver.dedup_dropped_records]
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, odd_dir, monkeypatch, query
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    assert_same_result(
        query(spark, odd_dir), run_sql(odd_dir, sql.load_statement(query.__name__))
    )


def test_row_numbering_distributes_hot_key_across_tasks(
    one_hot_key, largest_task_share
):
    numbered_df = with_row_numbers(one_hot_key, ["key"], "id", "n")
    validated_df = numbered_df.withColumn("n", F.when(F.col("n") == F.col("id") + 1, 1))
    assert largest_task_share(validated_df, "n") < 1 / 3


def test_group_aggregates_distribute_hot_key_across_tasks(
    one_hot_key, largest_task_share
):
    result_df = with_group_aggregates(
        one_hot_key, ["key"], F.max("id").alias("last"), spread_by="id"
    )
    assert largest_task_share(result_df, "last") < 1 / 3


def test_writes_skewed_partition_to_multiple_files_and_small_partition_to_one(
    spark, lake
):
    places_table = lake.table(
        "places", "run_date DATE, place STRING, id BIGINT", "place"
    )
    place_col = F.when(F.col("id") % 1000 == 0, "small").otherwise("hot")
    df = spark.range(200_000, numPartitions=8).withColumns(
        {"run_date": F.current_date(), "place": place_col}
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        places_table.replace(df)
    files = places_table.read().inputFiles()
    assert sum("place=small" in file for file in files) == 1
    assert sum("place=hot" in file for file in files) > 2
