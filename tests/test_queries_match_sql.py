"""Tests that compare each query with an exact expected result to its DuckDB reference SQL."""

import json

import pytest

from hoplake.queries import ingestion, layers, sql, streams
from hoplake.queries.catalog import all_queries
from tests.comparing import assert_same_result, to_sorted_rows, run_sql

QUERIES = all_queries()


@pytest.mark.parametrize("name", [name for name in sql.names() if name in QUERIES])
def test_query_matches_reference_sql(spark, name, data_dir, empty_dir):
    expected = run_sql(data_dir, sql.load_statement(name))
    assert expected.num_rows > 0 or data_dir == empty_dir
    assert_same_result(QUERIES[name](spark, data_dir), expected)


def test_json_lines_match_source_records_after_parsing(spark, data_dir):
    def parse_json_rows(result) -> list[tuple]:
        return [(*row[:-1], json.loads(row[-1])) for row in to_sorted_rows(result)]

    json_lines = ingestion.bronze_to_json_lines(spark, data_dir).toArrow()
    assert parse_json_rows(json_lines) == parse_json_rows(
        run_sql(data_dir, sql.load_statement("converted_records"))
    )
    assert not any("\n" in text for text in json_lines["record_json"].to_pylist())


def test_logged_metrics_match_layer_volumes(spark, data_dir):
    metrics_df = layers.run_metrics_log(spark, data_dir)
    assert_same_result(
        metrics_df.drop("seconds"),
        run_sql(data_dir, sql.load_statement("step_volumes")),
    )
    assert all(
        seconds >= 0 for (seconds,) in to_sorted_rows(metrics_df.select("seconds"))
    )


def test_streaming_dedup_keeps_one_intact_input_row_per_id(spark, data_dir):
    input_rows = to_sorted_rows(
        run_sql(data_dir, sql.load_statement("located_records"))
    )
    silver_rows = to_sorted_rows(streams.stream_silver_dedup(spark, data_dir))
    assert set(silver_rows) <= set(input_rows)
    assert [row[:2] for row in silver_rows] == list(
        dict.fromkeys(row[:2] for row in input_rows)
    )
