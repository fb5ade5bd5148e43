"""Tests that approximate aggregations stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from hoplake.operators import sketches
from hoplake.queries import history, monitoring, quality
from hoplake.schema import RECORD_FIELDS
from tests.comparing import to_sorted_rows, run_sql


def read_raw_records(data_dir) -> list[dict]:
    return run_sql(data_dir, "FROM raw_breweries").to_pylist()


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_distinct_breweries_per_week_and_overall(spark, data_dir):
    ids = defaultdict(set)
    for row in read_raw_records(data_dir):
        if row["id"] is not None:
            candidates = (row["state_province"], row["state"], "Unknown")
            location = next(value for value in candidates if value is not None) or None
            week_start = row["run_date"] - timedelta(days=row["run_date"].weekday())
            ids[location, week_start].add(row["id"])
            ids[location, None].add(row["id"])
    estimates = to_sorted_rows(history.approx_distinct_breweries(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        k: approx_count(len(v)) for k, v in ids.items()
    }


def test_high_cardinality_sketch_is_accurate_and_ignores_duplicates(spark):
    records_df = spark.range(300_000).selectExpr(
        "string(id) AS id",
        "date'2024-01-01' + int(id % 3) AS run_date",
        "'Norland' AS state_province",
        "'' AS state",
    )
    estimates, estimates_with_duplicates = (
        to_sorted_rows(
            sketches.estimate_distinct_ids_by_week(sketches.build_id_sketches(df))
        )
        for df in (records_df, records_df.union(records_df).repartition(3))
    )
    assert estimates == estimates_with_duplicates
    assert [row[2] for row in estimates] == [approx_count(300_000)] * 2


def test_field_profile(spark, data_dir):
    columns = defaultdict(list)
    for row in read_raw_records(data_dir):
        for field in RECORD_FIELDS:
            columns[row["run_date"], field].append(row[field])

    def compute_profile(values: list) -> tuple:
        distinct = set(values) - {None}
        max_length = max(map(len, distinct), default=None)
        return (
            values.count(None),
            values.count(""),
            max_length,
            approx_count(len(distinct)),
        )

    profiles = to_sorted_rows(quality.approx_field_profile(spark, data_dir))
    assert {row[:2]: row[2:] for row in profiles} == {
        k: compute_profile(v) for k, v in columns.items()
    }


def test_frequent_values(spark, data_dir):
    records = read_raw_records(data_dir)
    counts = Counter(
        (f, row[f]) for row in records for f in RECORD_FIELDS if row[f] is not None
    )
    estimates = {
        row[:2]: row[2]
        for row in to_sorted_rows(quality.approx_frequent_values(spark, data_dir))
    }
    assert estimates.keys() >= {
        value for value, n in counts.items() if n >= 0.004 * len(records)
    }
    for value, estimate in estimates.items():
        assert counts[value] >= 0.002 * len(records) >= abs(estimate - counts[value])


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    phone_expr = "if(id % 250 = 0, 'often', if(id % 520 = 1, 'seldom', string(id)))"
    null_exprs = (
        f"string(NULL) AS {field}" for field in RECORD_FIELDS if field != "phone"
    )
    records_df = spark.range(500_000).selectExpr(f"{phone_expr} AS phone", *null_exprs)
    expected = ("phone", "often", pytest.approx(2_000, abs=1_000))
    assert to_sorted_rows(sketches.find_frequent_values(records_df)) == [expected]


def test_duration_percentiles(spark, data_dir):
    durations = defaultdict(list)
    attempts_sql = "SELECT DISTINCT * FROM task_runs WHERE status = 'success' AND ended_at >= started_at"
    for row in run_sql(data_dir, attempts_sql).to_pylist():
        seconds = (row["ended_at"] - row["started_at"]).total_seconds()
        durations[row["task"], row["worker_pool"]].append(seconds)
    estimates = to_sorted_rows(
        monitoring.approx_task_duration_percentiles(spark, data_dir)
    )
    assert {row[:2]: row[2] for row in estimates} == {
        k: len(v) for k, v in durations.items()
    }
    for task, pool, n, *quantiles in estimates:
        sorted_durations = sorted(durations[task, pool])
        for q, estimate in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = math.ceil((q + 0.005) * n)
            assert (
                sorted_durations[min_rank - 1]
                <= estimate
                <= sorted_durations[max_rank - 1]
            )
