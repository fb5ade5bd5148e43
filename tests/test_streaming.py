"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import shutil
from functools import partial
from operator import itemgetter
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from hoplake.plans.jobs import run_daily, run_silver
from hoplake.queries import sql
from hoplake.schema import PAGE_KEY
from hoplake.sources import dated_table
from hoplake.sources.tables import stream_table
from hoplake.streaming import gold, monitoring, pages, silver
from tests.comparing import assert_same_result, to_sorted_rows, run_sql
from tests.odd_tables import generate_edge_case_tables
from tests.rows import (
    MONDAY,
    TUESDAY,
    bronze_file,
    make_page_responses,
    append_input_file,
    make_listing,
    make_record,
    make_response,
)


@pytest.fixture
def follow(spark, lake, tmp_path):
    """Write rows to a new input file and run a stream from its checkpoint until it catches up."""

    def run_stream(start_stream, table_name, rows):
        append_input_file(tmp_path, table_name, rows)
        start_stream(
            lake, stream_table(spark, str(tmp_path), table_name)
        ).awaitTermination()

    return run_stream


@pytest.fixture
def follow_odd_rows(follow, lake):
    """Stream an edge-case table in three micro-batches, forcing a replay of the second."""

    def run_batches(start_stream, table_name, order_by=None):
        rows = generate_edge_case_tables()[table_name]
        Random(1).shuffle(rows)
        if order_by:
            rows.sort(key=itemgetter(order_by))
        batch_size = len(rows) // 3
        follow(start_stream, table_name, rows[:batch_size])
        follow(start_stream, table_name, rows[batch_size:-batch_size])
        remove_last_checkpoint_commit(lake)
        follow(start_stream, table_name, rows[-batch_size:])

    return run_batches


@pytest.fixture
def check(odd_dir):
    """Assert that stored rows match the reference SQL run on the full edge-case tables."""

    def assert_matches_sql(actual_df, statement_name):
        expected = run_sql(odd_dir, sql.load_statement(statement_name))
        assert_same_result(actual_df.select(*expected.column_names), expected)

    return assert_matches_sql


def remove_last_checkpoint_commit(lake) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    commits = Path(lake.base).glob("_checkpoints/*/commits/[0-9]*")
    last_commit = max(commits, key=lambda commit: int(commit.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_routes_each_element_to_bronze_or_quarantine_exactly_once(
    lake, follow_odd_rows, check
):
    follow_odd_rows(pages.start_pages_to_bronze, "api_pages")
    accepted_df = lake.streamed_bronze.read().withColumns(
        {"id": F.col("record")["id"], "target": F.lit("bronze")}
    )
    rejected_df = (
        pages.element_quarantine_table(lake)
        .read()
        .withColumn("target", F.lit("quarantine"))
    )
    check(
        accepted_df.unionByName(rejected_df, allowMissingColumns=True),
        "stream_pages_to_bronze",
    )
    logged_keys = to_sorted_rows(
        pages.response_log_table(lake).read().select(*PAGE_KEY)
    )
    assert logged_keys == sorted(
        set(map(itemgetter(*PAGE_KEY), generate_edge_case_tables()["api_pages"]))
    )


def test_response_log_retains_bodies_of_failed_and_malformed_responses(lake, follow):
    # The invalid responses are synthetic test data.
    rows = [
        make_response(1, [make_listing("a")]),
        make_response(2, "<html>"),
        make_response(3, "[]", http_status=500),
    ]
    follow(pages.start_pages_to_bronze, "api_pages", rows)
    assert to_sorted_rows(
        pages.response_log_table(lake).read().select("page", "verdict", "body")
    ) == [
        (1, "ok", None),
        (2, "not_json", "<html>"),
        (3, "http_error", "[]"),
    ]


def test_fetch_completion_handles_out_of_order_pages(lake, follow_odd_rows, check):
    follow_odd_rows(pages.start_fetch_completion, "api_pages")
    check(pages.fetch_status_table(lake).read(), "stream_fetch_completion")


def test_silver_stream_handles_out_of_order_files(lake, follow_odd_rows, check):
    follow_odd_rows(silver.start_files_to_silver, "bronze_files")
    check(lake.silver.read(), "stream_files_to_silver")


def test_newer_file_supersedes_older_and_invalid_file_is_only_logged(lake, follow):
    first_batch = [
        bronze_file(1, [make_listing("shared"), make_listing("withdrawn")]),
        bronze_file(2, [make_listing("shared")], feed_id=2),
        bronze_file(3, [make_listing("other date")], TUESDAY),
    ]
    follow(silver.start_files_to_silver, "bronze_files", first_batch)
    original_version = lake.silver.version(TUESDAY)
    # The truncated file is synthetic test data.
    second_batch = [
        bronze_file(4, [make_listing("new")]),
        bronze_file(5, "[{", TUESDAY),
    ]
    follow(silver.start_files_to_silver, "bronze_files", second_batch)
    silver_rows = to_sorted_rows(lake.silver.read().select("file_id", "id"))
    assert silver_rows == [(2, "shared"), (3, "other date"), (4, "new")]
    assert lake.silver.version(TUESDAY) == original_version
    file_log_df = silver.arrived_file_table(lake).read()
    assert (5, "not_json") in to_sorted_rows(file_log_df.select("file_id", "verdict"))


def test_deduplicates_ids_across_batches_and_replays(lake, follow):
    start_stream = silver.start_records_to_silver
    follow(
        start_stream,
        "raw_breweries",
        [make_record(5, "a", city="Vale"), make_record(6, None)],
    )
    remove_last_checkpoint_commit(lake)
    Path(silver.id_index_table(lake).log(MONDAY).folder, "1.json").unlink()
    follow(
        start_stream,
        "raw_breweries",
        [make_record(1, "a"), make_record(2, None), make_record(3, "a", TUESDAY)],
    )
    follow(start_stream, "raw_breweries", [make_record(4, "")])
    silver_rows = to_sorted_rows(lake.silver.read().select("record_id", "id", "city"))
    assert silver_rows == [
        (3, "a", None),
        (4, "", None),
        (5, "a", "Vale"),
        (6, None, None),
    ]


def test_silver_excludes_orphan_files_from_interrupted_write(lake, follow):
    start_stream = silver.start_records_to_silver
    follow(start_stream, "raw_breweries", [make_record(1, "a"), make_record(2, "b")])
    # Simulate a crash after a task commit but before the job commit.
    output_dir = Path(lake.silver.folder(MONDAY))
    for base_dir in (output_dir.parent, Path(lake.silver.root)):
        shutil.copytree(
            output_dir, base_dir / "_temporary/0/task_0_0000_m_000000" / output_dir.name
        )
    for table in (lake.silver, silver.id_index_table(lake)):
        Path(table.log(MONDAY).folder, "1.json").unlink()
    remove_last_checkpoint_commit(lake)
    follow(start_stream, "raw_breweries", [make_record(3, "a"), make_record(4, "c")])
    assert to_sorted_rows(lake.silver.read().select("record_id")) == [(1,), (2,), (4,)]


def test_compaction_bounds_file_count_across_batches(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(dated_table, "MAX_PARTS", 2)
    for n in range(6):
        append_input_file(
            tmp_path,
            "raw_breweries",
            [make_record(n, str(n)), make_record(10 + n, "0")],
        )
    records_df = stream_table(spark, str(tmp_path), "raw_breweries", bytes_per_batch=1)
    silver.start_records_to_silver(lake, records_df).awaitTermination()
    for table in (lake.silver, silver.id_index_table(lake)):
        assert to_sorted_rows(table.read().select("id")) == [
            (str(n),) for n in range(6)
        ]
        assert len(table.read().inputFiles()) <= 3


def test_new_file_does_not_rewrite_unaffected_location_partitions(lake, follow):
    first_batch = [
        bronze_file(n, [make_listing(x, state=x)], feed_id=n)
        for n, x in enumerate("AB")
    ]
    follow(silver.start_files_to_silver, "bronze_files", first_batch)
    (unaffected_file,) = (
        file for file in lake.silver.read().inputFiles() if "=A/" in file
    )
    second_batch = [bronze_file(2, [make_listing("B", state="C")])]
    follow(silver.start_files_to_silver, "bronze_files", second_batch)
    assert to_sorted_rows(lake.silver.read().select("id", "state_province")) == [
        ("A", "A"),
        ("B", "C"),
    ]
    assert unaffected_file in lake.silver.read().inputFiles()


def test_gold_counts_update_when_earlier_record_arrives_late(lake, follow):
    def ingest_and_get_counts(*rows):
        follow(gold.start_gold_counts, "raw_breweries", rows)
        return dict(
            to_sorted_rows(lake.gold.read().select("state_province", "qtd_breweries"))
        )

    assert ingest_and_get_counts(
        make_record(5, "a", state="A"), make_record(6, None, state="N")
    ) == {"A": 1, "N": 0}
    assert ingest_and_get_counts(
        make_record(2, "a", state="B"), make_record(1, None, state="M")
    ) == {"B": 1, "M": 0}
    assert ingest_and_get_counts(make_record(3, "a", state="C")) == {"B": 1, "M": 0}


def test_running_stream_processes_backlog_and_new_files(spark, lake, tmp_path):
    for n in range(2):
        append_input_file(tmp_path, "raw_breweries", [make_record(n, str(n))])
    records_df = stream_table(spark, str(tmp_path), "raw_breweries", bytes_per_batch=1)
    query = gold.start_gold_counts(lake, records_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
        append_input_file(tmp_path, "raw_breweries", [make_record(2, "2")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(list(Path(lake.base).glob("_checkpoints/*/commits/[0-9]*"))) == 3
    assert to_sorted_rows(lake.gold.read().select("qtd_breweries")) == [(3,)]


def test_silver_job_reads_streamed_bronze(spark, lake, follow):
    follow(
        pages.start_pages_to_bronze,
        "api_pages",
        [make_response(2, [make_listing("a", name="later")])],
    )
    follow(
        pages.start_pages_to_bronze,
        "api_pages",
        [make_response(1, [make_listing("a"), make_listing("")])],
    )
    run_silver(spark, lake.base, MONDAY)
    assert to_sorted_rows(lake.silver.read().select("id", "name")) == [
        ("a", "Kettle a")
    ]


def test_silver_excludes_streamed_records_from_rejected_fetch(
    spark, lake, table, follow
):
    rejected_responses = make_page_responses(
        [make_listing("a", name="refused"), make_listing("gone"), make_listing("")], []
    )
    responses = rejected_responses + make_page_responses(
        [make_listing("a", name="good")], [], attempt=2
    )
    follow(pages.start_pages_to_bronze, "api_pages", responses)
    daily_job = partial(run_daily, source=table("api_pages", responses))
    for job in (run_silver, daily_job, run_silver):
        job(spark, lake.base, run_date=MONDAY)
        assert to_sorted_rows(lake.silver.read().select("id", "name")) == [
            ("a", "good")
        ]
    assert to_sorted_rows(lake.gold.read().select("qtd_breweries")) == [(1,)]


def test_hourly_counts_include_arbitrarily_late_records(lake, follow_odd_rows, check):
    follow_odd_rows(
        monitoring.start_hourly_quality, "raw_breweries", order_by="landed_at"
    )
    check(monitoring.hourly_quality_table(lake).read(), "stream_quality_windows")


def test_state_partition_count_is_independent_of_shuffle_partitions(
    spark, lake, follow
):
    start_stream = partial(monitoring.start_hourly_quality, state_partitions=2)
    follow(start_stream, "raw_breweries", [make_record(1, "a")])
    assert len(list(Path(lake.base).glob("_checkpoints/*/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_failure_alerts_are_emitted_exactly_once(lake, follow_odd_rows, check):
    follow_odd_rows(monitoring.start_failure_alerts, "task_runs")
    check(monitoring.read_alerts(lake), "stream_failure_alerts")
