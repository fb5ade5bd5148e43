"""Tests for the CLI, run against the shared test SparkSession."""

import json
from functools import partial

import pytest

from hoplake import cli
from hoplake.plans import current, summaries
from hoplake.sources.http_client import PagedService
from hoplake.streaming.monitoring import read_alerts
from tests.comparing import to_sorted_rows
from tests.rows import (
    MONDAY,
    TUESDAY,
    make_page_responses,
    make_listing,
    make_record,
    make_task_attempt,
    write_tables,
)


@pytest.fixture
def inputs(spark, tmp_path) -> str:
    return write_tables(
        tmp_path / "inputs",
        api_pages=make_page_responses(
            [make_listing("a"), make_listing("a"), make_listing("b")], []
        ),
        raw_breweries=[make_record(1, "a"), make_record(2, "b", TUESDAY)],
        task_runs=[make_task_attempt(1, "gold", try_number=2, status="failed")],
        layer_thresholds=[
            {"rule_id": 1, "layer": "gold", "severity": "critical", "min_rows": 1},
            {"rule_id": 2, "layer": "silver", "severity": "warning", "min_rows": 3},
        ],
    )


@pytest.fixture
def hoplake(spark, monkeypatch, capsys):
    """Provide a helper that runs a CLI command, asserts its exit code and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run(*args, status=0) -> str:
        assert cli.main(list(map(str, args))) == status
        return capsys.readouterr().out

    return run


def reports(stdout: str) -> list[tuple]:
    lines = map(json.loads, stdout.splitlines())
    return [(line["layer"], line["outcome"], line["rows"]) for line in lines]


def test_daily_job_resumes_after_individually_run_steps(hoplake, lake, inputs):
    run_args = ("--base", lake.base, "--run-date", MONDAY)
    assert reports(hoplake("extract", *run_args, "--data-dir", inputs)) == [
        ("bronze", "written", 3)
    ]
    assert reports(hoplake("silver", *run_args)) == [("silver", "written", 2)]
    hoplake("check", *run_args, "--data-dir", inputs, status=1)
    assert reports(hoplake("daily", *run_args, "--data-dir", inputs, "--resume")) == [
        ("bronze", "already_done", 0),
        ("silver", "already_done", 0),
        ("gold", "written", 1),
    ]
    assert "qtd_breweries: long" in hoplake("show", "gold", *run_args)
    assert "warning" in hoplake("check", *run_args, "--data-dir", inputs)


def test_extract_accepts_feed_ids_or_feed_table(hoplake, lake, inputs, monkeypatch):
    def fetch_single_page(url: str, timeout: float) -> tuple[int, bytes]:
        return (
            200,
            json.dumps([make_listing(url)] if "?page=1&" in url else []).encode(),
        )

    monkeypatch.setattr(
        cli, "PagedService", partial(PagedService, transport=fetch_single_page)
    )
    extract_args = (
        "extract",
        "--base",
        lake.base,
        "--url",
        "https://directory.example/{feed_id}",
    )
    assert reports(hoplake(*extract_args, "--feeds", 4, 5)) == [
        ("bronze", "written", 2)
    ]
    stdout = hoplake(*extract_args, "--feed-table", f"{inputs}/api_pages.parquet")
    assert reports(stdout) == [("bronze", "written", 1)]


def test_failed_step_is_reported_with_exit_code_one(hoplake, lake):
    assert reports(hoplake("gold", "--base", lake.base, status=1)) == [
        ("gold", "failed", 0)
    ]


def test_maintenance_commands_run_on_backfilled_lake(hoplake, lake, inputs):
    base_args = ("--base", lake.base)
    data_args = ("--data-dir", inputs)
    hoplake("backfill", *base_args, *data_args, "--first", MONDAY, "--last", MONDAY)
    assert "2024-02-27" in hoplake("absorb-late", *base_args, *data_args)
    assert "files_after" in hoplake("compact", *base_args, "--run-date", MONDAY)
    hoplake("upsert", *base_args, "--run-date", TUESDAY)
    hoplake("history", *base_args)
    hoplake("publish", *base_args, *data_args)
    assert to_sorted_rows(current.current_table(lake).read().select("id")) == [("b",)]
    periods_df = summaries.history_table(lake).read().select("id", "valid_to")
    assert to_sorted_rows(periods_df) == [("a", TUESDAY), ("b", None)]
    assert lake.gold.dates() == [MONDAY, TUESDAY]


def test_output_option_writes_full_report(spark, hoplake, lake, tmp_path):
    late_records = [make_record(n, str(n), state=str(n)) for n in range(30)]
    data_dir = write_tables(tmp_path / "late", raw_breweries=late_records)
    output = tmp_path / "changes"
    hoplake(
        "absorb-late", "--base", lake.base, "--data-dir", data_dir, "--output", output
    )
    assert spark.read.parquet(str(output)).count() == 30


def test_reporting_erase_and_expire_commands_run_on_loaded_lake(
    hoplake, lake, inputs, caplog
):
    base_args = ("--base", lake.base)
    date_args = ("--run-date", MONDAY)
    assert hoplake("load", *base_args, "--data-dir", inputs) == ""
    assert "Kettle a" in hoplake(
        "show", "silver", *base_args, *date_args, "--version", 1
    )
    for command in (
        ("clean", *base_args),
        ("star", *base_args, *date_args),
        ("typed-silver", *base_args, *date_args),
    ):
        hoplake(*command)
    hoplake("export", *base_args, *date_args, "--data-dir", inputs)
    assert f"gold/brewery_summary/{MONDAY} gets 1 rows" in caplog.text

    folders = {lake.silver.folder(run_date) for run_date in (MONDAY, TUESDAY)}
    for command in (
        ("erase", "--ids", f"{inputs}/raw_breweries.parquet"),
        ("expire", "--keep", 1),
    ):
        lines = map(json.loads, hoplake(*command, *base_args).splitlines())
        assert {line["unneeded_folder"] for line in lines} == folders
    hoplake("show", "silver", *base_args, *date_args, "--version", 1, status=1)


def test_stream_stops_after_processing_available_data(hoplake, lake, inputs):
    hoplake("stream", "failure-alerts", "--base", lake.base, "--data-dir", inputs)
    assert to_sorted_rows(read_alerts(lake).select("feed_id", "task")) == [(1, "gold")]


def test_query_writes_full_result(spark, hoplake, inputs, tmp_path):
    hoplake(
        "query",
        "quality_presence",
        "--data-dir",
        inputs,
        "--output",
        tmp_path / "result",
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 6
