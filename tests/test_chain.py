"""Tests for the bronze, silver and gold pipeline: step order, retries, resuming and metrics."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from hoplake.errors import StepFailedError
from hoplake.plans import chain
from hoplake.plans.jobs import run_daily
from hoplake.plans.metrics import read_metrics
from hoplake.sources.filesystem import FileSystem
from hoplake.sources.lake import Lake
from tests.comparing import to_sorted_rows
from tests.rows import (
    MONDAY,
    THURSDAY,
    TUESDAY,
    make_page_responses,
    make_listing,
    make_record,
)


@pytest.fixture
def bronze_step(lake, table):
    def make_step(*ids):
        records = [make_record(n, brewery_id) for n, brewery_id in enumerate(ids)]
        return chain.bronze_step_from_records(lake, table("raw_breweries", records))

    return make_step


@pytest.fixture
def break_silver(monkeypatch):
    """Return a function that makes the silver step fail on its next ``times`` attempts."""

    def inject_failures(times: int) -> None:
        errors = [OSError("disk full")] * times
        original_build = chain.build_silver

        def build_or_raise(*args):
            if errors:
                raise errors.pop()
            return original_build(*args)

        monkeypatch.setattr(chain, "build_silver", build_or_raise)

    return inject_failures


def get_outcomes(reports, day=MONDAY) -> list[str]:
    return [report.outcome for report in reports if report.run_date == day]


def counts(lake) -> list[tuple]:
    return to_sorted_rows(lake.gold.read().select("run_date", "qtd_breweries"))


def test_empty_or_failed_date_skips_downstream_steps(lake, table):
    run_dates = [MONDAY, TUESDAY, THURSDAY]

    def run_pipeline(*fetches):
        responses_df = table("api_pages", sum(fetches, []))
        return chain.run_layers(
            lake, run_dates, chain.bronze_step_from_responses(lake, responses_df)
        )

    run_pipeline(
        *(make_page_responses([make_listing("a")], [], day=day) for day in run_dates)
    )
    listings = [make_listing("a"), make_listing("b")]
    reports = run_pipeline(
        make_page_responses(listings, []),
        make_page_responses([], day=TUESDAY),
        make_page_responses(listings, day=THURSDAY),
    )
    assert get_outcomes(reports) == ["written"] * 3
    assert get_outcomes(reports, TUESDAY) == ["empty", "not_started", "not_started"]
    assert get_outcomes(reports, THURSDAY) == ["failed", "not_started", "not_started"]
    assert counts(lake) == [(MONDAY, 2), (TUESDAY, 1), (THURSDAY, 1)]


def test_failed_step_is_retried_once(lake, bronze_step, break_silver):
    break_silver(times=1)
    assert (
        get_outcomes(chain.run_layers(lake, [MONDAY], bronze_step("a")))
        == ["written"] * 3
    )


def test_second_failure_aborts_run_and_resume_completes_it(
    lake, bronze_step, break_silver
):
    break_silver(times=2)
    with pytest.raises(StepFailedError, match="disk full") as exc_info:
        chain.run_layers(lake, [MONDAY], bronze_step("a", "b"))
    assert get_outcomes(exc_info.value.reports) == ["written", "failed", "not_started"]
    assert counts(lake) == []

    reports = chain.run_layers(lake, [MONDAY], bronze_step("not read"), resume=True)
    assert get_outcomes(reports) == ["already_done", "written", "written"]
    assert counts(lake) == [(MONDAY, 2)]


def test_resume_rebuilds_partially_written_and_downstream_layers(lake, bronze_step):
    step = bronze_step("a", "b")
    chain.run_layers(lake, [MONDAY], step)
    silver_dir = Path(lake.silver.folder(MONDAY))
    Path(lake.silver.log(MONDAY).folder, "1.json").unlink()
    (silver_dir / "state_province=Unknown" / "part-cut.parquet").write_bytes(b"PAR1")
    reports = chain.run_layers(lake, [MONDAY], step, resume=True)
    assert get_outcomes(reports) == ["already_done", "written", "written"]
    assert counts(lake) == [(MONDAY, 2)]
    assert (
        get_outcomes(chain.run_layers(lake, [MONDAY], step, resume=True))
        == ["already_done"] * 3
    )


def test_resume_rebuilds_stale_gold_from_earlier_run(lake, bronze_step):
    chain.run_layers(lake, [MONDAY], bronze_step("a"))
    chain.run_layers(lake, [MONDAY], bronze_step("a", "b"), through="silver")
    reports = chain.run_layers(lake, [MONDAY], bronze_step("a", "b"), resume=True)
    assert get_outcomes(reports) == ["already_done", "already_done", "written"]
    assert counts(lake) == [(MONDAY, 2)]


def test_run_and_rerun_commit_without_renames_and_record_lineage(
    lake, bronze_step, monkeypatch
):
    monkeypatch.delattr(FileSystem, "move")
    for ids in ("a", "ab"):
        chain.run_layers(lake, [MONDAY], bronze_step(*ids))
    assert counts(lake) == [(MONDAY, 2)]
    sources = [layer.version(MONDAY).source for layer in (lake.silver, lake.gold)]
    assert sources == ["bronze version 2", "silver version 2"]


def test_different_dates_can_run_concurrently(spark, lake, table):
    responses_df = table(
        "api_pages",
        make_page_responses([make_listing("a")], [])
        + make_page_responses([make_listing(1)], [], day=TUESDAY),
    )
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                partial(run_daily, spark, lake.base, responses_df), [MONDAY, TUESDAY]
            )
        )
    assert counts(lake) == [(MONDAY, 1), (TUESDAY, 1)]
    assert read_metrics(lake).count() == 6


def test_daily_runs_append_metrics_under_base_uri(spark, table, tmp_path):
    base_uri = f"file://{tmp_path}/a lake/"
    listings = [make_listing("a"), make_listing("a"), make_listing("b")]
    run_daily(
        spark, base_uri, table("api_pages", make_page_responses(listings, [])), MONDAY
    )
    with pytest.raises(StepFailedError):
        run_daily(
            spark,
            base_uri,
            table("api_pages", make_page_responses(listings, day=TUESDAY)),
            TUESDAY,
        )
    metrics_df = read_metrics(Lake(spark, base_uri))
    assert to_sorted_rows(
        metrics_df.select("run_date", "layer", "outcome", "rows_in", "rows_out")
    ) == [
        (MONDAY, "bronze", "written", 3, 3),
        (MONDAY, "gold", "written", 2, 1),
        (MONDAY, "silver", "written", 3, 2),
        (TUESDAY, "bronze", "failed", 3, 0),
        (TUESDAY, "gold", "not_started", 0, 0),
        (TUESDAY, "silver", "not_started", 0, 0),
    ]
