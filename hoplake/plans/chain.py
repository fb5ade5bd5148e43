"""Run the bronze, silver and gold steps in order, each reading the previous step's output."""

import logging
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.errors import StepFailedError
from hoplake.plans.bronze import extract, store_records
from hoplake.plans.gold import build_gold
from hoplake.plans.reports import (
    Outcome,
    StepReport,
    report_failures,
    sort_by_date,
    raise_on_failure,
    written_dates,
)
from hoplake.plans.silver import build_silver
from hoplake.schema import LAYERS
from hoplake.sources.lake import Lake
from hoplake.sources.paged_fetch import LiveFeeds

logger = logging.getLogger(__name__)

Step = Callable[[list[date]], list[StepReport]]


def bronze_step_from_responses(
    lake: Lake, responses: DataFrame, strict: bool = False
) -> Step:
    """Create a bronze step that ingests valid fetches from logged responses."""
    return lambda dates: extract(
        lake, _filter_by_dates(responses, dates), dates, strict
    )


def bronze_step_from_service(
    lake: Lake, feeds: LiveFeeds, strict: bool = False
) -> Step:
    """Create a bronze step that fetches from the API and raises on failure to trigger a retry."""

    def fetch_and_store(dates: list[date]) -> list[StepReport]:
        reports = []
        for run_date in dates:
            reports += extract(lake, feeds.responses(run_date), [run_date], strict)
        return raise_on_failure(reports)

    return fetch_and_store


def bronze_step_from_records(lake: Lake, records: DataFrame) -> Step:
    """Create a bronze step that writes decoded records as is."""
    return lambda dates: store_records(lake, _filter_by_dates(records, dates), dates)


def run_layers(
    lake: Lake,
    dates: Iterable[date],
    bronze_step: Step,
    *,
    through: str = "gold",
    resume: bool = False,
    retries: int = 1,
) -> list[StepReport]:
    """Process ``dates`` up to and including layer ``through``; return a report per date and layer.

    A date advances only if the upstream layer has its data, so downstream steps never read stale
    data after an empty or failed step. A step that raises is retried up to ``retries`` times; after
    that its dates are marked failed and the run ends with ``StepFailedError``. With ``resume``,
    layers that are up to date from an earlier run are skipped.
    """
    steps = (bronze_step, partial(build_silver, lake), partial(build_gold, lake))
    dates = set(dates)
    ready_dates, rebuilt_dates, reports, last_error = dates, set(), [], None
    for layer, step in zip(LAYERS[: LAYERS.index(through) + 1], steps):
        completed_dates = (
            _get_up_to_date_dates(lake, layer, ready_dates - rebuilt_dates)
            if resume
            else set()
        )
        reports += (
            StepReport(run_date, layer, Outcome.ALREADY_DONE)
            for run_date in completed_dates
        )
        reports += (
            StepReport(run_date, layer, Outcome.NOT_STARTED)
            for run_date in dates - ready_dates
        )
        pending_dates = sorted(ready_dates - completed_dates)
        try:
            step_reports = (
                _run_with_retries(step, pending_dates, retries) if pending_dates else []
            )
        except StepFailedError as error:
            step_reports, last_error = error.reports, error
        except Exception as error:
            step_reports, last_error = (
                report_failures(layer, dict.fromkeys(pending_dates, str(error))),
                error,
            )
        reports += step_reports
        rebuilt_dates = set(written_dates(step_reports))
        ready_dates = completed_dates | rebuilt_dates
    if last_error is not None:
        raise StepFailedError(str(last_error), sort_by_date(reports)) from last_error
    return sort_by_date(reports)


def _filter_by_dates(rows: DataFrame, dates: list[date]) -> DataFrame:
    return rows.filter(F.col("run_date").isin(dates))


def _get_up_to_date_dates(lake: Lake, layer: str, dates: set[date]) -> set[date]:
    """Return the dates in ``layer`` that were built from the current upstream version."""
    versions = lake.layer(layer).versions(dates)
    if layer == LAYERS[0]:
        return set(versions)
    upstream_labels = lake.labels(LAYERS[LAYERS.index(layer) - 1], versions)
    return {
        run_date
        for run_date, label in upstream_labels.items()
        if versions[run_date].source == label
    }


def _run_with_retries(step: Step, dates: list[date], retries: int) -> list[StepReport]:
    for _ in range(retries):
        try:
            return step(dates)
        except Exception:
            logger.warning("A step failed and is tried again", exc_info=True)
    return step(dates)
