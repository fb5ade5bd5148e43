"""Report the outcome of each pipeline step per run date."""

import logging
import time
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame

from hoplake.errors import StepFailedError
from hoplake.sources.dated_table import DatedTable

logger = logging.getLogger(__name__)


class Outcome(StrEnum):
    """Status of a step for one date and layer. Only ``WRITTEN`` changes stored data."""

    WRITTEN = "written"
    ALREADY_DONE = "already_done"
    EMPTY = "empty"
    FAILED = "failed"
    NOT_STARTED = "not_started"


@dataclass(frozen=True)
class StepReport:
    """Result of a step for one date and layer. Dates written together share their ``seconds``."""

    run_date: date
    layer: str
    outcome: Outcome
    rows: int = 0
    seconds: float = 0.0
    counts: Mapping[str, int] = field(default_factory=dict)
    schema: str | None = None
    detail: str | None = None


def store_layer(
    layer: str,
    table: DatedTable,
    df: DataFrame,
    expected_dates: Iterable[date] = (),
    **count_conditions: Column,
) -> list[StepReport]:
    """Overwrite the dates present in ``df`` and report any other ``expected_dates`` as empty."""
    logger.info("Writing %s to %s", layer, table.root)
    start_time = time.monotonic()
    written = table.replace(df, **count_conditions)
    seconds = time.monotonic() - start_time
    schema = df.schema.simpleString()
    reports = [
        StepReport(
            run_date,
            layer,
            Outcome.WRITTEN,
            counts.pop("rows"),
            seconds,
            counts,
            schema,
        )
        for run_date, counts in written.items()
    ]
    reports += (
        StepReport(day, layer, Outcome.EMPTY)
        for day in set(expected_dates) - set(written)
    )
    for report in reports:
        logger.info(
            "%s for %s: %d rows, %s", layer, report.run_date, report.rows, report.counts
        )
    return sort_by_date(reports)


def report_failures(layer: str, reasons: Mapping[date, str]) -> list[StepReport]:
    """Log a warning and return a failure report for each date in ``reasons``."""
    for run_date, reason in reasons.items():
        logger.warning("%s failed for %s: %s", layer, run_date, reason)
    return [
        StepReport(day, layer, Outcome.FAILED, detail=reason)
        for day, reason in reasons.items()
    ]


def sort_by_date(reports: Iterable[StepReport]) -> list[StepReport]:
    """Sort reports by run date, preserving their order within each date."""
    return sorted(reports, key=lambda report: report.run_date)


def written_dates(reports: Iterable[StepReport]) -> list[date]:
    """Return the run dates that a step wrote."""
    return [report.run_date for report in reports if report.outcome is Outcome.WRITTEN]


def raise_on_failure(reports: list[StepReport]) -> list[StepReport]:
    """Raise ``StepFailedError`` if any step failed; otherwise return ``reports``."""
    failures = [report for report in reports if report.outcome is Outcome.FAILED]
    if failures:
        lines = (
            f"{step.layer} failed for {step.run_date}: {step.detail}"
            for step in failures
        )
        raise StepFailedError("\n".join(lines), reports)
    return reports
