"""Append-only table of row counts and durations for each run, used by dashboards."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from hoplake.plans.reports import Outcome, StepReport
from hoplake.sources.lake import Lake
from hoplake.sources.tables import create_small_df

_TABLE = "metrics/steps"
_SCHEMA = (
    "run_id STRING, logged_at TIMESTAMP, run_date DATE, layer STRING, outcome STRING, "
    "rows_in BIGINT, rows_out BIGINT, seconds DOUBLE"
)


def log_run(
    lake: Lake,
    reports: Iterable[StepReport],
    rows_received: Mapping[date, int] | None = None,
) -> str:
    """Append a pipeline run's step reports to the metrics table and return the run id.

    A step's ``rows_in`` is the previous step's output count; for bronze it is ``rows_received``.
    Counts from steps already completed by an earlier run are null.
    """
    run_id = uuid.uuid4().hex
    logged_at = datetime.now(UTC)
    upstream_counts = dict(rows_received or {})
    entries = []
    for report in reports:
        rows_out = None if report.outcome is Outcome.ALREADY_DONE else report.rows
        entries.append(
            {
                "logged_at": logged_at,
                "run_date": report.run_date,
                "layer": report.layer,
                "outcome": report.outcome.value,
                "rows_in": upstream_counts.get(report.run_date),
                "rows_out": rows_out,
                "seconds": report.seconds,
            }
        )
        upstream_counts[report.run_date] = rows_out
    # Write one partition per run so that concurrent runs for different dates do not conflict.
    metrics_df = create_small_df(lake.spark, entries, _SCHEMA).drop("run_id")
    metrics_df.hint("rebalance").write.parquet(lake.path(f"{_TABLE}/run_id={run_id}"))
    return run_id


def read_metrics(lake: Lake) -> DataFrame:
    """Read the metrics for all logged runs."""
    return lake.spark.read.schema(_SCHEMA).parquet(lake.path(_TABLE))
