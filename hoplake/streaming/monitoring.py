"""Monitoring streams for dashboards and on-call: hourly quality metrics and task failure alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoplake.functions.clock import MICROS_PER_HOUR, micros_between
from hoplake.functions.records import is_invalid
from hoplake.operators.task_log import build_failure_alerts
from hoplake.sources.lake import Lake
from hoplake.sources.snapshot_table import SnapshotTable
from hoplake.streaming.runner import start_stateful

_ALERTS_TABLE = "alerts/task_failures"
_ALERT_SCHEMA = (
    "feed_id BIGINT, run_date DATE, task STRING, failed_at TIMESTAMP, error_line STRING"
)


def hourly_quality_table(lake: Lake) -> SnapshotTable:
    """Return the table of total, invalid, missing-location and late record counts per UTC hour."""
    return lake.snapshot_table(
        "metrics/hourly_quality",
        "window_start TIMESTAMP, n_records BIGINT, n_invalid BIGINT, n_unlocated BIGINT, "
        "n_late BIGINT",
    )


def start_hourly_quality(
    lake: Lake, records: DataFrame, every: str | None = None, state_partitions: int = 4
) -> StreamingQuery:
    """Count records in hourly windows on ``fetched_at``, with one state row per window."""
    table = hourly_quality_table(lake)
    is_missing_location = F.col("state_province").isNull() & F.col("state").isNull()
    is_late = micros_between("fetched_at", "landed_at") > MICROS_PER_HOUR
    metrics = records.groupBy(
        F.window("fetched_at", "1 hour")["start"].alias("window_start")
    ).agg(
        F.count("*").alias("n_records"),
        F.count_if(is_invalid()).alias("n_invalid"),
        F.count_if(is_missing_location).alias("n_unlocated"),
        F.count_if(is_late).alias("n_late"),
    )
    writer = metrics.writeStream.outputMode("complete")
    writer = writer.foreachBatch(lambda batch_df, _: table.write(batch_df))
    return start_stateful(writer, lake, "hourly_quality", every, state_partitions)


def start_failure_alerts(
    lake: Lake,
    task_runs: DataFrame,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append one alert per permanently failed task.

    The state holds one key per alert. ``state_partitions`` defaults to the cluster's core count.
    """
    writer = build_failure_alerts(task_runs).writeStream.format("parquet")
    writer = writer.option("path", lake.path(_ALERTS_TABLE))
    state_partitions = state_partitions or lake.spark.sparkContext.defaultParallelism
    return start_stateful(writer, lake, "failure_alerts", every, state_partitions)


def read_alerts(lake: Lake) -> DataFrame:
    """Read all task failure alerts raised so far."""
    return lake.spark.read.schema(_ALERT_SCHEMA).parquet(lake.path(_ALERTS_TABLE))
