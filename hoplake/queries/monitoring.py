"""Monitoring of scheduled tasks and their source: success rates, outages, delays and durations."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.learning.run_anomalies import rank_runs
from hoplake.learning.task_duration import flag_slow_attempts
from hoplake.operators import source_health, task_log
from hoplake.operators.pool_load import compute_hourly_load
from hoplake.operators.run_calendar import collect_run_dates
from hoplake.sources.tables import read_table


def task_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate, retries, volume and duration per task and date."""
    return task_log.compute_success_rates(read_table(spark, data_dir, "task_runs"))


def task_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the consecutive dates on which a feed failed to reach gold, and when it recovered."""
    return task_log.find_failure_streaks(read_table(spark, data_dir, "task_runs"))


def task_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failure causes: how many feeds each affects and how often it persists on retry."""
    return task_log.summarize_error_causes(read_table(spark, data_dir, "task_runs"))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many days each feed's gold data lags the latest run date in the task log."""
    task_runs = read_table(spark, data_dir, "task_runs")
    return task_log.compute_freshness(
        task_runs, max(collect_run_dates(task_runs), default=None)
    )


def run_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each run's duration to identify bottlenecks."""
    return task_log.find_bottlenecks(read_table(spark, data_dir, "task_runs"))


def worker_pool_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent task attempts per worker pool and hour, for capacity planning."""
    return compute_hourly_load(read_table(spark, data_dir, "task_runs"))


def approx_task_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration percentiles per task and worker pool, as a basis for alert thresholds."""
    return task_log.estimate_duration_percentiles(
        read_table(spark, data_dir, "task_runs")
    )


def predict_task_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the expected duration of each attempt in the last week and flag slow attempts."""
    return flag_slow_attempts(read_table(spark, data_dir, "task_runs"))


def learned_run_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all runs by how anomalous their volume, durations and failures are for their feed."""
    return rank_runs(read_table(spark, data_dir, "task_runs"))


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily request failures, throttling and latency to distinguish outages from overload."""
    return source_health.summarize_requests(read_table(spark, data_dir, "api_pages"))


def page_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries with duplicate ids and classify each as a redelivery or pagination drift."""
    return source_health.find_overlapping_pages(
        read_table(spark, data_dir, "raw_breweries")
    )


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many days each date's records take to land, and thus when its gold is final."""
    return source_health.compute_arrival_curve(
        read_table(spark, data_dir, "raw_breweries")
    )
