"""Monitoring reports on the scheduler log, which has one row per try and may contain duplicates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplake.functions.clock import micros_between, to_seconds
from hoplake.operators.dedup import keep_first_per_key
from hoplake.schema import TASK_KEY, TRY_KEY

# A failed task is retried once.
LAST_TRY = 2

DURATION_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def is_successful() -> Column:
    """Return whether a try succeeded."""
    return F.col("status") == "success"


def is_failed() -> Column:
    """Return whether a try failed, excluding those that never ran due to an upstream failure."""
    return F.col("status") == "failed"


def is_gold_success() -> Column:
    """Return whether a try is a successful gold task, which completes the feed's run."""
    return (F.col("task") == "gold") & is_successful()


def error_line() -> Column:
    """Return the first line of a try's error message, without the stack trace."""
    return F.substring_index("error_text", "\n", 1)


def duration_micros() -> Column:
    """Return a try's duration in microseconds, or null if negative or a timestamp is missing."""
    micros = micros_between("started_at", "ended_at")
    return F.when(micros >= 0, micros)


def get_try_durations(task_runs: DataFrame, *columns: str) -> DataFrame:
    """Return the key, ``columns`` and ``micros`` of each distinct try with a valid duration."""
    tries = task_runs.select(*TRY_KEY, *columns, duration_micros().alias("micros"))
    return tries.filter(F.col("micros").isNotNull()).distinct()


def compute_success_rates(task_runs: DataFrame) -> DataFrame:
    """Compute success rate, row volume and mean duration of final tries per run date and task."""
    final_tries = keep_first_per_key(task_runs, TASK_KEY, [F.desc("try_number")])
    return final_tries.groupBy("run_date", "task").agg(
        F.count("*").alias("n_runs"),
        F.count_if(is_successful()).alias("n_succeeded"),
        F.count_if(F.col("try_number") > 1).alias("n_retried"),
        (F.count_if(is_successful()) / F.count("*")).alias("success_rate"),
        F.coalesce(F.sum(F.when(is_successful(), F.col("rows_in"))), F.lit(0)).alias(
            "rows_processed"
        ),
        to_seconds(F.avg(F.when(is_successful(), duration_micros()))).alias(
            "mean_seconds"
        ),
    )


def find_failure_streaks(task_runs: DataFrame) -> DataFrame:
    """Find each feed's streaks of run dates without a gold success, and their recovery dates."""
    daily_status = task_runs.groupBy("feed_id", "run_date").agg(
        F.bool_or(is_gold_success()).alias("good")
    )
    # Gaps and islands: failed dates with the same next successful date belong to one streak.
    feed_window_desc = Window.partitionBy("feed_id").orderBy(F.desc("run_date"))
    next_success_date = F.min(F.when(F.col("good"), F.col("run_date"))).over(
        feed_window_desc
    )
    return (
        daily_status.withColumn("recovered_on", next_success_date)
        .filter(~F.col("good"))
        .groupBy("feed_id", "recovered_on")
        .agg(
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            F.count("*").alias("n_dates"),
        )
        .select("feed_id", "first_date", "last_date", "n_dates", "recovered_on")
    )


def compute_freshness(task_runs: DataFrame, as_of: date | None) -> DataFrame:
    """Return each feed's latest run date, latest gold success and its lag in days at ``as_of``."""
    last_gold_date = F.max(F.when(is_gold_success(), F.col("run_date")))
    return task_runs.groupBy("feed_id").agg(
        F.max("run_date").alias("last_run_date"),
        last_gold_date.alias("last_gold_date"),
        F.datediff(F.lit(as_of), last_gold_date).alias("days_behind"),
    )


def summarize_error_causes(task_runs: DataFrame) -> DataFrame:
    """Group failed tries by task and ``cause``, the first error line with numbers masked as #."""
    cause = F.regexp_replace(error_line(), "[0-9]+", "#")
    failures = (
        task_runs.filter(is_failed()).select(*TRY_KEY, cause.alias("cause")).distinct()
    )
    return failures.groupBy("task", "cause").agg(
        F.count("*").alias("n_failures"),
        F.count_if(F.col("try_number") == LAST_TRY).alias("n_after_retry"),
        F.count_distinct("feed_id").alias("n_feeds"),
        F.min("run_date").alias("first_date"),
        F.max("run_date").alias("last_date"),
    )


def find_bottlenecks(task_runs: DataFrame) -> DataFrame:
    """Return the elapsed, busy and failed time and the slowest task per feed and run date."""
    micros = F.col("micros")
    task_durations = (
        get_try_durations(task_runs, "status", "started_at", "ended_at")
        .groupBy(*TASK_KEY)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum(micros).alias("micros"),
            F.sum(F.when(is_failed(), micros).otherwise(0)).alias("failed_micros"),
        )
    )
    return task_durations.groupBy("feed_id", "run_date").agg(
        to_seconds(micros_between(F.min("started_at"), F.max("ended_at"))).alias(
            "elapsed_seconds"
        ),
        to_seconds(F.sum(micros)).alias("busy_seconds"),
        to_seconds(F.sum("failed_micros")).alias("failed_seconds"),
        F.min_by("task", F.struct(-micros, "task")).alias("slowest_task"),
        to_seconds(F.max(micros)).alias("slowest_seconds"),
    )


def estimate_duration_percentiles(
    task_runs: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate duration percentiles of successful tries, with a rank error of ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        to_seconds(F.col("micros")), list(DURATION_QUANTILES.values()), accuracy
    )
    return (
        get_try_durations(task_runs.filter(is_successful()), "worker_pool")
        .groupBy("task", "worker_pool")
        .agg(
            F.count("*").alias("n_tries"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DURATION_QUANTILES)
            ),
        )
    )


def build_failure_alerts(task_runs: DataFrame) -> DataFrame:
    """Build one alert per task that exhausted its retries. Supports batch and streaming input."""
    return (
        task_runs.filter((F.col("try_number") == LAST_TRY) & is_failed())
        .select(
            *TASK_KEY,
            F.coalesce("ended_at", "logged_at").alias("failed_at"),
            error_line().alias("error_line"),
        )
        .dropDuplicates(list(TASK_KEY))
    )
