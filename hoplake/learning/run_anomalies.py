"""Threshold-free anomaly ranking of runs against their feed's baseline.

A run is one feed on one date. Its signals are centered on the feed's medians and scaled by the
feed's dispersion. The score is the Mahalanobis distance under the covariance of all runs, so
correlated signals such as volume and duration are not double-counted, while a slow run with
normal volume scores high.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplake.functions.clock import to_seconds
from hoplake.operators.numbering import with_row_numbers
from hoplake.operators.skew import lookup_join
from hoplake.operators.task_log import (
    duration_micros,
    is_failed,
    is_gold_success,
    is_successful,
)
from hoplake.schema import TRY_KEY
from hoplake.scratch import materialize

TASKS = ("extract", "silver", "gold")
SIGNALS = ("volume", *(f"{task}_time" for task in TASKS), "failed_tries", "unfinished")

# Shrink each feed's variance toward the pooled variance with a prior weight of this many runs,
# so that a short or constant history does not make minor deviations look anomalous.
_PRIOR_RUNS = 10

# Variance floor for constant signals.
_VARIANCE_EPSILON = 1e-12

_SCORE_SCALE = 10**9
_TIE_BREAKER_BITS = 22


def rank_runs(task_runs: DataFrame) -> DataFrame:
    """Return each run's ``score``, 1-based ``rank`` and top contributor (``main_signal``)."""
    deviations = materialize(
        _center_on_feed_median(_compute_run_signals(task_runs)), "deviations"
    )
    standardized = _standardize(deviations)
    precision = _precision_matrix(standardized)
    contributions = {
        name: F.col(name)
        * sum(F.col(other) * weight for other, weight in zip(SIGNALS, weights))
        for name, weights in zip(SIGNALS, precision.tolist())
    }
    top_signal = F.greatest(
        *(
            F.struct(contributions[name].alias("share"), F.lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    scored = standardized.select(
        "feed_id",
        "run_date",
        F.sqrt(F.greatest(sum(contributions.values()), F.lit(0.0))).alias("score"),
        top_signal["name"].alias("main_signal"),
    )
    scored = materialize(scored.withColumn("order", _rank_sort_key()), "scores")
    return with_row_numbers(scored, [], "order", "rank").select(
        "feed_id", "run_date", "rank", "score", "main_signal"
    )


def _compute_run_signals(task_runs: DataFrame) -> DataFrame:
    """Aggregate signals per run, with log durations mean-centered by task and worker pool."""
    log_seconds = F.when(is_successful(), F.log1p(to_seconds(duration_micros())))
    attempts = task_runs.select(
        *TRY_KEY, "status", "worker_pool", "rows_in", log_seconds.alias("log_seconds")
    ).distinct()
    pool_keys = ["task", "worker_pool"]
    pool_means = attempts.groupBy(*pool_keys).agg(
        F.avg("log_seconds").alias("pool_mean")
    )
    attempts = lookup_join(attempts, pool_means, pool_keys, spread_by="feed_id")
    task = F.col("task")
    centered_time = F.col("log_seconds") - F.col("pool_mean")
    return attempts.groupBy("feed_id", "run_date").agg(
        F.log1p(F.max(F.when(is_successful(), F.col("rows_in")))).alias("volume"),
        *(
            F.max(F.when(task == name, centered_time)).alias(f"{name}_time")
            for name in TASKS
        ),
        F.count_if(is_failed()).cast("double").alias("failed_tries"),
        (~F.bool_or(is_gold_success())).cast("double").alias("unfinished"),
    )


def _center_on_feed_median(runs: DataFrame) -> DataFrame:
    """Subtract the feed median from each signal, using 0 for nulls. A feed has one row per date."""
    window = Window.partitionBy("feed_id")
    return runs.withColumns(
        {
            name: F.coalesce(F.col(name) - F.median(name).over(window), F.lit(0.0))
            for name in SIGNALS
        }
    )


def _standardize(deviations: DataFrame) -> DataFrame:
    window = Window.partitionBy("feed_id")
    pooled_var = deviations.agg(
        *(F.avg(F.col(name) ** 2).alias(name) for name in SIGNALS)
    ).first()

    def estimate_stddev(name: str) -> Column:
        prior = _PRIOR_RUNS * max(pooled_var[name] or 0.0, _VARIANCE_EPSILON)
        sum_squares = F.sum(F.col(name) ** 2).over(window)
        return F.sqrt((sum_squares + prior) / (F.count("*").over(window) + _PRIOR_RUNS))

    return deviations.withColumns(
        {name: F.col(name) / estimate_stddev(name) for name in SIGNALS}
    )


def _precision_matrix(standardized: DataFrame) -> np.ndarray:
    """Return the pseudo-inverse of the signal covariance matrix about the feed medians."""
    moments = standardized.agg(
        *(F.avg(F.col(a) * F.col(b)) for a in SIGNALS for b in SIGNALS)
    )
    covariance = np.array([value or 0.0 for value in moments.first()]).reshape(
        len(SIGNALS), -1
    )
    return np.linalg.pinv(covariance, rcond=1e-9, hermitian=True)


def _rank_sort_key() -> Column:
    """Build an integer key for descending score order. Salted low bits avoid skew from ties."""
    quantized = (F.log1p("score") * _SCORE_SCALE).cast("long")
    return F.pmod(F.hash("feed_id", "run_date"), 2**_TIE_BREAKER_BITS) - F.shiftleft(
        quantized, _TIE_BREAKER_BITS
    )
