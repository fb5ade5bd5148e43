"""Task concurrency per worker pool, computed with a sweep line over start and end events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.clock import MICROS_PER_HOUR, to_seconds
from hoplake.operators.numbering import with_prefix_sums
from hoplake.schema import TRY_KEY

_POOL_HOUR_KEY = ("worker_pool", "hour")


def compute_hourly_load(task_runs: DataFrame) -> DataFrame:
    """Compute the try count, peak concurrency, work time and busy time per pool and UTC hour.

    A task try covers the half-open interval [start, end). Intervals are split at hour boundaries
    so each hour is processed independently. The running count uses blockwise prefix sums, so it
    scales to pools of any size.
    """
    start = F.unix_micros("started_at")
    end = F.unix_micros("ended_at")
    hour = F.col("hour")
    tries = task_runs.select(*TRY_KEY, "worker_pool", "started_at", "ended_at").filter(
        end > start
    )
    hours = F.sequence(
        _truncate_to_hour(start), _truncate_to_hour(end - 1), F.lit(MICROS_PER_HOUR)
    )
    endpoints = (
        F.greatest(start, hour),
        F.lit(1),
        F.least(end, hour + MICROS_PER_HOUR),
        F.lit(-1),
    )
    events = (
        tries.distinct()
        .withColumn("hour", F.explode(hours))
        .select(*_POOL_HOUR_KEY, F.stack(F.lit(2), *endpoints).alias("at", "step"))
        .groupBy(*_POOL_HOUR_KEY, "at")
        .agg(
            F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("started")
        )
    )
    cumulative = with_prefix_sums(events, _POOL_HOUR_KEY, "at", before=F.col("step"))
    concurrency = F.col("before") + F.col("step")
    offset = F.col("at") - hour
    # Summed over an hour, these give the total try duration and the time with any try running.
    work_micros = -offset * F.col("step")
    busy_micros = offset * (
        (concurrency == 0).cast("int") - (F.col("before") == 0).cast("int")
    )
    return cumulative.groupBy(
        "worker_pool", F.timestamp_micros(hour).alias("hour_start")
    ).agg(
        F.sum("started").alias("n_tries"),
        F.max(concurrency).alias("peak_running"),
        F.timestamp_micros(F.min(F.struct(-concurrency, "at"))["at"]).alias("peak_at"),
        to_seconds(F.sum(work_micros)).alias("work_seconds"),
        to_seconds(F.sum(busy_micros)).alias("busy_seconds"),
    )


def _truncate_to_hour(micros: Column) -> Column:
    return micros - F.pmod(micros, MICROS_PER_HOUR)
