"""Source API health metrics: failed requests, pagination drift and late-arriving records."""

from http import HTTPStatus

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoplake.functions.clock import to_utc_date
from hoplake.functions.records import is_missing
from hoplake.operators.paging import FIRST_ERROR_STATUS
from hoplake.schema import DELIVERY_KEY, PAGE_KEY


def summarize_requests(responses: DataFrame) -> DataFrame:
    """Summarize distinct requests per run date: count, failures by type and latency of successes."""
    status = F.col("http_status")
    is_successful = status < FIRST_ERROR_STATUS
    is_throttled = status == HTTPStatus.TOO_MANY_REQUESTS.value
    latency_ms = F.when(is_successful, F.col("elapsed_ms"))
    return (
        responses.select(*PAGE_KEY, "http_status", "elapsed_ms")
        .distinct()
        .groupBy("run_date")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(status.isNull()).alias("n_no_connection"),
            F.count_if(is_throttled).alias("n_throttled"),
            F.count_if(~is_successful & ~is_throttled).alias("n_other_errors"),
            (1 - F.count_if(is_successful) / F.count("*")).alias("failure_share"),
            F.avg(latency_ms).alias("mean_ms"),
            F.max(latency_ms).alias("max_ms"),
        )
    )


def find_overlapping_pages(
    records: DataFrame, resend_threshold: float = 0.8
) -> DataFrame:
    """Find deliveries with duplicate ids and classify the likely ``cause``.

    The cause is 'resent' if at least ``resend_threshold`` of the ids are duplicated and their last
    occurrences form a separate block after the first ones. Otherwise it is 'shifted' if an id
    appears on adjacent pages: the directory changed during pagination, which can drop records as
    easily as duplicate them. All other cases are 'repeats'.
    """
    is_duplicate = F.col("first") < F.col("last")
    first_pos, last_pos = (
        F.when(is_duplicate, F.col(name).cast("double")) for name in ("first", "last")
    )
    # Compare blocks by mean and standard deviation so that a few outliers cannot mask a resend.
    has_two_blocks = F.avg(last_pos) - F.avg(first_pos) > F.stddev_pop(
        first_pos
    ) + F.stddev_pop(last_pos)
    is_resent = (F.count(first_pos) >= resend_threshold * F.count("*")) & has_two_blocks
    n_shifted = F.when(is_resent, 0).otherwise(F.count_if(F.col("pages_apart") == 1))
    cause = (
        F.when(is_resent, "resent").when(n_shifted > 0, "shifted").otherwise("repeats")
    )
    return (
        records.filter(~is_missing(F.col("id")))
        .groupBy(*DELIVERY_KEY, "id")
        .agg(
            F.min("record_id").alias("first"),
            F.max("record_id").alias("last"),
            (F.max("page").cast("long") - F.min("page")).alias("pages_apart"),
        )
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.count("*").alias("n_ids"),
            F.count(first_pos).alias("n_repeated"),
            n_shifted.alias("n_shifted"),
            cause.alias("cause"),
        )
        .filter(F.col("n_repeated") > 0)
    )


def compute_arrival_curve(records: DataFrame) -> DataFrame:
    """Compute the row count and cumulative fraction landed per run date and delay in UTC days."""
    days_late = F.greatest(F.datediff(to_utc_date("landed_at"), "run_date"), F.lit(0))
    daily_counts = records.groupBy("run_date", days_late.alias("days_late")).agg(
        F.count("*").alias("n_rows")
    )
    date_window = Window.partitionBy("run_date")
    running_total = F.sum("n_rows").over(date_window.orderBy("days_late"))
    return daily_counts.withColumn(
        "landed_share", running_total / F.sum("n_rows").over(date_window)
    )
