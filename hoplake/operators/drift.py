"""Detect drift in the distribution of a field's values across run dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.operators.run_calendar import count_rows_by_date
from hoplake.sources.tables import create_small_df

DRIFT_FIELDS = ("brewery_type", "state_province", "country")


def distribution_drift(
    records: DataFrame,
    fields: Sequence[str] = DRIFT_FIELDS,
    baseline_dates: int = 7,
    max_distance: float = 0.05,
) -> DataFrame:
    """Compare each field's distribution with a trailing baseline, for every run date but the first.

    ``distance`` is the total variation distance, and ``top_value`` is the value whose share changed
    most, with ties broken by the lowest value. Shifts are compared as exact fractions. Null and ''
    count as values.
    """
    row_counts = count_rows_by_date(records)
    dates, calendar_rows = list(row_counts), []
    for index, run_date in enumerate(dates[1:], 1):
        baseline = dates[max(index - baseline_dates, 0) : index]
        baseline_total = sum(map(row_counts.get, baseline))
        totals = {
            "compared": run_date,
            "now_total": row_counts[run_date],
            "then_total": baseline_total,
        }
        calendar_rows += (
            {"run_date": source_date} | totals for source_date in (*baseline, run_date)
        )
    # The calendar has only a few rows per run date, regardless of table size.
    calendar = create_small_df(
        records.sparkSession,
        calendar_rows,
        "run_date DATE, compared DATE, now_total LONG, then_total LONG",
    )

    grouped = records.unpivot("run_date", list(fields), "field", "value").groupBy(
        "run_date", "field", "value"
    )
    is_current = F.col("run_date") == F.col("compared")
    current_count, baseline_count = (
        F.sum(F.when(condition, F.col("count")).otherwise(0)).cast("decimal(16)")
        for condition in (is_current, ~is_current)
    )
    shifts = (
        grouped.count()
        .join(F.broadcast(calendar), "run_date")
        .groupBy("compared", "field", "value", "now_total", "then_total")
        .agg(
            (
                current_count * F.col("then_total")
                - baseline_count * F.col("now_total")
            ).alias("shift"),
            (F.col("now_total").cast("double") * F.col("then_total")).alias("whole"),
            (baseline_count == 0).alias("is_new"),
        )
    )
    largest_shift = F.min(F.struct(-F.abs("shift"), "value", "shift"))
    distance = F.sum(F.abs("shift")).cast("double") / (2 * F.max("whole"))
    return shifts.groupBy(F.col("compared").alias("run_date"), "field").agg(
        distance.alias("distance"),
        (distance > max_distance).alias("drifted"),
        F.count_if("is_new").alias("n_new_values"),
        largest_shift["value"].alias("top_value"),
        (largest_shift["shift"].cast("double") / F.max("whole")).alias("top_shift"),
    )
