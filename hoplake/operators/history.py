"""Change tracking across daily silver snapshots.

Silver has one row per id and run date, so a window over a non-null id holds at most one row per
day. Each report therefore needs one shuffle by id and no self-join between snapshots.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hoplake.functions.records import differing_fields, is_missing
from hoplake.operators.run_calendar import build_run_calendar
from hoplake.schema import RECORD_FIELDS

TRACKED_FIELDS = ("name", "brewery_type", "state_province")


def change_feed(silver: DataFrame) -> DataFrame:
    """Return ids added, removed or changed since the previous run date, with the changed fields."""
    fields = [field for field in RECORD_FIELDS if field != "id"]
    run_date, previous_date, next_date = map(
        F.col, ("run_date", "previous_date", "next_date")
    )
    compared = (
        _join_run_calendar(silver)
        .withColumns(
            {
                "before": F.lag(F.struct(*fields)).over(_id_window()),
                "was_listed": F.lag(run_date)
                .over(_id_window())
                .eqNullSafe(previous_date),
                "stays_listed": F.lead(run_date)
                .over(_id_window())
                .eqNullSafe(next_date),
            }
        )
        .withColumn("differences", differing_fields(F.col("before"), fields))
    )
    # Each row can emit an event for its own run date, plus a removal if its id is absent next run.
    is_changed = previous_date.isNotNull() & (F.col("differences") != "")
    current_event = F.struct(
        run_date,
        previous_date,
        F.when(~F.col("was_listed"), "added")
        .when(is_changed, "changed")
        .alias("change"),
        F.when(F.col("was_listed"), F.col("differences")).alias("changed_fields"),
    )
    removal_event = F.struct(
        next_date.alias("run_date"),
        run_date.alias("previous_date"),
        F.when(~F.col("stays_listed"), "removed").alias("change"),
        F.lit(None).cast("string").alias("changed_fields"),
    )
    return (
        compared.select("id", F.inline(F.array(current_event, removal_event)))
        .filter(F.col("change").isNotNull())
        .select("run_date", "id", "previous_date", "change", "changed_fields")
    )


def validity_periods(silver: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per id and streak of runs with equal ``TRACKED_FIELDS``.

    ``valid_to`` is the first run date after the period, or null if the period is still open.
    """
    tracked = F.struct(*TRACKED_FIELDS)
    is_consecutive = F.lag("day_no").over(_id_window()) + 1 == F.col("day_no")
    is_unchanged = F.lag(tracked).over(_id_window()) == tracked
    return (
        _join_run_calendar(silver)
        .withColumn("starts", F.when(is_consecutive & is_unchanged, 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(_id_window()).cast("int"))
        .groupBy("id", "version", *TRACKED_FIELDS)
        .agg(
            F.min("run_date").alias("valid_from"),
            F.max_by("next_date", "run_date").alias("valid_to"),
        )
    )


def type_changes(silver: DataFrame) -> DataFrame:
    """Count transitions between brewery types, per run date and location."""
    typed = silver.filter(F.col("id").isNotNull() & ~is_missing(F.col("brewery_type")))
    return (
        typed.withColumn("from_type", F.lag("brewery_type").over(_id_window()))
        .filter(F.col("from_type") != F.col("brewery_type"))
        .groupBy(
            "run_date",
            "state_province",
            "from_type",
            F.col("brewery_type").alias("to_type"),
        )
        .agg(F.count("*").alias("n_breweries"))
    )


def absences(silver: DataFrame) -> DataFrame:
    """Return ids absent between their first and last run dates, with absence and gap counts."""
    skipped_runs = F.col("day_no") - F.lag("day_no").over(_id_window()) - 1
    return (
        _join_run_calendar(silver)
        .withColumn("skipped", skipped_runs)
        .groupBy("id")
        .agg(
            F.min("run_date").alias("first_seen"),
            F.max("run_date").alias("last_seen"),
            F.count("*").alias("n_present"),
            F.sum("skipped").alias("n_absent"),
            F.count_if(F.col("skipped") > 0).alias("n_gaps"),
        )
        .filter(F.col("n_absent") > 0)
    )


def _id_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy("run_date")


def _join_run_calendar(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("id").isNotNull()).join(
        build_run_calendar(silver), "run_date"
    )
