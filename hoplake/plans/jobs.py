"""Scheduler entry points that take a base path and a run date and return reports.

The run date defaults to today. A job raises ``StepFailedError`` if a step fails, and returns
normally if there was nothing to do. A ``source`` is the live service or its logged responses.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.errors import StepFailedError, ThresholdError
from hoplake.operators.quality import check_layer_sizes
from hoplake.plans.bronze import count_received_records
from hoplake.plans.chain import (
    Step,
    bronze_step_from_responses,
    bronze_step_from_service,
    run_layers,
)
from hoplake.plans.export import export_layers
from hoplake.plans.gold import build_gold
from hoplake.plans.metrics import log_run
from hoplake.plans.refresh import load_landing_days
from hoplake.plans.reports import StepReport, raise_on_failure
from hoplake.plans.silver import (
    BronzeSource,
    build_silver,
    find_source,
    silver_from_records,
)
from hoplake.schema import LAYERS
from hoplake.sources.lake import Lake
from hoplake.sources.paged_fetch import LiveFeeds
from hoplake.sources.tables import create_small_df


def parse_run_date(value: date | str | None) -> date:
    """Convert a date, datetime or YYYY-MM-DD string to a date, defaulting to today for None."""
    if value is None:
        return date.today()
    if isinstance(value, datetime):
        return value.date()
    return date.fromisoformat(value) if isinstance(value, str) else value


def run_extract(
    spark: SparkSession,
    base: str,
    source: LiveFeeds | DataFrame,
    run_date: date | str | None = None,
    strict: bool = False,
) -> list[StepReport]:
    """Overwrite a date's bronze with its valid fetches. If ``strict``, every feed must succeed."""
    step = _make_bronze_step(Lake(spark, base), source, strict)
    return raise_on_failure(step([parse_run_date(run_date)]))


def run_silver(
    spark: SparkSession,
    base: str,
    run_date: date | str | None = None,
    bronze: BronzeSource | None = None,
) -> list[StepReport]:
    """Rebuild silver for a date from ``bronze``, defaulting to the first source with that date."""
    lake = Lake(spark, base)
    day = parse_run_date(run_date)
    return raise_on_failure(build_silver(lake, [day], bronze or find_source(lake, day)))


def run_gold(
    spark: SparkSession, base: str, run_date: date | str | None = None
) -> list[StepReport]:
    """Rebuild gold for a date from stored silver."""
    return raise_on_failure(build_gold(Lake(spark, base), [parse_run_date(run_date)]))


def run_daily(
    spark: SparkSession,
    base: str,
    source: LiveFeeds | DataFrame,
    run_date: date | str | None = None,
    strict: bool = False,
    resume: bool = False,
) -> list[StepReport]:
    """Run the pipeline from ingestion to gold for a date and log each step's metrics."""
    lake = Lake(spark, base)
    days = [parse_run_date(run_date)]
    try:
        reports = run_layers(
            lake, days, _make_bronze_step(lake, source, strict), resume=resume
        )
    except StepFailedError as error:
        log_run(lake, error.reports, count_received_records(lake, days))
        raise
    log_run(lake, reports, count_received_records(lake, days))
    return raise_on_failure(reports)


def run_load(
    spark: SparkSession, base: str, records: DataFrame, keep: int = 2
) -> list[str]:
    """Publish one silver version per landing day, retaining the last ``keep`` per run date.

    Returns directories written by earlier runs that no retained version references.
    """
    lake = Lake(spark, base)
    load_landing_days(lake, records)
    return lake.silver.expire(keep)


def run_export(
    spark: SparkSession,
    base: str,
    records: DataFrame,
    run_date: date | str | None = None,
) -> None:
    """Export a date's three layers to unversioned directories in ``base`` for external readers."""
    day = parse_run_date(run_date)
    export_layers(spark, base, records.filter(F.col("run_date") == day), [day])


def run_backfill(
    spark: SparkSession,
    base: str,
    records: DataFrame,
    start: date | str,
    end: date | str,
) -> list[StepReport]:
    """Backfill silver from ``start`` through ``end`` in one job, skipping days with no records."""
    start, end = parse_run_date(start), parse_run_date(end)
    days = [start + timedelta(days=n) for n in range((end - start).days + 1)]
    in_range = records.filter(F.col("run_date").between(start, end))
    return silver_from_records(Lake(spark, base), in_range, days)


def run_check(
    spark: SparkSession,
    base: str,
    thresholds: DataFrame,
    run_date: date | str | None = None,
) -> DataFrame:
    """Return a date's failed minimum row count checks, or raise if any of them is critical."""
    lake = Lake(spark, base)
    day = parse_run_date(run_date)
    counts = (
        {"layer": name, "n_rows": lake.layer(name).read([day]).count()}
        for name in LAYERS
    )
    sizes = create_small_df(spark, counts, "layer STRING, n_rows BIGINT")
    results = check_layer_sizes(sizes.withColumn("run_date", F.lit(day)), thresholds)
    violations = results.filter(~F.col("passed"))
    if (
        rule := violations.filter(F.col("severity") == "critical")
        .orderBy("rule_id")
        .first()
    ):
        raise ThresholdError(
            f"{rule.layer} has {rule.n_rows} of {rule.min_rows} rows for {day}"
        )
    return violations


def _make_bronze_step(lake: Lake, source: LiveFeeds | DataFrame, strict: bool) -> Step:
    if isinstance(source, LiveFeeds):
        return bronze_step_from_service(lake, source, strict)
    return bronze_step_from_responses(lake, source, strict)
