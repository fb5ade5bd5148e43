"""Refresh stored silver and gold when the input for an already processed date changes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.functions.clock import to_utc_date
from hoplake.operators.gold import compare_counts
from hoplake.plans.gold import build_gold, update_gold
from hoplake.plans.reports import StepReport, sort_by_date, written_dates
from hoplake.plans.silver import (
    merge_into_silver,
    silver_from_files,
    silver_from_stored,
)
from hoplake.scratch import materialize_partitions, workspace
from hoplake.sources.lake import Lake


def rebuild_from_files(lake: Lake, files: DataFrame) -> list[StepReport]:
    """Rebuild silver and gold from array files. Dates with empty or corrupt input are unchanged."""
    silver_reports = silver_from_files(lake, files)
    return sort_by_date(
        silver_reports + build_gold(lake, written_dates(silver_reports))
    )


def merge_late_records(lake: Lake, records: DataFrame) -> DataFrame:
    """Merge late-arriving ``records`` into silver and gold and return the changed gold counts.

    The merge is idempotent and only reads or writes the dates present in ``records``.
    """
    with workspace(lake.spark):
        change = merge_into_silver(lake, records)
        before = lake.gold.read(change.dates)
        update_gold(lake, change)
    comparison = compare_counts(before, lake.gold.read(change.dates))
    return comparison.filter(F.col("qtd_before") != F.col("qtd_after"))


def load_landing_days(lake: Lake, records: DataFrame) -> None:
    """Merge decoded records into silver in one batch per UTC day of ``landed_at``, earliest first.

    Each batch creates one version per run date, with the landing day as its source. Dates that
    already include the batch are skipped, so an interrupted load is safe to rerun. ``records``
    must contain only complete landing days.
    """
    landed = records.withColumn("landed_on", to_utc_date("landed_at").cast("string"))
    counts = landed.dropna(subset="landed_on").groupBy("run_date", "landed_on").count()
    counts_by_day = F.map_from_entries(F.collect_list(F.struct("landed_on", "count")))
    pending_batches: dict[str, dict[date, int]] = {}
    for run_date, row_counts in counts.groupBy("run_date").agg(counts_by_day).collect():
        loaded_days = {
            version.source for version in lake.silver.log(run_date).history()
        }
        for day in set(row_counts) - loaded_days:
            pending_batches.setdefault(day, {})[run_date] = row_counts[day]
    with workspace(lake.spark):
        pending_records = landed.filter(F.col("landed_on").isin(list(pending_batches)))
        for day, batch in materialize_partitions(
            pending_records, "landed_on", "run_date"
        ).items():
            _load_batch(lake, batch, pending_batches[day], day)


def _load_batch(
    lake: Lake, batch: DataFrame, row_counts: dict[date, int], source: str
) -> None:
    """Load the dates in ``row_counts``, merging into existing silver or building it if missing."""

    def read_batch(dates: list[date]) -> DataFrame:
        return batch.filter(F.col("run_date").isin(dates))

    dates = [day for day in row_counts if day]
    existing_dates = sorted(
        {*lake.silver.dates(dates), *lake.external_silver.dates(dates)}
    )
    if existing_dates:
        with workspace(lake.spark):
            merge_into_silver(lake, read_batch(existing_dates), lambda _: source)
    if new_date_counts := {
        day: row_counts[day] for day in dates if day not in existing_dates
    }:
        silver_from_stored(lake, read_batch, new_date_counts, lambda _: source)
