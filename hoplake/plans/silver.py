"""Build silver: Parquet partitioned by run date and location, deduplicated by id per date."""

import time
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from enum import StrEnum
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.errors import LakeError
from hoplake.operators.key_filter import MAYBE_MATCH_COLUMN, split_possible_matches
from hoplake.operators.run_calendar import collect_run_dates
from hoplake.operators.silver import (
    pack_extra_fields,
    to_silver_parts,
    to_silver,
    unpack_records,
)
from hoplake.operators.skew import null_safe_join, lookup_join
from hoplake.plans.bronze import validate_and_parse_array_files
from hoplake.plans.reports import StepReport, report_failures, sort_by_date, store_layer
from hoplake.schema import (
    ARRIVAL_ORDER,
    DELIVERY_KEY,
    FETCH_KEY,
    GOLD_KEY,
    SILVER_KEY,
    UNKNOWN_LOCATION,
)
from hoplake.scratch import materialize, workspace
from hoplake.session import temporary_settings
from hoplake.sources.dated_table import DatedTable
from hoplake.sources.lake import Lake

SourceResolver = Callable[[date], str | None] | None

# Minimum rows per date for a single-date task to justify writing one file per location.
LARGE_DATE_ROWS = 100_000
_ROWS_PER_TASK = 400_000
_MAX_TASKS = 2**20


class BronzeSource(StrEnum):
    """Bronze storage formats, ordered from most to least thoroughly validated."""

    RECORDS = "records"
    FILES = "files"
    STREAM = "stream"


@dataclass(frozen=True)
class SilverChange:
    """Rows ``removed`` and ``added`` by a merge, relative to the ``based_on`` versions.

    ``without_id`` holds the retained rows with a null id, at most one per date.
    """

    dates: list[date]
    based_on: dict[date, str]
    removed: DataFrame
    added: DataFrame
    without_id: DataFrame


def find_source(lake: Lake, run_date: date) -> BronzeSource:
    """Return the first bronze source that contains ``run_date``. Sources are never combined."""
    available = (
        source for source in BronzeSource if _stored_dates(lake, source, [run_date])
    )
    return next(available, BronzeSource.RECORDS)


def build_silver(
    lake: Lake, dates: Iterable[date], source: BronzeSource = BronzeSource.RECORDS
) -> list[StepReport]:
    """Build silver for ``dates`` from one bronze source: records, array files or streamed pages.

    For files and streamed fetches, only the latest per feed is used. A date fails and keeps its
    existing silver if it is missing from the source or one of its current files is corrupt.
    """
    dates = list(dates)
    available_dates = _stored_dates(lake, source, dates)
    failures = report_failures(
        "silver",
        {day: "bronze is missing" for day in dates if day not in available_dates},
    )
    if not available_dates:
        return failures
    if source == BronzeSource.FILES:
        reports = silver_from_files(
            lake, lake.array_files.read(available_dates), available_dates
        )
    elif source == BronzeSource.STREAM:
        bronze = _filter_latest_attempts(lake.streamed_bronze.read(available_dates))
        reports = silver_from_records(lake, unpack_records(bronze), available_dates)
    else:
        labels = lake.labels("bronze", available_dates)
        versions = lake.bronze.versions(available_dates)
        row_counts = {
            day: sum(part.rows for part in versions[day].parts)
            for day in available_dates
        }
        reports = silver_from_stored(
            lake,
            lambda days: unpack_records(lake.bronze.read(days)),
            row_counts,
            labels.get,
        )
    return sort_by_date(reports + failures)


def silver_from_files(
    lake: Lake, files: DataFrame, dates: Iterable[date] = ()
) -> list[StepReport]:
    """Build silver from a DataFrame of array files. A corrupt file fails only its own date."""
    with workspace(lake.spark):
        records, errors = validate_and_parse_array_files(lake, files)
        failure_reasons = {day: error for day, error in errors.items() if error}
        valid_dates = [day for day in {*errors, *dates} if day not in failure_reasons]
        records = unpack_records(records.filter(F.col("run_date").isin(valid_dates)))
        reports = silver_from_records(lake, records, valid_dates)
    return sort_by_date(reports + report_failures("silver", failure_reasons))


def silver_from_records(
    lake: Lake,
    records: DataFrame,
    dates: Iterable[date] = (),
    source_of: SourceResolver = None,
) -> list[StepReport]:
    """Build silver from decoded records, reporting any of ``dates`` with no records as empty."""
    return _write_silver(lake.silver.built_from(source_of), records, dates)


def silver_from_stored(
    lake: Lake,
    reader: Callable[[list[date]], DataFrame],
    row_counts: Mapping[date, int],
    source_of: SourceResolver = None,
) -> list[StepReport]:
    """Like ``silver_from_records``, but ``reader`` loads each date without scanning the others.

    ``row_counts`` maps each date to its record count. Large dates are written by the tasks that
    read them, one file per task and location, so only records with duplicate ids are shuffled.
    """
    dates = list(row_counts)
    if sum(row_counts.values()) < LARGE_DATE_ROWS * len(dates):
        return silver_from_records(lake, reader(dates), dates, source_of)
    task_counts = {
        day: min(n // _ROWS_PER_TASK + 1, _MAX_TASKS) for day, n in row_counts.items()
    }
    records = reduce(
        DataFrame.union, (reader([day]).coalesce(n) for day, n in task_counts.items())
    )
    # Spark would otherwise run a union of single-partition DataFrames as one task.
    with temporary_settings(lake.spark, {"spark.sql.unionOutputPartitioning": "false"}):
        return _write_silver(
            lake.silver.built_from(source_of).as_partitioned(), records, dates
        )


def merge_into_silver(
    lake: Lake, records: DataFrame, source_of: SourceResolver = None
) -> SilverChange:
    """Upsert decoded records into a new silver version per date, keeping the earliest row per id.

    Only keys and brewery types are read from existing rows. New ids are appended as new files,
    and a location partition is rewritten only if one of its rows is replaced. The returned change
    is readable until the caller's ``workspace`` exits.
    """
    dates = collect_run_dates(records)
    versions = lake.silver.versions(dates)
    if external_dates := lake.external_silver.dates(set(dates).difference(versions)):
        raise LakeError(
            f"Silver of {external_dates[0]} is another tool's. Rebuild it from bronze first."
        )
    # An unversioned directory may have been overwritten without detection.
    base_versions = lake.labels(
        "silver", [day for day, version in versions.items() if version.number]
    )

    existing = lake.silver.read(dates)
    arrival_order = F.struct(*ARRIVAL_ORDER)
    incoming = materialize(to_silver(pack_extra_fields(records)), "arrivals")
    incoming = existing.limit(0).unionByName(incoming, allowMissingColumns=True)
    incoming_keys = incoming.select(*SILVER_KEY, arrival_order.alias("challenger"))
    flagged = split_possible_matches(existing, incoming_keys, SILVER_KEY).marked
    candidates = flagged.filter(F.col(MAYBE_MATCH_COLUMN) | F.col("id").isNull())
    joined = null_safe_join(candidates, incoming_keys.hint("merge"), SILVER_KEY, "left")
    is_replaced = (
        (F.col("challenger") < arrival_order).eqNullSafe(True).alias("displaced")
    )
    existing_keys = materialize(joined.select("id", *GOLD_KEY, is_replaced), "holders")
    removed = existing_keys.filter("displaced")
    retained = existing_keys.filter("not displaced")
    added = null_safe_join(incoming, retained.select(*SILVER_KEY), SILVER_KEY, "anti")
    lake.silver.built_from(source_of).update(
        removed, added, SILVER_KEY, dates, spared=retained
    )
    return SilverChange(
        dates, base_versions, removed, added, retained.filter(F.col("id").isNull())
    )


def _write_silver(
    table: DatedTable, records: DataFrame, dates: Iterable[date]
) -> list[StepReport]:
    location = F.col("state_province")
    start_time = time.monotonic()
    with workspace(table.spark):
        unique, deduplicated = to_silver_parts(pack_extra_fields(records))
        reports = store_layer(
            "silver",
            table,
            unique.unionByName(
                deduplicated if table.rebalance else table.by_folder(deduplicated)
            ),
            dates,
            null_location_rows=location.isNull(),
            unknown_location_rows=location == UNKNOWN_LOCATION,
        )
    # Include duplicate detection in the step's duration.
    seconds = time.monotonic() - start_time
    return [
        replace(report, seconds=seconds) if report.rows else report
        for report in reports
    ]


def _stored_dates(lake: Lake, source: BronzeSource, dates: list[date]) -> list[date]:
    stores = dict(
        zip(BronzeSource, (lake.bronze, lake.array_files, lake.streamed_bronze))
    )
    return stores[source].dates(dates)


def _filter_latest_attempts(streamed: DataFrame) -> DataFrame:
    latest_attempts = streamed.groupBy(*DELIVERY_KEY).agg(
        F.max("attempt").alias("attempt")
    )
    return lookup_join(
        streamed, latest_attempts, FETCH_KEY, spread_by="page", how="left_semi"
    )
