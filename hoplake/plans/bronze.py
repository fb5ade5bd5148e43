"""Ingest paginated responses, decoded records or JSON array files into the bronze layer."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.functions.documents import to_json_line
from hoplake.operators import paging
from hoplake.operators.array_files import is_corrupt, split_verdicts_and_records
from hoplake.operators.validation import invalid_records, valid_records
from hoplake.plans.reports import Outcome, StepReport, store_layer
from hoplake.schema import (
    ARRIVAL_ORDER,
    ARRIVAL_TIMES,
    DELIVERY_KEY,
    FETCH_KEY,
    INPUT_SCHEMAS,
)
from hoplake.scratch import workspace
from hoplake.sources.dated_table import DatedTable
from hoplake.sources.lake import Lake


def fetch_validation_table(lake: Lake) -> DatedTable:
    """Return the table of fetch validation results and rejection reasons for each date's last run."""
    return lake.table(
        "audit/fetch_verdicts",
        "run_date DATE, feed_id BIGINT, attempt INT, status STRING, n_records BIGINT, "
        "first_bad_record BIGINT, stored BOOLEAN, failure STRING",
    )


def quarantine_table(lake: Lake) -> DatedTable:
    """Return the table of invalid records in full, with their delivery position and missing fields."""
    schema = (
        f"{INPUT_SCHEMAS['raw_breweries']}, record_no BIGINT, missing_fields STRING"
    )
    return lake.table("quarantine/records", schema)


def file_validation_table(lake: Lake) -> DatedTable:
    """Return the table of array file validation results for each date's last run."""
    return lake.table(
        "audit/file_verdicts", "run_date DATE, file STRING, verdict STRING"
    )


def extract(
    lake: Lake, responses: DataFrame, dates: Iterable[date] = (), strict: bool = False
) -> list[StepReport]:
    """Write each feed's latest fully valid fetch. Dates without one keep their existing data.

    All fetches are validated before any records are written. With ``strict``, raise without
    writing any records if a feed has a failed or invalid fetch and no valid one.
    """
    pages = paging.build_page_index(responses)
    audit_table = fetch_validation_table(lake)
    fetches = audit_table.read(audit_table.replace(paging.validate_fetches(pages)))
    accepted = fetches.filter("stored")
    if strict:
        paging.require_valid_fetches(
            fetches.join(accepted, list(DELIVERY_KEY), "left_anti")
        )
    error_message = F.format_string(
        "feed %d, attempt %d: %s", "feed_id", "attempt", "failure"
    )
    errors_by_date = _summarize_errors_by_date(
        fetches.withColumn(
            "problem", F.when(F.col("failure").isNotNull(), error_message)
        )
    )
    records = paging.extract_page_records(
        responses, pages.join(accepted, list(FETCH_KEY), "left_semi")
    )

    reports = []
    for report in _store_raw_json(lake, records, [*dates, *errors_by_date]):
        detail = errors_by_date.get(report.run_date)
        all_rejected = detail is not None and report.outcome is Outcome.EMPTY
        outcome = Outcome.FAILED if all_rejected else report.outcome
        reports.append(replace(report, outcome=outcome, detail=detail))
    return reports


def store_records(
    lake: Lake, records: DataFrame, dates: Iterable[date] = ()
) -> list[StepReport]:
    """Write decoded records to bronze as is, with all columns and no validation."""
    metadata_cols = [
        name for name in records.columns if name in (*ARRIVAL_ORDER, *ARRIVAL_TIMES)
    ]
    payload_cols = records.drop("run_date", *metadata_cols).columns
    lines = records.select(
        "run_date", *metadata_cols, F.struct(*payload_cols).alias("record")
    )
    return store_layer("bronze", lake.bronze.gzipped(), lines, dates)


def store_or_quarantine(lake: Lake, records: DataFrame) -> list[StepReport]:
    """Write each record to bronze if it is valid, or to quarantine otherwise."""
    quarantine = quarantine_table(lake)
    quarantined_dates = quarantine.replace(invalid_records(records))
    reports = store_records(lake, valid_records(records), quarantined_dates)
    # If a date is now all valid or all invalid, remove its stale data from the other table.
    quarantine.withdraw(
        report.run_date
        for report in reports
        if report.run_date not in quarantined_dates
    )
    lake.bronze.withdraw(
        report.run_date for report in reports if report.outcome is Outcome.EMPTY
    )
    return reports


def count_received_records(lake: Lake, dates: Iterable[date]) -> dict[date, int]:
    """Count the records received in each date's last run, including those in rejected fetches."""
    fetches = fetch_validation_table(lake).read(dates)
    return dict(fetches.groupBy("run_date").sum("n_records").collect())


def validate_and_parse_array_files(
    lake: Lake, files: DataFrame, as_text: bool = False
) -> tuple[DataFrame, dict[date, str | None]]:
    """Write file validation results. Return records from valid files and per-date error summaries."""
    results, records = split_verdicts_and_records(files, as_text)
    file_cols = (
        F.col(name) for name in ("file_id", "source_file") if name in files.columns
    )
    audit_table = file_validation_table(lake)
    results = results.select(
        "run_date", F.concat_ws(" at ", *file_cols).alias("file"), "verdict"
    )
    error_message = F.when(
        is_corrupt(), F.format_string("file %s: %s", "file", "verdict")
    )
    stored_results = audit_table.read(audit_table.replace(results))
    return records, _summarize_errors_by_date(
        stored_results.withColumn("problem", error_message)
    )


def convert_array_files(lake: Lake, files: DataFrame) -> list[StepReport]:
    """Write JSON array files to bronze as JSON Lines, skipping and reporting corrupt files."""
    with workspace(lake.spark):
        records, errors_by_date = validate_and_parse_array_files(
            lake, files, as_text=True
        )
        reports = _store_raw_json(lake, records, errors_by_date)
    return [
        replace(report, detail=errors_by_date[report.run_date]) for report in reports
    ]


def to_bronze_lines(records: DataFrame) -> DataFrame:
    """Wrap each raw JSON ``record`` and its metadata in a bronze ``line`` without parsing it."""
    metadata_cols = records.drop("run_date", "record").columns
    return records.select(
        "run_date", to_json_line(metadata_cols, F.col("record")).alias("line")
    )


def _store_raw_json(
    lake: Lake, records: DataFrame, dates: Iterable[date]
) -> list[StepReport]:
    return store_layer(
        "bronze", lake.bronze.as_lines(), to_bronze_lines(records), dates
    )


def _summarize_errors_by_date(df: DataFrame) -> dict[date, str | None]:
    """Map each date to one ``problem`` message plus a count of the rest, or None if it has none."""
    n_remaining = F.count("problem") - 1
    suffix = F.when(
        n_remaining > 0, F.format_string(" (and %d more)", n_remaining)
    ).otherwise("")
    return dict(
        df.groupBy("run_date").agg(F.concat(F.min("problem"), suffix)).collect()
    )
