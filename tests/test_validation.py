"""Tests for required-field validation of parsed records and quarantining of invalid records."""

import gzip
import json
from datetime import datetime
from pathlib import Path

import pytest
from hoplake.plans import bronze
from tests.comparing import to_sorted_rows
from tests.rows import (
    MONDAY,
    TUESDAY,
    make_timestamp,
    bronze_file,
    make_listing,
    make_record,
)


def test_each_record_is_in_either_bronze_or_quarantine_across_reruns(lake, table):
    def store_and_read(*records) -> tuple:
        bronze.store_or_quarantine(lake, table("raw_breweries", records))
        quarantine_df = bronze.quarantine_table(lake).read()
        valid_rows = to_sorted_rows(lake.bronze.read().select("record_id"))
        return valid_rows, to_sorted_rows(
            quarantine_df.select("record_id", "city", "missing_fields")
        )

    assert store_and_read(
        make_record(1, "a"), make_record(2, "", TUESDAY, city="Ys")
    ) == ([(1,)], [(2, "Ys", "id")])
    assert store_and_read(
        make_record(1, "a", name=""), make_record(2, "b", TUESDAY)
    ) == ([(2,)], [(1, None, "name")])


def test_bronze_json_preserves_null_fields_and_timestamp_precision(lake, table):
    landed_at = make_timestamp(MONDAY, microseconds=1)
    records_df = table(
        "raw_breweries", [make_record(1, "01", city="", landed_at=landed_at)]
    )
    bronze.store_records(lake, records_df)
    (part_file,) = Path(lake.bronze.folder(MONDAY)).glob("part-*")
    stored_row = json.loads(gzip.decompress(part_file.read_bytes()).decode("utf-8"))
    assert [stored_row["record"][field] for field in ("id", "city", "phone")] == [
        "01",
        "",
        None,
    ]
    assert datetime.fromisoformat(stored_row["landed_at"]) == landed_at


def test_array_file_conversion_reports_skipped_files(lake, table):
    # The truncated file is synthetic test data.
    files = [bronze_file(1, [make_listing("a")]), bronze_file(2, "[{", feed_id=2)]
    (report,) = bronze.convert_array_files(lake, table("bronze_files", files))
    assert (report.rows, report.detail) == (1, "file 2: not_json")
    validation_df = bronze.file_validation_table(lake).read().select("file", "verdict")
    assert to_sorted_rows(validation_df) == [("1", "ok"), ("2", "not_json")]
