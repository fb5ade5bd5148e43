"""Tests for the bronze-to-silver job. The corrupt files are synthetic test data."""

from pathlib import Path

import pytest

from hoplake.errors import StepFailedError
from hoplake.plans.bronze import store_records
from hoplake.plans.jobs import run_backfill, run_silver
from hoplake.plans.silver import silver_from_records
from tests.comparing import to_sorted_rows
from tests.rows import (
    MONDAY,
    THURSDAY,
    TUESDAY,
    make_json_array_text,
    bronze_file,
    make_listing,
    make_record,
)


@pytest.fixture
def deliver(lake):
    """Write a JSON array file to the bronze directory that a simple extractor would use."""

    def write_file(content, filename="feed.json"):
        date_dir = Path(lake.array_files.root, str(MONDAY))
        date_dir.mkdir(parents=True, exist_ok=True)
        (date_dir / filename).write_text(
            make_json_array_text(content), encoding="utf-8"
        )

    return write_file


def silver(lake, *columns) -> list[tuple]:
    return to_sorted_rows(lake.silver.read().select(*columns))


def test_missing_location_falls_back_to_state_then_unknown(spark, lake, deliver):
    deliver(
        [
            make_listing("given", state_province="Norland", state="Other"),
            make_listing("from state", state_province=None, state="Westmark"),
            make_listing("number", state=7),
            make_listing("blank", state_province="", state="Other"),
            {"id": "bare"},
        ]
    )
    (report,) = run_silver(spark, lake.base, MONDAY)
    assert dict(silver(lake, "id", "state_province")) == {
        "given": "Norland",
        "from state": "Westmark",
        "number": "7",
        "blank": None,
        "bare": "Unknown",
    }
    assert report.rows == 5
    assert report.counts == {"null_location_rows": 1, "unknown_location_rows": 1}
    assert "state_province:string" in report.schema
    assert list(
        Path(lake.silver.folder(MONDAY), "state_province=Westmark").glob("*.parquet")
    )


def test_dedup_keeps_first_record_per_id_by_file_and_position(spark, lake, deliver):
    deliver(
        [make_listing(7, name="later file"), make_listing(None, name="later file")],
        "b.json",
    )
    deliver(
        [
            make_listing(""),
            make_listing("7", name="first"),
            make_listing(7),
            {"name": "first"},
        ],
        "a.json",
    )
    run_silver(spark, lake.base, MONDAY)
    assert silver(lake, "id", "name") == [
        (None, "first"),
        ("", "Kettle "),
        ("7", "first"),
    ]


def test_unknown_keys_are_preserved_in_extra_fields(spark, lake, deliver):
    deliver([make_listing("a", Name="cased", owner={"id": 3}, closed=None)])
    run_silver(spark, lake.base, MONDAY)
    extra_fields = lake.silver.read().first().extra_fields
    assert extra_fields == {"Name": "cased", "owner": '{"id":3}', "closed": None}


@pytest.mark.parametrize("content", ["", " \n", "[]"])
def test_skips_date_without_records(spark, lake, deliver, content):
    deliver(content)
    (report,) = run_silver(spark, lake.base, MONDAY)
    assert (report.outcome, lake.silver.dates()) == ("empty", [])


def test_corrupt_file_raises_with_filename_and_preserves_existing_silver(
    spark, lake, deliver
):
    deliver([make_listing("old")])
    run_silver(spark, lake.base, MONDAY)
    deliver([make_listing("new")])
    deliver('[{"id": "1"', "cut.json")
    with pytest.raises(StepFailedError, match="cut.json: not_json"):
        run_silver(spark, lake.base, MONDAY)
    assert silver(lake, "id") == [("old",)]


def test_latest_file_per_feed_supersedes_earlier_valid_or_corrupt_files(
    spark, lake, table
):
    def add_files_and_run(*files):
        lake.array_files.add(table("bronze_files", files))
        run_silver(spark, lake.base, MONDAY)
        return silver(lake, "id", "name")

    old_listings = [make_listing("a", name="old"), make_listing("gone", name="old")]
    other_listings = [make_listing("b", name="b")]
    duplicate_files = (bronze_file(n, other_listings, feed_id=n) for n in (2, 3))
    initial_rows = add_files_and_run(bronze_file(1, old_listings), *duplicate_files)
    assert initial_rows == [("a", "old"), ("b", "b"), ("gone", "old")]
    with pytest.raises(StepFailedError, match="file 4 at .*: not_json"):
        add_files_and_run(bronze_file(4, "[{"))
    assert add_files_and_run(bronze_file(5, [make_listing("a", name="new")])) == [
        ("a", "new"),
        ("b", "b"),
    ]
    partition_dirs = {
        file.parent.name for file in Path(lake.array_files.root).rglob("*.txt")
    }
    assert partition_dirs == {f"run_date={MONDAY}"}


def test_malformed_bronze_line_fails_job_with_filename(spark, lake, table):
    store_records(lake, table("raw_breweries", [make_record(1, "a")]))
    Path(lake.bronze.folder(MONDAY), "cut.json").write_text(
        '{"record_id": 2, "record": {"id"'
    )
    with pytest.raises(Exception, match="cut.json"):
        run_silver(spark, lake.base, MONDAY)
    assert lake.silver.dates() == []


def test_missing_bronze_fails_job(spark, lake):
    with pytest.raises(StepFailedError, match="bronze is missing"):
        run_silver(spark, lake.base, MONDAY)


def test_accepts_decoded_records_with_different_types_and_extra_columns(lake, table):
    schema = "record_id BIGINT, run_date DATE, id INT, state BIGINT, taps INT"
    silver_from_records(
        lake, table(schema, [make_record(1, 1, state=2, taps=9), make_record(2, 2)])
    )
    assert silver(lake, "id", "state_province", "name", "extra_fields") == [
        ("1", "2", None, [("taps", "9")]),
        ("2", "Unknown", None, [("taps", None)]),
    ]


@pytest.mark.parametrize(
    "schema", ["run_date DATE, record_id BIGINT", "run_date DATE, id STRING"]
)
def test_records_require_id_and_ordering_columns(lake, table, schema):
    with pytest.raises(ValueError, match="Records need"):
        silver_from_records(lake, table(schema, []))


def test_backfill_overwrites_only_dates_in_range_with_records(spark, lake, table):
    old_records = [
        make_record(n, "old", day) for n, day in enumerate([MONDAY, TUESDAY, THURSDAY])
    ]
    run_backfill(
        spark, lake.base, table("raw_breweries", old_records), MONDAY, THURSDAY
    )
    new_df = table(
        "raw_breweries", [make_record(1, "new"), make_record(2, "new", THURSDAY)]
    )
    reports = run_backfill(spark, lake.base, new_df, "2024-02-27", "2024-02-29")
    assert [report.outcome for report in reports] == ["empty", "empty", "written"]
    assert silver(lake, "run_date", "id") == [
        (MONDAY, "old"),
        (TUESDAY, "old"),
        (THURSDAY, "new"),
    ]
