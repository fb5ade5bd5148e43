"""Tests for ingesting logged API responses into bronze. The invalid responses are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hoplake.errors import FetchError, InvalidRecordError, StepFailedError
from hoplake.operators import paging
from hoplake.plans.bronze import fetch_validation_table
from hoplake.plans.jobs import run_extract
from tests.comparing import to_sorted_rows
from tests.rows import MONDAY, TUESDAY, make_page_responses, make_listing, make_response


@pytest.fixture
def extract(spark, lake, table):
    def run(responses, run_date=MONDAY, **options):
        return run_extract(
            spark, lake.base, table("api_pages", responses), run_date, **options
        )

    return run


def read_bronze_ids(lake) -> list[tuple]:
    return to_sorted_rows(lake.bronze.read().select("run_date", F.col("record")["id"]))


def test_numbers_records_across_partial_pages_until_first_empty_page(table):
    bodies = (
        [make_listing("a"), make_listing("b"), make_listing("c")],
        [make_listing("d")],
        [make_listing("e")],
        [],
    )
    responses = make_page_responses(*bodies, [make_listing("after the end")])
    responses_df = table("api_pages", responses[::-1] + responses)
    records_df = paging.extract_page_listings(
        responses_df, paging.build_page_index(responses_df)
    )
    assert to_sorted_rows(records_df.select("record_no", "page", "position", "id")) == [
        (1, 1, 1, "a"),
        (2, 1, 2, "b"),
        (3, 1, 3, "c"),
        (4, 2, 1, "d"),
        (5, 3, 1, "e"),
    ]


def test_json_encoded_string_is_not_parsed_as_record(table):
    elements = [make_listing("a"), json.dumps(make_listing("b")), None, 7]
    responses_df = table("api_pages", make_page_responses(elements, []))
    records_df = paging.extract_page_records(
        responses_df, paging.build_page_index(responses_df)
    )
    texts = dict(to_sorted_rows(records_df.select("record_no", "record"))).values()
    assert list(map(json.loads, texts)) == elements


def test_validates_entire_fetch_spanning_multiple_page_blocks(table):
    bodies = [json.dumps([make_listing("a"), make_listing("b")])] * 70_000
    bodies[68_000] = [make_listing("c"), make_listing("")]
    pages_df = paging.build_page_index(
        table("api_pages", make_page_responses(*bodies, []))
    )
    validation_df = paging.validate_fetches(pages_df).select(
        "status", "n_records", "first_bad_record"
    )
    assert to_sorted_rows(validation_df) == [("invalid", 140_000, 136_002)]


def test_bronze_is_utf8_json_preserving_fields_nulls_and_positions(extract, lake):
    records = [
        make_listing(5, name="Bräu 霧", city=None, hours={"open": [9, 17]}),
        make_listing("x"),
    ]
    (report,) = extract(make_page_responses(records, []))
    files = Path(lake.bronze.folder(MONDAY)).glob("part-*")
    text = "".join(file.read_text(encoding="utf-8") for file in files)
    lines = [json.loads(line) for line in text.splitlines()]
    assert (report.outcome, report.rows) == ("written", 2)
    assert "Bräu 霧" in text
    assert [(line["position"], line["record"]) for line in lines] == list(
        enumerate(records, 1)
    )


@pytest.mark.parametrize(
    "last_pages, message",
    [
        (
            [[{"id": "b", "name": ""}], []],
            "record 2 is missing required fields: name,brewery_type",
        ),
        ([[make_listing("b"), 3], []], "record 3 is not an object"),
        (['{"id": "b"}', []], "page 2: not_list"),
        ([], "page 2: missing"),
    ],
)
def test_invalid_fetch_writes_nothing_to_bronze(extract, lake, last_pages, message):
    with pytest.raises(StepFailedError, match=message):
        extract(make_page_responses([make_listing("a")], *last_pages))
    assert lake.bronze.dates() == []
    assert to_sorted_rows(fetch_validation_table(lake).read().select("failure")) == [
        (message,)
    ]


def test_failed_feed_is_reported_and_blocks_others_only_in_strict_mode(extract, lake):
    valid_responses = make_page_responses([make_listing("a")], [])
    failed_responses = [make_response(1, [], feed_id=2, http_status=503)]
    with pytest.raises(FetchError, match="Feed 2 .* page 1: http_error"):
        extract(valid_responses + failed_responses, strict=True)
    with pytest.raises(
        InvalidRecordError, match="record 1 is missing required fields: id"
    ):
        extract(
            valid_responses + make_page_responses([make_listing(None)], [], feed_id=2),
            strict=True,
        )
    assert lake.bronze.dates() == []

    (report,) = extract(valid_responses + failed_responses)
    assert report.detail == "feed 2, attempt 1: page 1: http_error"
    assert read_bronze_ids(lake) == [(MONDAY, "a")]

    extract(
        valid_responses
        + failed_responses
        + make_page_responses([make_listing("b")], [], feed_id=2, attempt=2),
        strict=True,
    )
    assert read_bronze_ids(lake) == [(MONDAY, "a"), (MONDAY, "b")]


def test_rerun_overwrites_only_its_run_date_unless_fetch_is_empty(extract, lake):
    extract(make_page_responses([make_listing("old")], []))
    extract(make_page_responses([make_listing("other")], [], day=TUESDAY), "2024-02-27")
    extract(
        make_page_responses([make_listing("new")], [])
        + make_page_responses([make_listing("not asked for")], [], day=TUESDAY)
    )
    (report,) = extract(make_page_responses([]))
    assert report.outcome == "empty"
    assert read_bronze_ids(lake) == [(MONDAY, "new"), (TUESDAY, "other")]


def test_run_date_defaults_to_today(extract):
    start_date = date.today()
    (report,) = extract([], None)
    assert start_date <= report.run_date <= date.today()
