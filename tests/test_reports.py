"""Tests for reports, using small inputs and manually calculated expected results."""

from datetime import timedelta

import pytest

from hoplake.operators import history, quality, source_health, task_log
from hoplake.operators.cleaning import clean_listings
from hoplake.operators.drift import distribution_drift
from hoplake.operators.pool_load import compute_hourly_load
from hoplake.sources.lake import GOLD_SCHEMA
from tests.comparing import to_sorted_rows
from tests.rows import (
    MONDAY,
    THURSDAY,
    TUESDAY,
    make_timestamp,
    make_record,
    make_response,
    snapshot,
    make_task_attempt,
)


@pytest.fixture
def counts(table):
    def make_counts(*rows):
        columns = ("run_date", "brewery_type", "state_province", "qtd_breweries")
        return table(GOLD_SCHEMA, (dict(zip(columns, row)) for row in rows))

    return make_counts


@pytest.fixture
def snapshots(table):
    """'a' changes type and reverts, 'b' is absent Tuesday, 'c' is new Thursday, one ID is null."""
    rows = [
        *(snapshot(x, day) for x in ("a", "b") for day in (MONDAY, THURSDAY)),
        snapshot("a", TUESDAY, brewery_type="closed", city="Vale"),
        snapshot("c", THURSDAY),
        snapshot(None, TUESDAY),
    ]
    return table("silver_breweries", rows)


def test_change_feed_starts_at_second_snapshot(snapshots):
    assert to_sorted_rows(history.change_feed(snapshots).drop("previous_date")) == [
        (TUESDAY, "a", "changed", "brewery_type,city"),
        (TUESDAY, "b", "removed", None),
        (THURSDAY, "a", "changed", "brewery_type,city"),
        (THURSDAY, "b", "added", None),
        (THURSDAY, "c", "added", None),
    ]


def test_validity_period_ends_on_change_or_removal(snapshots):
    periods_df = history.validity_periods(snapshots).select(
        "id", "version", "valid_from", "valid_to"
    )
    assert to_sorted_rows(periods_df) == [
        ("a", 1, MONDAY, TUESDAY),
        ("a", 2, TUESDAY, THURSDAY),
        ("a", 3, THURSDAY, None),
        ("b", 1, MONDAY, TUESDAY),
        ("b", 2, THURSDAY, None),
        ("c", 1, THURSDAY, None),
    ]


def test_type_changes_are_directional_and_gaps_ignore_dates_without_runs(snapshots):
    assert to_sorted_rows(history.type_changes(snapshots).drop("state_province")) == [
        (TUESDAY, "nano", "closed", 1),
        (THURSDAY, "closed", "nano", 1),
    ]
    assert to_sorted_rows(history.absences(snapshots)) == [
        ("b", MONDAY, THURSDAY, 2, 1, 1)
    ]


def test_last_attempt_sets_task_status_and_earlier_attempts_count_as_overhead(table):
    retry = make_task_attempt(1, "silver", try_number=2, seconds=4, rows_in=7)
    attempts = [
        make_task_attempt(1, "silver", status="failed", seconds=6),
        retry,
        retry,
        make_task_attempt(1, "gold"),
    ]
    log_df = table(
        "task_runs",
        [*attempts, make_task_attempt(2, "silver", status="failed", seconds=-1)],
    )
    assert to_sorted_rows(task_log.compute_success_rates(log_df).drop("run_date")) == [
        ("gold", 1, 1, 0, 1.0, 100, 10.0),
        ("silver", 2, 1, 1, 0.5, 7, 4.0),
    ]
    assert to_sorted_rows(task_log.find_bottlenecks(log_df)) == [
        (1, MONDAY, 10.0, 20.0, 6.0, "gold", 10.0)
    ]


def test_reports_failure_streaks_error_causes_and_gold_freshness(table):
    def make_failure(feed_id, day, status_code, **fields):
        error = f"HTTP {status_code}\n  at line {feed_id}"
        return make_task_attempt(
            feed_id, "extract", day, status="failed", error_text=error, **fields
        )

    failures = [
        make_failure(1, MONDAY, 503),
        make_failure(1, TUESDAY, 429),
        make_failure(2, THURSDAY, 500),
    ]
    successes = [
        make_task_attempt(1, "gold", THURSDAY),
        make_task_attempt(2, "gold", MONDAY),
    ]
    log_df = table(
        "task_runs",
        [*failures * 2, *successes, make_failure(3, MONDAY, 5, try_number=2)],
    )
    assert to_sorted_rows(task_log.find_failure_streaks(log_df)) == [
        (1, MONDAY, TUESDAY, 2, THURSDAY),
        (2, THURSDAY, THURSDAY, 1, None),
        (3, MONDAY, MONDAY, 1, None),
    ]
    assert to_sorted_rows(task_log.summarize_error_causes(log_df)) == [
        ("extract", "HTTP #", 4, 1, 3, MONDAY, THURSDAY)
    ]
    assert to_sorted_rows(task_log.compute_freshness(log_df, THURSDAY)) == [
        (1, THURSDAY, THURSDAY, 0),
        (2, THURSDAY, MONDAY, 3),
        (3, MONDAY, None, None),
    ]


def test_hourly_load_uses_half_open_intervals_and_splits_attempts_across_hours(table):
    intervals_minutes = [(0, 10), (10, 30), (20, 25), (50, 120), (5, 5)]
    attempts = [
        make_task_attempt(
            n,
            "gold",
            started_at=make_timestamp(MONDAY, minutes=start),
            ended_at=make_timestamp(MONDAY, minutes=end),
        )
        for n, (start, end) in enumerate(intervals_minutes)
    ]
    first_hour, peak_time, second_hour = (
        make_timestamp(MONDAY, minutes=n).replace(tzinfo=None) for n in (0, 20, 60)
    )
    assert to_sorted_rows(
        compute_hourly_load(table("task_runs", attempts * 2)).drop("worker_pool")
    ) == [
        (first_hour, 4, 2, peak_time, 45 * 60, 40 * 60),
        (second_hour, 1, 1, second_hour, 3_600, 3_600),
    ]


def test_request_summary_deduplicates_and_counts_by_failure_type(table):
    statuses = enumerate([200, 200, 429, 503, None])
    responses = [
        make_response(n, [], http_status=status, elapsed_ms=10 * n)
        for n, status in statuses
    ]
    summary_df = source_health.summarize_requests(table("api_pages", responses * 2))
    assert to_sorted_rows(summary_df) == [(MONDAY, 5, 1, 1, 1, 0.6, 5.0, 10)]


def test_distinguishes_resent_feeds_from_page_boundary_shifts(table):
    feed_pages = [
        ["abcabc"],
        ["abcd", "abcd"],
        ["abc", "cde"],
        ["abca"],
        ["aabbcc"],
        ["ab", "cd"],
    ]
    occurrences = (
        (feed_id, page, brewery_id)
        for feed_id, pages in enumerate(feed_pages)
        for page, ids in enumerate(pages, 1)
        for brewery_id in ids
    )
    records = [
        make_record(n, x, feed_id=feed_id, page=page)
        for n, (feed_id, page, x) in enumerate(occurrences)
    ]
    overlaps_df = source_health.find_overlapping_pages(table("raw_breweries", records))
    assert to_sorted_rows(overlaps_df.drop("run_date")) == [
        (0, 3, 3, 0, "resent"),
        (1, 4, 4, 0, "resent"),
        (2, 5, 1, 1, "shifted"),
        (3, 3, 1, 0, "repeats"),
        (4, 3, 3, 0, "repeats"),
    ]


def test_arrival_curve_treats_early_rows_as_on_time_and_accumulates_to_one(table):
    records = [
        make_record(hours, "a", landed_at=make_timestamp(MONDAY, hours=hours))
        for hours in (-1, 23, 24, 72)
    ]
    curve_df = source_health.compute_arrival_curve(table("raw_breweries", records))
    assert to_sorted_rows(curve_df.drop("run_date")) == [
        (0, 2, 0.5),
        (1, 1, 0.75),
        (3, 1, 1.0),
    ]


def test_volume_anomalies_use_recent_baseline_per_feed(table):
    last_day_counts = {1: 0, 2: 1, 3: 4, 4: 20}
    records = [
        make_record(0, "a", MONDAY + timedelta(days=day), feed_id=feed_id)
        for feed_id in last_day_counts
        for day in range(8)
        for _ in range(last_day_counts[feed_id] if day == 7 else 4)
    ]
    anomalies_df = quality.detect_volume_anomalies(
        table("raw_breweries", records)
    ).drop("run_date")
    assert to_sorted_rows(anomalies_df) == [
        (1, 0, 4, "missing"),
        (2, 1, 4, "low"),
        (4, 20, 4, "high"),
    ]


def test_drift_uses_recent_baseline_and_breaks_ties_nulls_first(table):
    countries_by_date = {
        MONDAY: ["x", "x"],
        TUESDAY: ["x", None],
        THURSDAY: ["x", None] * 3,
    }
    records = [
        make_record(0, "a", day, country=x)
        for day, values in countries_by_date.items()
        for x in values
    ]
    drift_df = distribution_drift(
        table("raw_breweries", records), ["country"], baseline_dates=1
    )
    assert to_sorted_rows(drift_df.drop("field")) == [
        (TUESDAY, 0.5, True, 1, None, 0.5),
        (THURSDAY, 0.0, False, 0, None, 0.0),
    ]


def test_cleaning_normalizes_text_and_counts_rejected_values(table):
    silver_rows = [
        snapshot(
            " a",
            name=" Old\t\nMill ",
            state_province="île",
            longitude="1e1",
            latitude="-90",
        ),
        snapshot(
            "b",
            name=" ",
            state_province="Île ",
            longitude="12,5",
            latitude="3",
            phone="555",
        ),
        snapshot("c", brewery_type="MICRO", state_province=" ", phone="+1 (555) 01-00"),
    ]
    cleaned_df = clean_listings(table("silver_breweries", silver_rows))
    assert to_sorted_rows(
        cleaned_df.select("id", "name", "brewery_type", "state_province")
    ) == [
        (" a", "Old Mill", "nano", "Île"),
        ("b", None, "nano", "Île"),
        ("c", "Kettle c", "micro", "Unknown"),
    ]
    assert to_sorted_rows(
        cleaned_df.select("id", "longitude", "latitude", "phone", "n_rejected")
    ) == [
        (" a", 10.0, -90.0, None, 0),
        ("b", None, None, None, 3),
        ("c", None, None, "15550100", 0),
    ]
