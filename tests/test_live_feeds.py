"""Tests for paginated API fetching. Responses are mocked, so no network connection is opened."""

import io
import json
from collections import Counter
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest

from hoplake.errors import FetchError
from hoplake.plans.jobs import run_daily
from hoplake.sources import http_client
from hoplake.sources.http_client import PagedService
from hoplake.sources.paged_fetch import LiveFeeds
from tests.comparing import to_sorted_rows
from tests.rows import MONDAY, make_listing

URL = "https://directory.example/list?feed={feed_id}"


def make_fake_transport(
    n_pages: dict[int, int], faults: dict[int, tuple | None] | None = None
):
    """Build a transport that returns one listing per page. A None fault resets the connection."""

    def transport(url: str, timeout: float) -> tuple[int, bytes]:
        query = {key: int(value) for key, value in parse_qsl(urlsplit(url).query)}
        feed_id, page = query["feed"], query["page"]
        body = [make_listing(f"{feed_id}-{page}")] if page <= n_pages[feed_id] else []
        response = (faults or {}).get(page, (200, json.dumps(body).encode()))
        if response is None:
            raise ConnectionResetError
        return response

    return transport


@pytest.fixture
def live_feeds(table):
    def make_live_feeds(n_pages, faults=None) -> LiveFeeds:
        service = PagedService(
            URL, backoff_seconds=0, transport=make_fake_transport(n_pages, faults)
        )
        feeds_df = table(
            "feed_id BIGINT", [{"feed_id": feed_id} for feed_id in n_pages] * 2
        )
        return LiveFeeds(service, feeds_df, connections=2, stretch_pages=3)

    return make_live_feeds


def test_page_url_requests_fifty_records_per_page():
    assert PagedService(URL).page_url(7, 2).endswith("/list?feed=7&page=2&per_page=50")
    assert (
        PagedService("https://a.example/all")
        .page_url(7, 1)
        .endswith("/all?page=1&per_page=50")
    )


@pytest.mark.parametrize(
    "statuses, logged",
    [([503, 429, 200], 200), ([500, 500, 502, 200], 502), ([404, 200], 404)],
)
def test_retries_only_transient_failures(statuses, logged):
    status_iter = iter(statuses)
    service = PagedService(
        URL, backoff_seconds=0, transport=lambda *_: (next(status_iter), b"[]")
    )
    assert service.get_page(1, 1)["http_status"] == logged


def test_http_get_returns_error_status_without_raising(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.full_url.endswith("gone"):
            raise HTTPError(request.full_url, 410, "Gone", {}, io.BytesIO(b"no"))
        return addinfourl(io.BytesIO(b"[]"), {}, request.full_url, 200)

    monkeypatch.setattr(http_client, "urlopen", fake_urlopen)
    assert http_client.http_get("https://a.example/here", 1) == (200, b"[]")
    assert http_client.http_get("https://a.example/gone", 1) == (410, b"no")


def test_fetches_all_pages_in_order_for_any_feed_length(live_feeds):
    n_pages = {1: 0, 2: 2, 3: 3, 4: 15, 5: 22}
    records_df = (
        live_feeds(n_pages).records(MONDAY).select("feed_id", "record_no", "record")
    )
    assert [
        (feed_id, n, json.loads(text))
        for feed_id, n, text in to_sorted_rows(records_df)
    ] == [
        (feed_id, page, make_listing(f"{feed_id}-{page}"))
        for feed_id, page_count in n_pages.items()
        for page in range(1, page_count + 1)
    ]


def test_avoids_duplicate_requests_and_overfetching_short_feeds(live_feeds):
    requests = to_sorted_rows(
        live_feeds({1: 0, 2: 1, 3: 7}).responses(MONDAY).select("feed_id", "page")
    )
    assert len(requests) == len(set(requests))
    assert Counter(feed_id for feed_id, _ in requests) == {1: 1, 2: 2, 3: 8 + 2}


@pytest.mark.parametrize(
    "fault, verdict",
    [
        ((500, b"[]"), "http_error"),
        (None, "no_connection"),
        ((200, b'[{"id": '), "not_json"),
        ((200, b"\xff"), "not_json"),
    ],
)
def test_failure_before_last_page_raises_fetch_error(live_feeds, fault, verdict):
    with pytest.raises(FetchError, match=f"page 2: {verdict}"):
        live_feeds({1: 5}, {2: fault}).records(MONDAY)


def test_daily_job_fetches_from_api_and_ignores_errors_after_last_page(
    spark, lake, live_feeds
):
    run_daily(
        spark, lake.base, live_feeds({1: 4, 2: 1}, {7: (404, b"")}), MONDAY, strict=True
    )
    assert to_sorted_rows(lake.gold.read()) == [("nano", "Unknown", 5, MONDAY)]


def test_daily_job_retries_failed_extraction(spark, lake, table, tmp_path):
    healthy_transport = make_fake_transport({1: 1})
    marker_file = tmp_path / "asked"

    def fail_once(url: str, timeout: float) -> tuple[int, bytes]:
        if marker_file.exists():
            return healthy_transport(url, timeout)
        marker_file.touch()
        return 403, b""

    feeds_df = table("feed_id BIGINT", [{"feed_id": 1}])
    run_daily(
        spark,
        lake.base,
        LiveFeeds(PagedService(URL, transport=fail_once), feeds_df),
        MONDAY,
    )
    assert to_sorted_rows(lake.gold.read()) == [("nano", "Unknown", 1, MONDAY)]
