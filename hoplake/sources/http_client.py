"""HTTP client for the paginated API. This is the only library code that runs in Python workers."""

import re
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

# Takes a URL and a timeout in seconds, and returns the HTTP status and response body.
Transport = Callable[[str, float], tuple[int, bytes]]

_NON_EMPTY_ARRAY_PATTERN = re.compile(r"\s*\[\s*[^\s\]]")


def http_get(url: str, timeout: float) -> tuple[int, bytes]:
    """GET ``url`` and return the status and body, even for HTTP errors. Connection errors raise."""
    request = Request(
        url, headers={"Accept": "application/json", "User-Agent": "hoplake"}
    )
    try:
        with urlopen(request, timeout=timeout) as response:
            return response.status, response.read()
    except HTTPError as error:
        with error:
            return error.code, error.read()


@dataclass(frozen=True)
class PagedService:
    """Client for an API paginated by ``page`` and ``per_page``.

    A ``{feed_id}`` placeholder in ``url`` is replaced with the feed ID.
    """

    url: str
    page_size: int = 50
    timeout_seconds: float = 30.0
    retries: int = 2
    backoff_seconds: float = 1.0
    transport: Transport = http_get

    def page_url(self, feed_id: int, page: int) -> str:
        """Build the URL for one page of a feed."""
        feed_url = self.url.replace("{feed_id}", str(feed_id))
        return f"{feed_url}{'&' if '?' in feed_url else '?'}page={page}&per_page={self.page_size}"

    def read_pages(self, feed_id: int, pages: Iterable[int]) -> Iterator[dict]:
        """Yield a log entry per page, stopping after the first failed or clearly empty page."""
        for page in pages:
            entry = self.get_page(feed_id, page)
            yield entry
            succeeded = (
                entry["body"] is not None
                and entry["http_status"] < HTTPStatus.BAD_REQUEST
            )
            if not (succeeded and _NON_EMPTY_ARRAY_PATTERN.match(entry["body"])):
                return

    def get_page(self, feed_id: int, page: int) -> dict:
        """Fetch one page and return its log entry.

        Transient failures are retried with exponential backoff. A final failure is recorded in
        the entry instead of being raised.
        """
        requested_at = datetime.now(UTC)
        start_time = time.monotonic()
        for attempt in range(self.retries + 1):
            status, body = self._request(self.page_url(feed_id, page))
            if attempt == self.retries or not _is_retryable(status):
                break
            time.sleep(self.backoff_seconds * 2**attempt)
        return {
            "feed_id": feed_id,
            "page": page,
            "requested_at": requested_at,
            "landed_at": datetime.now(UTC),
            "elapsed_ms": (
                None if status is None else int((time.monotonic() - start_time) * 1000)
            ),
            "http_status": status,
            "body": body,
        }

    def _request(self, url: str) -> tuple[int | None, str | None]:
        try:
            status, payload = self.transport(url, self.timeout_seconds)
        except (OSError, HTTPException):
            return None, None
        try:
            return status, payload.decode("utf-8-sig")
        except UnicodeDecodeError:
            return status, None


def _is_retryable(status: int | None) -> bool:
    """Return whether ``status`` indicates a connection failure, rate limit or server error."""
    return (
        status is None
        or status == HTTPStatus.TOO_MANY_REQUESTS
        or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )
