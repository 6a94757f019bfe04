"""Fetch paginated responses from the upstream service on the executors.

This module imports nothing from the package and is pickled by value, so it ships to executors with the task.
"""

from __future__ import annotations

import http.client
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from typing import Protocol
from urllib.parse import parse_qsl, urlencode, urlsplit

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr
from pyspark.sql.pandas.types import from_arrow_schema

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a URL and returns the HTTP status and body, or (None, None) if no response was received.
Transport = Callable[[str], tuple[int | None, str | None]]

MAX_CONCURRENCY = 1_024
# A failed page is retried after a timeout or one of these statuses: 200 (malformed body), 429 (rate limit), 5xx.
RETRYABLE_STATUSES = (200, 429, *range(500, 600))

# Pagination checkpoint column: the URLs of the pages already fetched, followed by the next URL to fetch.
PATH = "_path"

_RESPONSES_PER_BATCH = 64
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "request_id": pa.int64(),
        "resource": pa.string(),
        "url": pa.string(),
        "status": pa.int64(),
        "body": pa.string(),
        PATH: pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class FetchPolicy:
    """Rate limit, retry and batching settings. At most ``lanes`` calls are in flight at any time.

    Responses are written to the landing zone after every ``wave_requests`` requests, and after every
    ``leg_pages`` pages of a long request. This bounds how much is fetched again after a failure. Next-page
    links are followed unchanged by default. If the service omits the page size and filters from its links,
    set ``repeat_filters`` to copy them from the first page's URL.
    """

    lanes: int = 4
    pause_seconds: float = 5.0
    attempts: int = 3
    backoff_seconds: float = 2.0
    wave_requests: int = 200
    leg_pages: int = 100
    repeat_filters: bool = False

    def __post_init__(self) -> None:
        if (
            not 1 <= self.lanes <= MAX_CONCURRENCY
            or min(self.attempts, self.wave_requests, self.leg_pages) < 1
        ):
            raise ValueError(
                f"There must be 1 to {MAX_CONCURRENCY} lanes, and at least one attempt, request and page a wave"
            )


class Service(Protocol):
    """Interface for a service that handles paginated requests.

    If ``walks_in_legs`` is true, the service resumes each request from its ``PATH`` checkpoint. When it stops
    before the final page, the request's last response carries the ``PATH`` to resume from.
    """

    policy: FetchPolicy
    walks_in_legs: bool

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Follow each request's next-page links and return every response, including failed attempts.

        Pagination stops at a page with no next link, a page that keeps failing, or a link to a visited page.
        """


@dataclass(frozen=True)
class HttpTransport:
    """Sends GET requests with a bearer token. The token is not forwarded on redirects."""

    token: str = field(repr=False)
    timeout_seconds: float = 30.0

    def __call__(self, url: str) -> tuple[int | None, str | None]:
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            return None, None


@dataclass(frozen=True)
class LiveService:
    """Calls the service through a transport. Each action repeats the calls, so write the result once and reread it."""

    transport: Transport
    policy: FetchPolicy = FetchPolicy()
    walks_in_legs = True

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        path_col = (
            col(PATH) if PATH in requests_df.columns else array("url").alias(PATH)
        )
        return (
            requests_df.select("request_id", "resource", "event_id", "url", path_col)
            .repartition(self.policy.lanes, "request_id")
            .mapInArrow(
                lambda batches: self._run_lane(batches),
                from_arrow_schema(_RESPONSE_ARROW_SCHEMA),
            )
            .withColumn(
                "fetched_at",
                expr(f"timestamp_micros(response_id DIV {MAX_CONCURRENCY})"),
            )
        )

    def _run_lane(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetcher = _SequentialFetcher(
            self.transport, self.policy, TaskContext.get().partitionId()
        )
        responses = (
            response
            for batch in batches
            for request in batch.to_pylist()
            for response in fetcher.follow(request)
        )
        while chunk := list(islice(responses, _RESPONSES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _RESPONSE_ARROW_SCHEMA)


class _SequentialFetcher:
    """Makes one task's HTTP calls sequentially."""

    def __init__(self, transport: Transport, policy: FetchPolicy, number: int):
        self.transport = transport
        self.policy = policy
        self.number = number
        self.microsecond = 0

    def follow(self, request: dict) -> Iterator[dict]:
        """Fetch up to ``leg_pages`` pages of a request. Event requests pause first, unless first in the task."""
        if self.microsecond and request["event_id"] is not None:
            time.sleep(self.policy.pause_seconds)
        # Never follow a link to another host, which would leak the token.
        first_url = request["url"]
        page_urls = request.pop(PATH)
        if not (page_urls and _is_same_host(page_urls[-1], first_url)):
            page_urls = [first_url]
        seen_urls = set(page_urls)
        for pages_left in reversed(range(self.policy.leg_pages)):
            responses, next_url = self._ask(request, page_urls[-1])
            if next_url in seen_urls or not _is_same_host(next_url, first_url):
                yield from responses
                return
            seen_urls.add(next_url)
            page_urls.append(next_url)
            responses[-1][PATH] = None if pages_left else page_urls
            yield from responses

    def _ask(self, request: dict, url: str) -> tuple[list[dict], str | None]:
        """Fetch one page with retries. Return every attempt's response, and the next-page URL if the page is valid."""
        responses = []
        request_url = (
            self._with_parameters(url, request["url"])
            if self.policy.repeat_filters
            else url
        )
        for attempt in range(self.policy.attempts):
            time.sleep(self.policy.backoff_seconds * (2**attempt - 1))
            status, body = self.transport(request_url)
            responses.append(
                {
                    **request,
                    "response_id": self._next_id(),
                    "url": url,
                    "status": status,
                    "body": body,
                }
            )
            page = _parse_page(body) if status == 200 else None
            if page is not None or status not in (None, *RETRYABLE_STATUSES):
                break
        return responses, _get_next_link(page)

    def _with_parameters(self, url: str, first_url: str) -> str:
        """Add the page size and filter parameters from ``first_url`` that are missing from ``url``."""
        parts = urlsplit(url)
        original_params = parse_qsl(urlsplit(first_url).query)
        excluded_names = {"page", *dict(parse_qsl(parts.query))}
        missing_query = urlencode(
            [
                (name, value)
                for name, value in original_params
                if name not in excluded_names
            ]
        )
        return parts._replace(
            query="&".join(filter(None, [parts.query, missing_query]))
        ).geturl()

    def _next_id(self) -> int:
        """Return a monotonically increasing, time-based id that is unique across partitions."""
        self.microsecond = max(self.microsecond + 1, time.time_ns() // 1_000)
        return self.microsecond * MAX_CONCURRENCY + self.number


def _parse_page(body: str | None) -> dict | None:
    try:
        page = json.loads(body or "")
    except ValueError:
        return None
    return (
        page if isinstance(page, dict) and isinstance(page.get("data"), list) else None
    )


def _get_next_link(page: dict | None) -> str | None:
    meta = page.get("meta") if page else None
    link = meta.get("next_page_url") if isinstance(meta, dict) else None
    return link if isinstance(link, str) else None


def _is_same_host(link: str | None, first_url: str) -> bool:
    try:
        return link is not None and urlsplit(link)[:2] == urlsplit(first_url)[:2]
    except ValueError:
        return False
