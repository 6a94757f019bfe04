"""Tests for fetching paginated results in chunks and resuming after a failure."""

from itertools import count

import pytest
from pyspark.errors import PySparkException

from sidewise.ingest.loading import fetch_pending
from sidewise.sources.service import FetchPolicy, LiveService
from tests.fake_service import LoggingService, page
from tests.support import make_requests_df

URLS = [
    f"https://league.example/teams?per_page=250&page={page_no}"
    for page_no in range(1, 8)
]
PAGE_CHAIN = {
    url: [(200, page([{}], next_url))] for url, next_url in zip(URLS, [*URLS[1:], None])
}
SMALL_CHUNK_POLICY = FetchPolicy(lanes=1, pause_seconds=0, attempts=1, leg_pages=3)


@pytest.fixture
def fetch(spark, tmp_path):
    """Provide a function that fetches into a shared landing directory and returns the requested URLs and final outcome."""
    run_ids = count()

    def run_fetch(responses, fatal_url=None):
        log_path = tmp_path / f"calls-{next(run_ids)}"
        log_path.touch()
        service = LiveService(
            LoggingService(responses, str(log_path), fatal_url), SMALL_CHUNK_POLICY
        )
        steps_df = fetch_pending(
            make_requests_df(spark, URLS[:1]), str(tmp_path / "landing"), service
        )
        last_step = max(steps_df.collect(), key=lambda step: step.page_no)
        return log_path.read_text().split(), (last_step.page_no, last_step.outcome)

    return run_fetch


def test_resumes_from_last_completed_chunk_after_task_failure(fetch):
    with pytest.raises(PySparkException, match="executor lost"):
        fetch(PAGE_CHAIN, fatal_url=URLS[5])
    assert fetch(PAGE_CHAIN) == (URLS[3:], (7, "complete"))


def test_resumes_from_failed_page_after_server_error(fetch):
    assert fetch(PAGE_CHAIN | {URLS[4]: [(503, "down")]}) == (URLS[:5], (5, "failed"))
    assert fetch(PAGE_CHAIN) == (URLS[4:], (7, "complete"))


def test_restarts_from_first_page_when_link_has_expired(fetch):
    assert fetch(PAGE_CHAIN | {URLS[4]: [(410, "gone")]}) == (URLS[:5], (5, "failed"))
    assert fetch(PAGE_CHAIN) == (URLS, (7, "complete"))


def test_detects_pagination_cycle_across_chunks(fetch):
    assert fetch(PAGE_CHAIN | {URLS[4]: [(200, page([{}], URLS[1]))]}) == (
        URLS[:5],
        (5, "looped"),
    )


@pytest.mark.parametrize(
    "link", ["https://other.example/teams", "https://[broken/teams"]
)
def test_external_or_malformed_link_is_not_followed_even_on_rerun(fetch, link):
    for _ in range(2):
        assert fetch(PAGE_CHAIN | {URLS[1]: [(200, page([{}], link))]}) == (
            URLS[:2],
            (3, "failed"),
        )
