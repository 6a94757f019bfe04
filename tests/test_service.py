import io
import urllib.error
import urllib.request
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from sidewise import schemas
from sidewise.ingest import loading
from sidewise.ingest.loading import fetch_pending, quarantine_unfinished_requests
from sidewise.ingest.recording import RecordedService
from sidewise.sources.dataset import Dataset
from sidewise.sources.landing import read_landed_responses
from sidewise.sources.service import FetchPolicy, HttpTransport, LiveService
from sidewise.sync.lookups import ServiceUpstream, UpstreamError
from sidewise.sync.refresh import RefreshSettings, refresh
from tests.fake_service import FakeService, LoggingService, page
from tests.support import alliance, make_df, make_requests_df, collect_sorted_rows, utc

HOST = "https://league.example"
NO_DELAY_POLICY = FetchPolicy(pause_seconds=0, backoff_seconds=0)

# Dummy value for tests, not a real credential.
TOKEN = "not-a-real-token"


def live(responses_by_url):
    return LiveService(FakeService(responses_by_url), NO_DELAY_POLICY)


def fetch_responses(spark, urls, responses_by_url, policy=NO_DELAY_POLICY, **fields):
    responses = LiveService(FakeService(responses_by_url), policy).fetch(
        make_requests_df(spark, urls, **fields)
    )
    return collect_sorted_rows(
        responses.select("response_id", "url", "status", "fetched_at")
    )


def test_follows_page_links_with_optional_filters_and_retries_transient_errors(spark):
    first_url = f"{HOST}/teams?grade=A&per_page=250"
    second_url = f"{HOST}/teams?page=2"
    responses_by_url = {
        first_url: [
            (429, "slow down"),
            (200, '{"data": ['),
            (200, page([], second_url)),
        ],
        f"{second_url}&grade=A&per_page=250": [(None, None), (200, page([]))],
    }
    calls = [
        row[1:3]
        for row in fetch_responses(
            spark,
            [first_url],
            responses_by_url,
            replace(NO_DELAY_POLICY, repeat_filters=True),
        )
    ]
    assert calls == [
        (first_url, 429),
        (first_url, 200),
        (first_url, 200),
        (second_url, None),
        (second_url, 200),
    ]
    assert fetch_responses(
        spark, [first_url], responses_by_url | {second_url: [(403, "as linked")]}
    )[-1][1:3] == (second_url, 403)


def test_pagination_stops_on_cycle_client_error_or_cross_host_link(spark):
    cyclic_url, failing_url, cross_host_url = (
        f"{HOST}/{name}?per_page=25" for name in ("loop", "refused", "foreign")
    )
    responses_by_url = {
        cyclic_url: [(200, page([], cyclic_url))],
        cross_host_url: [(200, page([], "https://other.example/?per_page=25"))],
    }
    calls = fetch_responses(
        spark, [cyclic_url, failing_url, cross_host_url], responses_by_url
    )
    assert sorted(row[1] for row in calls) == [cross_host_url, cyclic_url, failing_url]


def test_fetch_worker_pauses_between_events(spark):
    first, second = fetch_responses(
        spark,
        [HOST, HOST],
        {},
        replace(NO_DELAY_POLICY, lanes=1, pause_seconds=0.3),
        event_id=1,
    )
    assert (second[3] - first[3]).total_seconds() >= 0.3


def test_second_fetch_retries_only_failed_requests(spark, tmp_path):
    url_a = f"{HOST}/a?per_page=250"
    url_b = f"{HOST}/b?per_page=250"
    requests = make_requests_df(spark, [url_a, url_b])
    landing_dir = str(tmp_path / "landing")
    ok_responses = [(200, page([]))]
    steps = fetch_pending(requests, landing_dir, live({url_a: ok_responses}))
    assert collect_sorted_rows(steps.select("request_id", "outcome")) == [
        (1, "complete"),
        (2, "failed"),
    ]
    steps = fetch_pending(
        requests, landing_dir, live({url_a: ok_responses, url_b: ok_responses})
    )
    assert collect_sorted_rows(steps.select("request_id", "outcome")) == [
        (1, "complete"),
        (2, "complete"),
    ]
    assert collect_sorted_rows(
        read_landed_responses(spark, landing_dir).select("url", "status")
    ) == [(url_a, 200), (url_b, 200), (url_b, 404)]


def test_rerun_after_task_failure_resumes_from_unfinished_batch(spark, tmp_path):
    urls = [f"{HOST}/{number}?per_page=250" for number in range(9)]
    failing_url = urls[1]
    responses_by_url = {url: [(200, page([{}]))] for url in urls[:1] + urls[2:]}
    requests = make_requests_df(spark, urls)
    landing_dir = str(tmp_path / "landing")

    def fetch_and_list_urls(run_name, fatal_url=None, **kwargs):
        (tmp_path / run_name).touch()
        service = LiveService(
            LoggingService(responses_by_url, str(tmp_path / run_name), fatal_url),
            replace(NO_DELAY_POLICY, wave_requests=3),
        )
        steps = fetch_pending(requests, landing_dir, service, **kwargs)
        assert collect_sorted_rows(
            steps.filter("outcome != 'complete'").select("url", "fault")
        ) == [(failing_url, "status_404")]
        return sorted((tmp_path / run_name).read_text().split())

    with pytest.raises(PySparkException, match="executor lost"):
        fetch_and_list_urls("first run", fatal_url=urls[7])
    assert collect_sorted_rows(
        read_landed_responses(spark, landing_dir).select("url")
    ) == [(url,) for url in urls[:6]]
    assert fetch_and_list_urls("second run", retry=False) == urls[6:]
    assert fetch_and_list_urls("third run", retry=False) == []
    assert fetch_and_list_urls("fourth run") == [failing_url]


def test_event_pause_also_applies_between_request_batches(spark, tmp_path, monkeypatch):
    pauses = []
    service = LiveService(
        FakeService({}), replace(NO_DELAY_POLICY, pause_seconds=7, wave_requests=1)
    )
    monkeypatch.setattr(loading, "sleep", pauses.append)
    fetch_pending(
        make_requests_df(spark, [HOST] * 3, event_id=1),
        str(tmp_path / "landing"),
        service,
    )
    assert pauses == [7, 7]


def test_fetches_all_pages_of_long_listing_at_max_page_size(spark, tmp_path):
    urls = [f"{HOST}/teams?per_page=250&page={page_no}" for page_no in range(1, 151)]
    responses_by_url = {
        url: [(200, page([{}], next_url))]
        for url, next_url in zip(urls, [*urls[1:], None])
    }
    recorded_df = make_df(
        spark,
        schemas.ANSWERS,
        [(n, url, 1, *responses_by_url[url][0]) for n, url in enumerate(urls)],
    )
    requests = make_requests_df(spark, [f"{HOST}/teams?per_page=25&page=1"])
    for name, service in {
        "live": live(responses_by_url),
        "recorded": RecordedService(recorded_df),
    }.items():
        steps = fetch_pending(requests, str(tmp_path / name), service)
        expected = [
            (page_no, url, "more" if page_no < 150 else "complete")
            for page_no, url in enumerate(urls, 1)
        ]
        assert (
            collect_sorted_rows(steps.select("page_no", "url", "outcome")) == expected
        )


def test_recorded_service_returns_same_responses_as_live_service(
    spark, small_dir, tmp_path
):
    dataset = Dataset(spark, small_dir)
    responses_by_url = {}
    for row in dataset.service_answers().collect():
        responses_by_url.setdefault(row.url, [(None, None)] * 5)[row.attempt - 1] = (
            row.status,
            row.body,
        )
    requests = (
        dataset.requests().filter("url LIKE '%per_page=250%'").dropDuplicates(["url"])
    )
    landed_responses = []
    transport = FakeService(responses_by_url, unknown=(None, None))
    for service in (
        LiveService(transport, NO_DELAY_POLICY),
        RecordedService(dataset.service_answers()),
    ):
        landing_dir = str(tmp_path / type(service).__name__)
        assert {
            row.outcome
            for row in fetch_pending(requests, landing_dir, service).collect()
        } >= {"complete", "more"}
        landed_responses.append(
            collect_sorted_rows(
                read_landed_responses(spark, landing_dir).select(
                    "url", "status", "body"
                )
            )
        )
    assert landed_responses[0] == landed_responses[1]


def test_team_lookup_batches_nearby_event_ids_and_quarantines_failed_requests(
    spark, store, tmp_path
):
    def build_url(*event_ids):
        return f"{HOST}/teams?{''.join(f'event[]={event_id}&' for event_id in event_ids)}grade[]=College&per_page=250&page=1"

    responses_by_url = {
        build_url(3, 7): [
            (
                200,
                page(
                    [
                        {"id": 1, "number": "early"},
                        {"id": 2, "number": "a"},
                        {"id": 2, "number": "b"},
                    ]
                ),
            )
        ],
        build_url(250): [(200, page([{"id": 1, "number": "late"}]))],
        build_url(500): [(200, page([{"id": 3}], build_url(500)))],
    }
    listing = ServiceUpstream(
        spark, HOST, live(responses_by_url), str(tmp_path)
    ).teams_at([7, 250, 3, 7, 500, 750], ["College"])
    teams = listing.batch().flat().join(listing.mentions(), "id")
    assert collect_sorted_rows(teams.select("id", "number", "listings")) == [
        (1, "late", 2),
        (2, "b", 1),
    ]
    quarantine_unfinished_requests(store, listing.steps)
    quarantined_df = (
        store.quarantine("requests").read().select("url", "outcome", "fault")
    )
    assert collect_sorted_rows(quarantined_df) == [
        (build_url(500), "looped", None),
        (build_url(750), "failed", "status_404"),
    ]


def test_looks_up_events_by_id_and_date_range(spark, tmp_path):
    event_id_by_query = {
        "id[]=3&id[]=7": 3,
        "start=2023-09-01T00:00:00&end=2023-10-01T12:00:00": 4,
    }
    responses_by_url = {
        f"{HOST}/events?{query}&per_page=250&page=1": [(200, page([{"id": event_id}]))]
        for query, event_id in event_id_by_query.items()
    }
    upstream = ServiceUpstream(spark, HOST, live(responses_by_url), str(tmp_path))
    assert upstream.events_by_ids([7, 3]).whole().flat().first().id == 3
    assert (
        upstream.events_between(utc(2023, 9, 1), utc(2023, 10, 1, 12))
        .whole()
        .flat()
        .first()
        .id
        == 4
    )


def test_http_transport_sends_bearer_token_and_converts_errors_to_responses(
    monkeypatch,
):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(request, timeout):
        assert request.unredirected_hdrs == {"Authorization": f"Bearer {TOKEN}"}
        if request.full_url.endswith("busy"):
            raise urllib.error.HTTPError(
                request.full_url, 429, "", {}, io.BytesIO(b"slow down")
            )
        if request.full_url.endswith("silent"):
            raise TimeoutError
        return FakeResponse("é".encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport(TOKEN)
    responses = [transport(f"{HOST}/{path}") for path in ("ok", "busy", "silent")]
    assert responses == [(200, "é"), (429, "slow down"), (None, None)]
    assert TOKEN not in repr(transport)


def test_service_refresh_raises_on_failed_request_and_resumes(spark, store, tmp_path):
    match = {
        "id": 5,
        "event": {"id": 7},
        "alliances": [alliance("red", 30, 1, 2), alliance("blue", 70, 3, 4)],
    }
    records_by_path = {
        "events?region=North&start=2023-01-01T00%3A00%3A00%2B00%3A00&": [
            {"id": 7, "name": "Open"}
        ],
        "teams?event[]=7&grade[]=High+School&": [{"id": 1}, {"id": 2}],
        "events/7/divisions/1/matches?": [match],
        "events/7/divisions/1/rankings?": [{"id": 9, "event": {"id": 7}}],
    }
    *initial_responses, rankings_response = [
        (f"{HOST}/{path}per_page=250&page=1", [(200, page(records))])
        for path, records in records_by_path.items()
    ]

    def run_refresh(responses):
        upstream = ServiceUpstream(
            spark, HOST, live(dict(responses)), str(tmp_path / "landing")
        )
        return refresh(store, upstream, RefreshSettings(region="North"))

    with pytest.raises(UpstreamError, match="rankings.* failed"):
        run_refresh(initial_responses)
    assert run_refresh([rankings_response]).loaded_rows == {
        "events": 1,
        "teams": 2,
        "matches": 1,
        "rankings": 1,
    }
    assert collect_sorted_rows(
        store.read("matches").select("id", "event_id", "blue_score", "red_1_name")
    ) == [(5, 7, 70, "T2")]
