import pytest

from sidewise import schemas
from sidewise.audits.upstream import field_profile, paging_losses
from sidewise.ingest.chains import resolve_pagination
from sidewise.ingest.loading import load_pages, merge_responses
from sidewise.ingest.pages import read_division_pages, build_record_index
from sidewise.session import ALLOW_DUPLICATE_JSON_KEYS
from sidewise.sources.landing import write_responses, read_landed_responses
from tests.fake_service import page
from tests.support import (
    alliance,
    make_df,
    make_requests_df,
    make_responses_df,
    collect_sorted_rows,
    session_settings,
)

VALID_BODY = page([{"id": 1}])

# Synthetic malformed response bodies.
INVALID_BODIES = [
    None,
    "",
    "<html></html>",
    VALID_BODY[:-1],
    VALID_BODY + "}",
    VALID_BODY + VALID_BODY,
    VALID_BODY + ",1",
    f"[{VALID_BODY}]",
    VALID_BODY.replace('"', "'"),
    '{"data": [NaN]}',
    '{"data": {"id": 1}}',
    '{"data": "[]"}',
    '{"data": null}',
    '{"message": "later"}',
    VALID_BODY + ',"end of body"] junk',
    VALID_BODY + ",0] junk",
]

# (raw upstream value, expected parsed value) pairs for an integer field.
INTEGER_CASES = [
    (7, 7),
    (-7, -7),
    (6.0, 6),
    (2**63 - 1, 2**63 - 1),
    (2**63, None),
    (2.9, None),
    (True, None),
    (False, None),
    ("5", None),
    ([5], None),
    ({"n": 5}, None),
    (None, None),
]


def test_accepts_only_well_formed_json_with_data_array_and_quarantines_the_rest(
    spark, store
):
    invalid_responses = [(200, body) for body in INVALID_BODIES] + [
        (500, VALID_BODY),
        (None, VALID_BODY),
    ]
    responses = [(200, f" {VALID_BODY}\n"), (200, page([])), *invalid_responses]
    responses_df = make_responses_df(
        spark, [(1, "a", *response) for response in responses]
    )
    assert collect_sorted_rows(
        build_record_index(responses_df.union(responses_df), store).select(
            "response_id", "record_id"
        )
    ) == [(1, 1)]
    quarantined_df = (
        store.quarantine("responses").read().select("response_id", "status", "body")
    )
    assert [row[1:] for row in collect_sorted_rows(quarantined_df)] == invalid_responses


def test_malformed_element_keeps_its_row_without_affecting_others(spark, store):
    responses_df = make_responses_df(
        spark, [(1, "a", 200, page([None, 5, {"id": {}}, {"id": 4, "new": [1]}]))]
    )
    index_df = build_record_index(responses_df, store).select("position", "record_id")
    assert collect_sorted_rows(index_df) == [(0, None), (1, None), (2, None), (3, 4)]


def test_tolerates_duplicate_json_keys_and_preserves_session_config(spark, store):
    responses_df = make_responses_df(
        spark, [(1, "a", 200, '{"data":[{"id":1,"wp":1,"wp":2},{"id":2}]}')], "rankings"
    )
    requests_df = make_requests_df(spark, ["a"], "rankings", division_id=1)
    with session_settings(spark, {ALLOW_DUPLICATE_JSON_KEYS: "false"}):
        assert collect_sorted_rows(
            build_record_index(responses_df, store).select("record_id")
        ) == [(1,), (2,)]
        load_pages(store, requests_df, responses_df)
        for rankings_df in (
            store.read("rankings"),
            read_division_pages(requests_df, responses_df, "rankings"),
        ):
            assert collect_sorted_rows(rankings_df.select("id", "wp")) == [
                (1, 2),
                (2, None),
            ]
        assert collect_sorted_rows(
            field_profile(responses_df).select("field", "present")
        ) == [("id", 2), ("wp", 1)]
        assert spark.conf.get(ALLOW_DUPLICATE_JSON_KEYS) == "false"


def decode_records(spark, resource, records):
    responses_df = make_responses_df(spark, [(1, "a", 200, page(records))], resource)
    return read_division_pages(
        make_requests_df(spark, ["a"], resource, division_id=1), responses_df, resource
    )


def test_non_integer_score_parses_as_null_without_affecting_other_fields(spark):
    records = [
        {
            "round": raw,
            "event": {"id": raw, "code": "E"},
            "alliances": [alliance("red", raw, raw, 8)],
        }
        for raw, _ in INTEGER_CASES
    ]
    columns = [
        "position",
        "round",
        "event_id",
        "red_score",
        "red_0_id",
        "red_1_id",
        "event_code",
    ]
    expected = [
        (position, *[parsed] * 4, 8, "E")
        for position, (_, parsed) in enumerate(INTEGER_CASES)
    ]
    assert (
        collect_sorted_rows(decode_records(spark, "matches", records).select(columns))
        == expected
    )


def test_non_integer_ranks_and_counts_parse_as_null_in_scans_and_loads(spark, store):
    integer_columns = [
        name for name in schemas.STANDING_COLUMNS if name != "average_points"
    ]
    records = [
        {"id": record_id, **dict.fromkeys(integer_columns, raw)}
        for record_id, (raw, _) in enumerate(INTEGER_CASES)
    ]
    merge_responses(
        store, make_responses_df(spark, [(1, "a", 200, page(records))], "rankings")
    )
    expected = [
        (record_id, *[parsed] * len(integer_columns))
        for record_id, (_, parsed) in enumerate(INTEGER_CASES)
    ]
    for rankings_df in (
        decode_records(spark, "rankings", records),
        store.read("rankings"),
    ):
        assert (
            collect_sorted_rows(rankings_df.select("id", *integer_columns)) == expected
        )


def test_boolean_and_numeric_fields_parse_other_types_as_null(spark):
    raw_values = [True, False, 43, 57.5, "true", "NaN", None, [1]]
    flags_df = decode_records(
        spark, "matches", [{"scored": raw} for raw in raw_values]
    ).select("position", "scored")
    assert [parsed for _, parsed in collect_sorted_rows(flags_df)] == [
        True,
        False,
        *[None] * 6,
    ]
    averages_df = decode_records(
        spark, "rankings", [{"average_points": raw} for raw in raw_values]
    )
    assert [
        parsed
        for _, parsed in collect_sorted_rows(averages_df["position", "average_points"])
    ] == [None, None, 43, 57.5, *[None] * 4]


def test_quarantines_records_with_non_integer_ids(spark, store):
    raw_ids = [1, 5, True, 5.7, "5", 2**70, 6.0]
    body = page([{"id": raw_id, "number": repr(raw_id)} for raw_id in raw_ids])
    merge_responses(store, make_responses_df(spark, [(1, "a", 200, body)]))
    assert collect_sorted_rows(store.read("teams").select("id", "number")) == [
        (1, "1"),
        (5, "5"),
        (6, "6.0"),
    ]
    assert collect_sorted_rows(
        store.quarantine("page_records").read().select("position")
    ) == [(2,), (3,), (4,), (5,)]


def test_landed_responses_round_trip(spark, tmp_path):
    responses_df = make_responses_df(
        spark,
        [
            (1, "a", 200, 'two\nlines "é" \\ 🤖'),
            (1, "b", None, None),
            (1, "c", 200, ""),
        ],
    )
    write_responses(responses_df, str(tmp_path))
    assert collect_sorted_rows(
        read_landed_responses(spark, str(tmp_path))
    ) == collect_sorted_rows(responses_df)


@pytest.mark.parametrize("limit", [1_000, 1], ids=["in a row", "by doubling"])
def test_pagination_stops_at_last_page_failure_or_max_pages(spark, group_limit, limit):
    responses_df = make_responses_df(
        spark,
        [
            (1, "a", 429, "slow down"),
            (1, "a", 200, page([{}], "b")),
            (1, "b", 200, page([], "c")),
            (1, "c", 200, VALID_BODY),
            (2, "a", 200, page([{}], "a")),
            (3, "a", 200, page([{}], "lost")),
            (4, "a", 200, page([{}], "b")),
            (4, "a", 502, None),
            (4, "b", 200, VALID_BODY),
            (9, "a", 200, page([{}], "b")),
        ],
    )
    with group_limit(limit):
        steps_df = resolve_pagination(
            make_requests_df(spark, ["a"] * 5), responses_df, max_pages=3
        )
    assert collect_sorted_rows(steps_df) == [
        (1, 1, "a", 2, 1, "more", None),
        (1, 2, "b", 3, 0, "more", None),
        (1, 3, "c", 4, 1, "complete", None),
        (2, 1, "a", 5, 1, "more", None),
        (2, 2, "a", 5, 1, "more", None),
        (2, 3, "a", 5, 1, "truncated", None),
        (3, 1, "a", 6, 1, "more", None),
        (3, 2, "lost", None, None, "failed", "no_response"),
        (4, 1, "a", 8, None, "failed", "status_502"),
        (5, 1, "a", None, None, "failed", "no_response"),
    ]


@pytest.mark.parametrize("limit", [1_000, 1], ids=["in a row", "by doubling"])
def test_pagination_without_max_pages_stops_at_last_page_or_cycle(
    spark, group_limit, limit
):
    long_chain = [
        (1, str(n), 200, page([{"id": n}], str(n + 1) if n < 150 else None))
        for n in range(1, 151)
    ]
    links = [(2, "1", "2"), (2, "2", "3"), (2, "3", "2"), (3, "1", "1")]
    cyclic_chains = [
        (request_id, url, 200, page([], next_url))
        for request_id, url, next_url in links
    ]
    requests_df = make_requests_df(spark, ["1"] * 3)
    responses_df = make_responses_df(spark, long_chain + cyclic_chains)
    with group_limit(limit):
        steps = collect_sorted_rows(
            resolve_pagination(requests_df, responses_df).select(
                "request_id", "page_no", "outcome"
            )
        )
    assert len(steps) == 154
    assert [step for step in steps if step[2] != "more"] == [
        (1, 150, "complete"),
        (2, 3, "looped"),
        (3, 1, "looped"),
    ]
    assert collect_sorted_rows(
        paging_losses(requests_df, responses_df).select("request_id", "received")
    ) == [(1, 150)]


def test_load_rejects_failed_requests_and_is_idempotent(spark, store):
    requests_df = make_requests_df(spark, ["a"] * 3)
    responses_df = make_responses_df(
        spark,
        [
            (
                1,
                "a",
                200,
                page(
                    [
                        {"id": 1, "number": "first"},
                        {"id": 1, "number": "last"},
                        {"number": "no id"},
                    ]
                ),
            ),
            (2, "a", 200, page([{"id": 1, "number": "half"}, {"id": 2}], "lost")),
            (3, "a", 200, page([{"id": 3, "number": "looping"}], "a")),
        ],
    )
    for _ in range(2):
        load_pages(store, requests_df, responses_df, max_pages=100)
        assert collect_sorted_rows(store.read("teams").select("id", "number")) == [
            (1, "last"),
            (3, "looping"),
        ]
        incomplete_df = (
            store.quarantine("requests").read().select("request_id", "outcome", "fault")
        )
        assert collect_sorted_rows(incomplete_df) == [
            (2, "failed", "no_response"),
            (3, "truncated", None),
        ]
        assert collect_sorted_rows(store.quarantine("page_records").read()) == [
            (1, 2, "teams", '{"number":"no id"}')
        ]
    assert all(
        store.read(name).columns == schema.names
        for name, schema in schemas.TABLES.items()
    )


def test_read_division_pages_filters_by_event_and_division(spark):
    requests = [(1, "rankings", 10, 1), (2, "rankings", 10, 2), (3, "rankings", 11, 2)]
    responses = [
        (request_id, "a", 200, page([{"id": request_id, "average_points": 43}]))
        for request_id in (1, 2, 3)
    ]
    requests_df = make_df(spark, schemas.REQUESTS, requests)
    responses_df = make_responses_df(spark, responses, "rankings")
    result_df = read_division_pages(
        requests_df, responses_df, "rankings", events=[10], divisions=[2]
    )
    assert collect_sorted_rows(result_df.select("id", "average_points")) == [(2, 43.0)]
