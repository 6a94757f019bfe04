from datetime import datetime

from sidewise import schemas
from sidewise.ingest.inference import load_inferred
from sidewise.ingest.loading import merge_responses
from sidewise.sources.dataset import Dataset
from sidewise.sources.store import create_scratch_store
from tests.fake_service import page
from tests.support import (
    alliance,
    assert_same_rows,
    make_responses_df,
    collect_sorted_rows,
)


def load(store, records, **limits):
    load_inferred(
        store,
        "matches",
        make_responses_df(store.spark, [(1, "a", 200, page(records))], "matches"),
        **limits,
    )
    return store.read("matches")


def test_infers_schema_and_later_batches_add_columns_without_changing_types(store):
    initial_df = load(
        store,
        [
            {
                "id": 1,
                "points": 43,
                "code": "007",
                "at": "2024-01-05T10:00:00-05:00",
                "tags": [1],
                "unused": None,
            },
            {
                "id": 2,
                "points": 57.5,
                "Open Air": True,
                "at": "2024-01-06T00:00:00Z",
                "alliances": [alliance("red", 5, 8)],
            },
            {"id": 3, "at": "TBD"},
            {"points": 1},
        ],
    )
    expected_types = {
        "id": "bigint",
        "at": "timestamp",
        "at__text": "string",
        "code": "string",
        "open_air": "boolean",
        "points": "double",
        "red_0_id": "bigint",
        "red_0_name": "string",
        "red_score": "bigint",
        "tags": "string",
    }
    assert dict(initial_df.dtypes) == expected_types

    evolved_df = load(
        store,
        [
            {
                "id": 4,
                "points": "many",
                "code": 12,
                "alliances": [alliance("green", 6, None, 9)],
            }
        ],
    )
    assert expected_types.items() <= dict(evolved_df.dtypes).items()
    assert collect_sorted_rows(
        evolved_df.select(
            "id",
            "at",
            "at__text",
            "code",
            "points",
            "points__text",
            "tags",
            "green_1_id",
        )
    ) == [
        (1, datetime(2024, 1, 5, 15), None, "007", 43.0, None, "[1]", None),
        (2, datetime(2024, 1, 6), None, None, 57.5, None, None, None),
        (3, None, "TBD", None, None, None, None, None),
        (4, None, None, "12", None, "many", None, 9),
    ]


def test_type_mismatch_column_does_not_collide_with_source_field(store):
    df = load(
        store,
        [{"id": 1, "n": 1, "n_text": "real"}, {"id": 2, "n": 2}, {"id": 3, "n": "few"}],
    )
    expected = [(1, 1, "real", None), (2, 2, None, None), (3, None, None, "few")]
    assert collect_sorted_rows(df.select("id", "n", "n_text", "n__text")) == expected


def test_prefixes_empty_and_leading_underscore_keys(store):
    assert load(store, [{"id": 1, "_links": "a", "": "b"}]).columns == [
        "id",
        "field",
        "field_links",
    ]


def test_colliding_keys_get_distinct_stable_column_names(store):
    load(
        store,
        [
            {
                "id": 1,
                "ID": "keep",
                "name": "a",
                "Name": "b",
                "event": {"id": 5},
                "event_id": 6,
            }
        ],
    )
    assert [
        row.asDict()
        for row in load(store, [{"id": 2, "name": "c", "event_id": 7}])
        .orderBy("id")
        .collect()
    ] == [
        {
            "id": 1,
            "id__2": "keep",
            "name": "b",
            "name__2": "a",
            "event_id": 5,
            "event_id__2": 6,
        },
        {
            "id": 2,
            "id__2": None,
            "name": None,
            "name__2": "c",
            "event_id": None,
            "event_id__2": 7,
        },
    ]


def test_preserves_unknown_alliance_and_seat_fields(store):
    red_alliance = {
        "color": "red",
        "bonus": 4,
        "teams": [{"team": {"id": 8}, "sitting": True}, None],
    }
    row = (
        load(store, [{"id": 1, "alliances": [red_alliance, None], "red": {"bonus": 9}}])
        .first()
        .asDict()
    )
    assert row == {
        "id": 1,
        "red_0_id": 8,
        "red_bonus": 9,
        "red_bonus__2": 4,
        "red_seat_0_sitting": True,
    }


def test_stores_overflow_fields_in_map_and_deeply_nested_objects_as_json(store):
    wide_fields = {f"field{i}": i for i in range(1_001)}
    records = [
        {"id": 1, **wide_fields, "a": {"b": {"c": 1}}},
        {"id": 2, "a": {"b": {"c": 2}}},
    ]
    row = load(store, records, max_columns=2, max_depth=2).orderBy("id").first()
    assert (row.a_b, row.field0) == ('{"c":1}', 0)
    assert row.surplus__fields == {
        f"/{key}": str(value) for key, value in wide_fields.items() if value
    }


def test_quarantines_invalid_pages_and_records_without_id(spark, store):
    responses = [(1, "a", 200, page([{"id": 1}, {"name": "x"}])), (1, "b", 502, "down")]
    load_inferred(store, "matches", make_responses_df(spark, responses, "matches"))
    assert collect_sorted_rows(
        store.quarantine("matches_page_records").read().select("record")
    ) == [('{"name":"x"}',)]
    assert collect_sorted_rows(
        store.quarantine("matches_responses").read().select("body", "fault")
    ) == [("down", "status_502")]


def test_inferred_schema_load_matches_explicit_schema_load(spark, store, small_dir):
    responses_df = Dataset(spark, small_dir).responses()
    explicit_schema_store = create_scratch_store(spark)
    load_inferred(store, "matches", responses_df)
    merge_responses(explicit_schema_store, responses_df)
    assert_same_rows(
        store.read("matches").select(schemas.MATCHES.names),
        explicit_schema_store.read("matches"),
    )
