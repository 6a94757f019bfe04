"""Merging pages must not read other tables' records, or compare stored rows that are older than every page."""

import pytest

from sidewise import schemas
from sidewise.ingest.loading import merge_responses
from sidewise.operators.skew import MAX_GROUP_ROWS_KEY
from tests.fake_service import page
from tests.support import (
    make_df,
    collect_sorted_rows,
    count_rows_read,
    session_settings,
)


def response(response_id, records, resource="matches", status=200):
    return {
        "response_id": response_id,
        "resource": resource,
        "status": status,
        "body": page(records),
    }


def make_named_records(name, *ids):
    return [{"id": record_id, "name": name} for record_id in ids]


def merge(store, *responses):
    merge_responses(
        store, make_df(store.spark, schemas.RESPONSES, responses).coalesce(1)
    )


def test_tables_and_quarantine_read_only_their_own_records(spark, store):
    pages = [
        response(response_id, make_named_records("new", *range(100), None), name)
        for response_id, name in enumerate(schemas.TABLES)
    ]
    assert (
        count_rows_read(
            spark, lambda: merge(store, *pages, response(9, [], status=500))
        )
        < 450
    )
    assert [store.read(name).count() for name in schemas.TABLES] == [100] * 4
    assert [
        store.quarantine(name).read().count() for name in ("responses", "page_records")
    ] == [1, 4]


def test_skips_version_comparison_for_stored_rows_older_than_all_pages(spark, store):
    store.table("matches").overwrite(
        spark.range(400).selectExpr("id", "1L AS event_id", "'old' AS name")
    )
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: 100}):
        for response_id in (1, 2):
            # One scan finds the replaced rows by key, and another copies the unchanged rows.
            assert (
                count_rows_read(
                    spark,
                    lambda: merge(
                        store,
                        response(
                            response_id, make_named_records(f"page {response_id}", 7)
                        ),
                    ),
                )
                < 2.5 * 400
            )
    assert collect_sorted_rows(
        store.read("matches").filter("name != 'old'").select("id", "name")
    ) == [(7, "page 2")]


def test_small_page_batch_is_merged_into_large_table_in_single_scan(spark, store):
    store.table("matches").overwrite(
        spark.range(400).selectExpr("id", "1L AS event_id", "'old' AS name")
    )
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: 100}):
        for response_id in (2, 1):
            assert (
                count_rows_read(
                    spark,
                    lambda: merge(
                        store,
                        response(
                            response_id, make_named_records(f"page {response_id}", 7, 7)
                        ),
                    ),
                )
                < 1.5 * 400
            )
    assert collect_sorted_rows(
        store.read("matches").filter("name != 'old'").select("id", "name")
    ) == [(7, "page 2")]


@pytest.mark.parametrize(
    "limit", [2, 5, 1_000], ids=["large", "large with few pages", "small"]
)
def test_late_pages_do_not_overwrite_newer_rows_with_duplicate_ids_or_null_ids_or_versions(
    spark, store, limit
):
    stored_rows = [
        (1, 5, 3),
        (1, 2, 0),
        (2, 6, 0),
        (3, 5, 0),
        (4, None, None),
        (5, 1, 0),
    ]
    stored_rows += [(6, 1, 0), (6, 1, 0), (None, 9, 0)]
    stored_df = make_df(
        spark, "id long, _response_id long, _position long", stored_rows
    )
    store.table("matches").overwrite(stored_df.selectExpr("*", "'old' AS name"))
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: limit}):
        merge(
            store,
            response(5, make_named_records("new", 1, 2, 3, 4)),
            response(7, make_named_records("other", 1), "awards"),
        )
        merge(
            store,
            response(None, make_named_records("unnumbered", 5, 8)),
            response(8, make_named_records("new", 9)),
            response(9, [], None),
        )
    unchanged_rows = [(key, "old") for key in (1, 2, 5, 6, 6, None)]
    upserted_rows = [(3, "new"), (4, "new"), (8, "unnumbered"), (9, "new")]
    assert set(store.read("matches").select("id", "name").collect()) == {
        *unchanged_rows,
        *upserted_rows,
    }
    assert store.read("matches").count() == len(unchanged_rows + upserted_rows)
