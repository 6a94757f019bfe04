"""Merging a small batch into a large table must scan the table only once."""

import pytest

from sidewise.operators.skew import MAX_GROUP_ROWS_KEY
from sidewise.sources import in_place
from tests.support import (
    make_df,
    collect_sorted_rows,
    count_rows_read,
    session_settings,
    get_shuffled_columns,
)

GAME_SCHEMA = "event_id long, id long, name string"
STORED_ROWS = [(key // 10, key, "old") for key in range(400)]
EDGE_CASE_ROWS = [
    (1, None, "no key"),
    (30, 7, "again"),
    (0, 8, "old"),
    (None, 450, None),
]


@pytest.fixture
def table(spark, store):
    """Provide a table that exceeds the large-table threshold and contains null and duplicate keys."""
    with session_settings(
        spark, {MAX_GROUP_ROWS_KEY: 100, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield store.table("matches").overwrite(
            make_df(spark, GAME_SCHEMA, STORED_ROWS + EDGE_CASE_ROWS)
        ).table


@pytest.fixture(params=["by key", "by position"])
def either_way(request, monkeypatch):
    if request.param == "by position":
        monkeypatch.setattr(in_place, "MAX_BROADCAST_IDS", 0)


def test_small_batch_is_merged_in_single_scan(spark, table):
    assert (
        count_rows_read(
            spark,
            lambda: table.merge(
                make_df(spark, GAME_SCHEMA, [(0, 3, "new"), (39, 399, "new")])
            ),
        )
        < 1.5 * 400
    )


def test_large_batch_is_not_broadcast(spark, table):
    change = table.merge(make_df(spark, GAME_SCHEMA, STORED_ROWS[:101]))
    assert "_hits" in change.replaced._jdf.queryExecution().optimizedPlan().toString()


def test_merge_uses_join_semantics_for_null_and_duplicate_keys(
    spark, table, either_way
):
    batch = [
        (0, 7, "new"),
        (0, 7, "new"),
        (None, 64, "new"),
        (5, 450, None),
        (77, 500, "new"),
        (2, None, "new"),
    ]
    change = table.merge(make_df(spark, GAME_SCHEMA, batch))
    replaced_rows = [
        row for row in STORED_ROWS + EDGE_CASE_ROWS if row[1] in (7, 64, 450)
    ]
    unchanged_rows = [
        row for row in STORED_ROWS + EDGE_CASE_ROWS if row not in replaced_rows
    ]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        make_df(spark, GAME_SCHEMA, unchanged_rows + batch)
    )
    assert not get_shuffled_columns(change.replaced)
    assert collect_sorted_rows(change.replaced) == collect_sorted_rows(
        make_df(spark, GAME_SCHEMA, replaced_rows)
    )
