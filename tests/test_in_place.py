"""Unchanged rows of a large table must be rewritten to new files without a shuffle."""

import pytest
from pyspark.sql import DataFrameWriter

from sidewise import schemas
from sidewise.ingest.colors import ANY_SHAPE
from sidewise.ingest.loading import merge_responses
from sidewise.operators.skew import MAX_GROUP_ROWS_KEY
from sidewise.sources.buckets import EVENTS_PER_BUCKET
from tests.fake_service import page
from tests.support import (
    alliance,
    make_df,
    collect_sorted_rows,
    session_settings,
    get_shuffled_columns,
)

GAME_SCHEMA = "id long, event_id long, seq long"
STORED_ROWS = [(key, key // 10, 5, f"note {key}") for key in range(400)]


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Record the columns of each exchange in Parquet writes, treating tables over 100 rows as large."""
    exchanges = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        exchanges.extend(get_shuffled_columns(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    large_table_conf = {
        MAX_GROUP_ROWS_KEY: 100,
        EVENTS_PER_BUCKET: 10,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, large_table_conf):
        yield exchanges


def games(spark):
    return spark.range(0, 400, 1, 3).selectExpr(
        "id", "id DIV 10 AS event_id", "5L AS seq", "'note ' || id AS note"
    )


def create_games_table(store, shuffled, name="games"):
    table = store.table(name).overwrite(games(store.spark)).table
    shuffled.clear()
    return table


def test_import_shuffles_only_when_input_is_not_clustered_by_bucket(
    spark, store, shuffled
):
    assert (
        collect_sorted_rows(store.import_tables({"games": games(spark)}).read("games"))
        == STORED_ROWS
        and not shuffled
    )
    unclustered_df = spark.range(0, 400, 1, 8).selectExpr(
        "id", "id % 16 * 10 AS event_id"
    )
    assert (
        len(store.import_tables({"mixed": unclustered_df}).read("mixed").inputFiles())
        == 16
    )


def test_merge_shuffles_only_keys_and_uses_join_semantics_for_null_and_duplicate_keys(
    spark, store, shuffled
):
    edge_case_rows = [(None, 1, 5, "no key"), (7, 30, 5, "again"), (8, 0, 5, "note 8")]
    table = (
        store.table("games")
        .overwrite(
            make_df(spark, f"{GAME_SCHEMA}, note string", STORED_ROWS + edge_case_rows)
        )
        .table
    )
    shuffled.clear()
    batch = [
        (0, 0, 6),
        (7, 0, 6),
        (63, 39, 6),
        (64, None, 6),
        (500, 77, 6),
        (None, 2, 6),
    ]
    table.merge(make_df(spark, GAME_SCHEMA, batch))
    expected = [
        row for row in STORED_ROWS + edge_case_rows if row[0] not in (0, 7, 63, 64)
    ] + [(*row, None) for row in batch]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        make_df(spark, f"{GAME_SCHEMA}, note string", expected)
    )
    # Only the incoming batch may be shuffled with all of its columns.
    assert sum("note" in columns for columns in shuffled) <= 1


def test_replacing_events_does_not_shuffle_unchanged_rows(spark, store, shuffled):
    table = create_games_table(store, shuffled)
    stale_events_df = spark.range(9, 20).toDF("event_id")
    table.prepare_merge(
        make_df(spark, GAME_SCHEMA, [(900, 9, 6)]), ["event_id"], stale=stale_events_df
    ).commit()
    assert collect_sorted_rows(table.read()) == [
        *STORED_ROWS[:90],
        *STORED_ROWS[200:],
        (900, 9, 6, None),
    ]
    assert sum("note" in columns for columns in shuffled) <= 1


def test_latest_version_merge_shuffles_only_rows_with_matching_keys(
    spark, store, shuffled
):
    table = create_games_table(store, shuffled)
    batch = [(1, 0, 4), (150, 15, 6), (150, 39, 7), (400, 2, 1)]
    table.prepare_newest(make_df(spark, GAME_SCHEMA, batch), ["id"], ["seq"]).commit()
    assert collect_sorted_rows(table.read()) == [
        *STORED_ROWS[:150],
        (150, 39, 7, None),
        *STORED_ROWS[151:],
        (400, 2, 1, None),
    ]
    # One shuffle compares matched rows with the batch; the other repartitions the latest versions by bucket.
    assert sum("note" in columns for columns in shuffled) == 2


def test_page_merge_evolves_large_table_schema_without_shuffling_unchanged_rows(
    spark, store, shuffled
):
    table = create_games_table(store, shuffled, "matches")
    records = [
        {"id": 150, "event": {"id": 39}, "alliances": [alliance("green", 9, 71)]}
    ]
    response = {
        "response_id": 1,
        "resource": "matches",
        "status": 200,
        "body": page(records),
    }
    merge_responses(store, make_df(spark, schemas.RESPONSES, [response]), ANY_SHAPE)
    expected = [
        (150, 39, None, 71) if key == 150 else (key, event_id, note, None)
        for key, event_id, _, note in STORED_ROWS
    ]
    assert (
        collect_sorted_rows(table.read().select("id", "event_id", "note", "green_0_id"))
        == expected
    )
    assert sum("note" in columns for columns in shuffled) == 2


def test_replaced_rows_are_read_without_shuffle(spark, store, shuffled):
    change = create_games_table(store, shuffled).merge(
        make_df(spark, GAME_SCHEMA, [(3, 39, 6), (128, 12, 6), (400, 2, 6)])
    )
    assert not get_shuffled_columns(change.replaced)
    assert collect_sorted_rows(change.replaced) == [STORED_ROWS[3], STORED_ROWS[128]]
