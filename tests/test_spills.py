"""Full rows of a large table must not be sorted, because sorts spill once a task reads a full input split."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from sidewise import schemas
from sidewise.ingest.batches import Batch
from sidewise.ingest.colors import ANY_SHAPE
from sidewise.ingest.loading import merge_responses
from sidewise.operators.skew import MAX_GROUP_ROWS_KEY
from sidewise.ratings.upkeep import commit_with_ratings
from sidewise.sources.buckets import EVENTS_PER_BUCKET, LARGE_EVENTS_PER_BUCKET
from sidewise.streaming.replay import replay
from tests.fake_service import page
from tests.support import (
    alliance,
    make_df,
    make_matches_df,
    collect_sorted_rows,
    session_settings,
    get_shuffled_columns,
)


@pytest.fixture
def moved(spark, monkeypatch):
    """Record the input columns of each Sort and Exchange in Parquet writes. Tables over 100 rows count as large."""
    operator_inputs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plan = spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        operator_inputs.extend(
            re.findall(r"(\w+)#", input_line)
            for input_line in re.findall(r"\) (?:Sort|Exchange).*\nInput (.*)", plan)
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    with session_settings(
        spark, {MAX_GROUP_ROWS_KEY: 100, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield operator_inputs


def measure_spilled_bytes(spark, action):
    """Return the bytes an action spills to disk when sorts are forced to spill at 50 rows."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
        conf = context.env().conf()
        conf.set(threshold_key, "50")
        try:
            action()
        finally:
            conf.remove(threshold_key)
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    return sum(
        context.statusStore().lastStageAttempt(stage_id).diskBytesSpilled()
        for stage_id in stage_ids
    )


def games(spark, note, start=0):
    return spark.range(start, start + 400, 1, 3).selectExpr(
        "id", "id % 40 AS event_id", f"'{note}' AS note"
    )


def test_large_import_does_not_spill_and_restores_session_config(spark, store, moved):
    with session_settings(spark, {EVENTS_PER_BUCKET: 10}):
        assert (
            measure_spilled_bytes(
                spark, lambda: store.import_tables({"games": games(spark, "old")})
            )
            == 0
        )
    assert collect_sorted_rows(store.read("games")) == [
        (key, key % 40, "old") for key in range(400)
    ]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_import_of_wide_event_range_widens_buckets_without_shuffle(spark, store, moved):
    df = games(spark, "old").selectExpr(
        "id", f"event_id * {LARGE_EVENTS_PER_BUCKET} AS event_id", "note"
    )
    table = store.import_tables({"games": df}).table("games")
    assert not moved and len(table.state().homes) == 8
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)
    assert collect_sorted_rows(
        table.read(events=[7 * LARGE_EVENTS_PER_BUCKET])
    ) == collect_sorted_rows(df.filter("id % 40 = 7"))


def test_task_with_more_buckets_than_file_writers_preserves_all_rows(
    spark, store, moved
):
    df = spark.range(0, 600, 1, 1).selectExpr("id", "id % 50 AS event_id")
    with session_settings(spark, {EVENTS_PER_BUCKET: 1}):
        assert collect_sorted_rows(
            store.import_tables({"games": df}).read("games")
        ) == collect_sorted_rows(df)


def test_large_merge_does_not_sort_or_shuffle_existing_or_incoming_rows(
    spark, store, moved
):
    with session_settings(spark, {EVENTS_PER_BUCKET: 10}):
        table = store.table("games").overwrite(games(spark, "old")).table
    moved.clear()
    table.merge(
        games(spark, "new", start=300).selectExpr("note", "7L AS seq", "event_id", "id")
    )
    assert not any("note" in columns for columns in moved)
    expected = [
        (key, key % 40, *(("old", None) if key < 300 else ("new", 7)))
        for key in range(700)
    ]
    assert collect_sorted_rows(table.read()) == expected


@pytest.fixture
def feed(spark, tmp_path):
    """Return a feed of 100 records with three versions each, some duplicated, plus one record with a null ID."""
    rows = [
        (seq, seq % 100, f"note {seq}") for seq in [*range(300), *range(250, 300)]
    ] + [(300, None, "no id")]
    make_df(spark, "seq long, id long, note string", rows).repartition(3).write.parquet(
        str(tmp_path / "feed")
    )
    return spark.read.parquet(str(tmp_path / "feed"))


def test_large_feed_is_deduplicated_using_only_ids_and_versions(feed, moved):
    latest_df = Batch.of_feed("matches", feed).winners
    assert not any(
        "note" in columns for columns in moved + get_shuffled_columns(latest_df)
    )
    assert collect_sorted_rows(latest_df) == [
        (seq, seq % 100, f"note {seq}") for seq in range(200, 300)
    ]


@pytest.mark.parametrize("shape", ["exploded", "united", "chosen"])
def test_large_derived_feed_is_deduplicated_to_latest_record_per_id(
    spark, feed, moved, shape
):
    derived_feeds = {
        "exploded": feed.selectExpr(
            "explode(array(seq, seq - 1000)) AS seq", "id", "note"
        ),
        "united": feed.union(feed),
        "chosen": feed.join(spark.range(100), "id", "left_semi").select(*feed.columns),
    }
    latest_df = Batch.of_feed("matches", derived_feeds[shape]).winners
    assert collect_sorted_rows(latest_df) == [
        (seq, seq % 100, f"note {seq}") for seq in range(200, 300)
    ]


def test_matches_of_affected_events_are_filtered_without_shuffle(spark, store, moved):
    matches = (
        store.table("matches").overwrite(make_df(spark, schemas.MATCHES, [])).table
    )
    merge = matches.prepare_merge(make_matches_df(spark, [((1,), (2,), (30, 60))]))
    moved.clear()
    commit_with_ratings(merge, store.table("ratings"))
    assert not any("red_score" in columns for columns in moved)
    assert collect_sorted_rows(store.read("ratings").select("team_id", "opr")) == [
        (1, 30.0),
        (2, 60.0),
    ]


def test_replay_writes_rows_without_spilling(spark):
    df = spark.range(0, 400, 1, 2).selectExpr(
        "id AS response_id", "'body ' || id AS body"
    )
    assert measure_spilled_bytes(spark, lambda: replay(df, "response_id")) == 0


def test_merging_responses_evolves_large_table_schema_without_spilling(spark, store):
    records = [
        {"id": 150, "event": {"id": 39}, "alliances": [alliance("green", 9, 71)]}
    ]
    response = {
        "response_id": 1,
        "resource": "matches",
        "status": 200,
        "body": page(records),
    }
    responses = make_df(spark, schemas.RESPONSES, [response])
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: 100}):
        table = store.table("matches").overwrite(games(spark, "old")).table
        assert (
            measure_spilled_bytes(
                spark, lambda: merge_responses(store, responses, ANY_SHAPE)
            )
            == 0
        )
    expected = [
        (150, 39, None, 71) if key == 150 else (key, key % 40, "old", None)
        for key in range(400)
    ]
    assert (
        collect_sorted_rows(table.read().select("id", "event_id", "note", "green_0_id"))
        == expected
    )
