import random
import re
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, struct, when

from sidewise import files, schemas
from sidewise.ingest.batches import Batch
from sidewise.ingest.loading import merge_responses
from sidewise.operators.skew import MAX_GROUP_ROWS_KEY
from sidewise.sources.buckets import EVENTS_PER_BUCKET, MAX_BUCKETS
from sidewise.sources.store import Table
from tests.fake_service import page
from tests.support import (
    get_executed_plan,
    make_df,
    collect_sorted_rows,
    session_settings,
)

GAME_SCHEMA = "id long, event_id long, seq long"
PAIR_SCHEMA = "id long, value string"


@pytest.fixture
def table(spark, store):
    table = store.table("pairs")
    table.merge(make_df(spark, PAIR_SCHEMA, [(1, "a"), (2, "b")]))
    return table


@pytest.fixture
def games(spark, tmp_path):
    """Return a table of 40 events with 10 games each, partitioned into 4 buckets of 10 events."""
    games = Table(spark, str(tmp_path / "folder with spaces, and a comma"))
    with session_settings(spark, {EVENTS_PER_BUCKET: 10}):
        games.overwrite(
            spark.range(400).selectExpr("id", "id DIV 10 AS event_id", "0L AS seq")
        )
    return games


def test_read_returns_none_for_missing_table_and_keeps_schema_of_empty_table(
    spark, store
):
    assert store.read("pairs") is None
    store.table("pairs").merge(make_df(spark, PAIR_SCHEMA, []))
    assert (
        store.read("pairs").columns == ["id", "value"] and store.read("pairs").isEmpty()
    )


def test_merge_upserts_full_rows_and_is_idempotent(spark, table):
    for batch in ([(2, None), (3, "d")], [(2, None), (3, "d")], []):
        assert table.merge(make_df(spark, PAIR_SCHEMA, batch)).batch_rows == len(batch)
        assert collect_sorted_rows(table.read()) == [(1, "a"), (2, None), (3, "d")]


def test_merge_adds_new_columns_but_rejects_incompatible_types(spark, table):
    table.merge(make_df(spark, "id long, extra int, _origin int", [(2, 5, 9)]))
    assert collect_sorted_rows(table.read()) == [(1, "a", None), (2, None, 5)]
    assert table.read(provenance=True).columns == ["id", "value", "extra", "_origin"]
    with pytest.raises(TypeError, match="value"):
        table.merge(make_df(spark, "id long, value int", [(1, 1)]))


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(8).withColumn(
        "value", when(col("id") == 7, raise_error("disk full")).otherwise("x")
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.merge(failing_df)
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_prepared_change_is_invisible_until_commit_and_readers_keep_their_snapshot(
    spark, table
):
    snapshot_df = table.read()
    change = table.prepare_merge(make_df(spark, PAIR_SCHEMA, [(2, "c")]))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(change.before)
        == [(1, "a"), (2, "b")]
    )
    assert collect_sorted_rows(change.replaced) == [(2, "b")]
    change.commit()
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(change.after)
        == [(1, "a"), (2, "c")]
    )
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b")]


def test_second_concurrent_commit_fails(spark, table):
    first, second = (
        table.prepare_merge(make_df(spark, PAIR_SCHEMA, [(3, value)])) for value in "xy"
    )
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()


def test_crash_before_commit_leaves_table_unchanged_and_allows_later_merges(
    spark, table, monkeypatch
):
    def failing_move(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(files, "move", failing_move)
        table.merge(make_df(spark, PAIR_SCHEMA, [(1, "lost")]))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    assert collect_sorted_rows(
        table.merge(make_df(spark, PAIR_SCHEMA, [(2, "c")])).after
    ) == [(1, "a"), (2, "c")]


@pytest.mark.parametrize(
    "versioned", [False, True], ids=["merge", "merge of the newest"]
)
def test_merge_reads_existing_rows_with_partition_pruning(
    spark, games, monkeypatch, versioned
):
    written_dfs, original_write = [], Table._write
    monkeypatch.setattr(
        Table,
        "_write",
        lambda *args: written_dfs.append(args[4]) or original_write(*args),
    )
    batch_df = make_df(spark, GAME_SCHEMA, [(150, 15, 1), (400, 16, 1)])
    change = (
        games.prepare_newest(batch_df, ["id"], ["seq"]).commit()
        if versioned
        else games.merge(batch_df)
    )

    filters = re.findall(
        r"PartitionFilters: \[(.*?)\]", get_executed_plan(written_dfs[0])
    )
    assert {re.sub(r"#\d+", "", expr) for expr in filters if expr} == {
        "isnotnull(_bucket), (_bucket = 1)"
    }
    assert change.buckets == [1] and games.state().homes == {0: 1, 1: 2, 2: 1, 3: 1}
    assert (
        collect_sorted_rows(games.read().filter("seq = 1"))
        == collect_sorted_rows(batch_df)
        and games.read().count() == 401
    )


def test_read_near_and_merge_by_event_skip_unrelated_buckets(spark, games):
    # Corrupt the files in buckets 1 and 2 so that any attempt to read them fails.
    for file in Path(games.path).glob("*/_bucket=[12]/*.parquet"):
        file.write_bytes(b"not Parquet")
    pruned_df = games.read_near(
        make_df(spark, "event_id long", [(3,), (39,), (10**12,)])
    )
    assert {row.event_id // 10 for row in pruned_df.collect()} == {0, 3}
    assert games.merge(
        make_df(spark, GAME_SCHEMA, [(0, 3, 1)]), ["event_id"]
    ).buckets == [0]


def match_feed(spark, match_ids, event_id_col):
    null_cols = {
        field.name: lit(None).cast(field.dataType) for field in schemas.MATCH_FEED
    }
    value_cols = {
        "seq": col("id"),
        "id": col("id"),
        "event": struct(event_id_col.alias("id"), lit("code").alias("code")),
    }
    return Batch.of_feed(
        "matches",
        spark.range(match_ids.start, match_ids.stop).withColumns(
            null_cols | value_cols
        ),
    )


def test_single_event_merge_rewrites_only_its_bucket_and_source_bucket_of_moved_match(
    spark, store
):
    full_batch = match_feed(spark, range(32_000), col("id") % 500)
    with session_settings(spark, {EVENTS_PER_BUCKET: 25}):
        assert (
            len(full_batch.load(store).buckets) == 20
            and not store.table("matches").retired_folders()
        )
    assert full_batch.narrowed(lambda df: df.filter("event.id = 77")).load(
        store
    ).buckets == [3]

    assert match_feed(spark, range(5, 6), lit(499).cast("long")).load(
        store
    ).buckets == [0, 19]
    assert collect_sorted_rows(
        store.read("matches").filter("id = 5").select("event_id")
    ) == [(499,)]
    assert store.read("matches").count() == 32_000


def test_moved_key_lookup_pushes_down_key_range_with_many_buckets(spark, games):
    state = games.state()
    key_range_filter = state.bucketing.near(
        make_df(spark, "id long", [(7,), (9,)]), stored_buckets=10_000
    )
    assert "GreaterThanOrEqual(id,7), LessThanOrEqual(id,9)" in get_executed_plan(
        games.scan(state).filter(key_range_filter)
    )


def test_random_merges_match_dict_reference_model(spark, store):
    rng = random.Random(4)
    table = store.table("games")
    expected = {}
    event_ids = [None, -(2**63), -3, 0, 1, 2, 5, 9, 2**63 - 1]
    with session_settings(spark, {EVENTS_PER_BUCKET: 2, MAX_BUCKETS: 4}):
        for step in range(9):
            rows = [
                (key, rng.choice(event_ids), 9 * rng.randrange(9) + step)
                for key in rng.sample(range(9), 4)
            ]
            batch_df, before = make_df(spark, GAME_SCHEMA, rows), dict(expected)
            if step % 3 == 0:
                change = table.prepare_merge(batch_df)
            elif step % 3 == 1:
                change = table.prepare_newest(batch_df.union(batch_df), ["id"], ["seq"])
                rows = [
                    row
                    for row in rows
                    if row[0] not in before or row[2] > before[row[0]][2]
                ]
            else:
                change, rows = table.prepare_append(batch_df, ["id"]), [
                    row for row in rows if row[0] not in before
                ]
            expected |= {row[0]: row for row in rows}
            assert collect_sorted_rows(change.batch) == sorted(rows)
            assert collect_sorted_rows(change.replaced) == sorted(
                before[row[0]] for row in rows if row[0] in before
            )
            assert (
                collect_sorted_rows(change.after)
                == collect_sorted_rows(change.commit().table.read())
                == sorted(expected.values())
            )


def test_emptied_bucket_stays_empty_after_retired_folders_are_deleted(spark, games):
    games.prepare_merge(
        make_df(spark, GAME_SCHEMA, []), stale=spark.range(100, 200)
    ).commit()
    games.merge(make_df(spark, GAME_SCHEMA, [(0, 0, 1)]))
    games.merge(make_df(spark, GAME_SCHEMA, [(0, 0, 2)]))
    expected_retired = [
        "_generation=1/_bucket=0",
        "_generation=1/_bucket=1",
        "_generation=3",
    ]
    assert games.retired_folders() == [
        f"{games.path}/{folder}" for folder in expected_retired
    ]
    for folder in games.retired_folders():
        shutil.rmtree(folder)
    assert collect_sorted_rows(games.read()) == [
        (key, key // 10, 2 * (key == 0)) for key in [*range(100), *range(200, 400)]
    ]
    assert collect_sorted_rows(
        games.overwrite(make_df(spark, PAIR_SCHEMA, [(1, "a")])).table.read()
    ) == [(1, "a")]


def test_loading_table_state_does_not_list_superseded_generations(
    spark, games, monkeypatch
):
    games.merge(make_df(spark, GAME_SCHEMA, [(0, 0, 1)]))
    for run in range(20):
        games.annotate(run=run)
    listed_paths = []
    original_matching = files.matching
    monkeypatch.setattr(
        files,
        "matching",
        lambda *args: listed_paths.extend(original_matching(*args))
        or original_matching(*args),
    )
    assert games.state().homes == {0: 2, 1: 1, 2: 1, 3: 1}
    assert set(re.findall(r"_generation=(\d+)/", " ".join(listed_paths))) == {
        "1",
        "2",
        "22",
    }


def test_read_raises_when_referenced_generation_is_missing(spark, games):
    games.merge(make_df(spark, GAME_SCHEMA, [(0, 0, 1)]))
    shutil.rmtree(f"{games.path}/_generation=1")
    with pytest.raises(FileNotFoundError, match="_generation=1 "):
        games.read()


def test_bucket_layout_is_unchanged_until_rebucket(spark, games):
    games.annotate(run=7)
    with session_settings(spark, {EVENTS_PER_BUCKET: 20}):
        assert games.merge(make_df(spark, GAME_SCHEMA, [(399, 39, 1)])).buckets == [3]
        before = collect_sorted_rows(games.read())
        games.rebucket()
    assert collect_sorted_rows(games.read()) == before and games.state().notes == {
        "run": 7
    }
    assert games.merge(make_df(spark, GAME_SCHEMA, [(399, 39, 2)])).buckets == [1]


def test_skewed_event_is_written_by_multiple_tasks(spark, store):
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "id", "if(id % 4 = 0, 5000, 1) AS event_id"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": 40_000}
    ):
        written_files = store.table("games").overwrite(skewed_df).after.inputFiles()
    assert sum("_bucket=0/" in file for file in written_files) >= 3


def test_append_new_skips_existing_keys_and_avoids_small_files(spark, table):
    for key in (3, 4, 5, 6):
        table.append_new(
            make_df(spark, PAIR_SCHEMA, [(1, "again"), (key, "new")]), ["id"]
        )
    assert collect_sorted_rows(table.read()) == [
        (1, "a"),
        (2, "b"),
        (3, "new"),
        (4, "new"),
        (5, "new"),
        (6, "new"),
    ]
    assert len(table.read().inputFiles()) == 1


def test_valid_pages_do_not_rewrite_other_tables_or_quarantine(spark, store):
    tables = [
        store.table("teams"),
        store.table("events"),
        store.quarantine("page_records"),
    ]

    def merge_and_get_generations(response_id, records):
        response = {
            "response_id": response_id,
            "resource": "teams",
            "status": 200,
            "body": page(records),
        }
        merge_responses(store, make_df(spark, schemas.RESPONSES, [response]))
        return [table.state().generation for table in tables]

    assert merge_and_get_generations(1, [{"id": 1}]) == [1, 1, 1]
    assert merge_and_get_generations(2, [{"id": 2}]) == [2, 1, 1]
    assert merge_and_get_generations(3, [{"number": "7A"}]) == [2, 1, 2]


def test_page_merge_rewrites_affected_buckets_and_scans_only_others_for_moved_keys(
    spark, store, monkeypatch
):
    with session_settings(spark, {EVENTS_PER_BUCKET: 10}):
        match_feed(spark, range(40), col("id")).load(store)
    lookup_calls = []
    original_holding = Table._holding
    monkeypatch.setattr(
        Table,
        "_holding",
        lambda *args: lookup_calls.append(args) or original_holding(*args),
    )

    def merge_and_get_bucket_generations(response_id, event_by_match):
        records = [
            {"id": match_id, "event": {"id": event_id}}
            for match_id, event_id in event_by_match.items()
        ]
        response = {
            "response_id": response_id,
            "resource": "matches",
            "status": 200,
            "body": page(records),
        }
        merge_responses(store, make_df(spark, schemas.RESPONSES, [response]))
        return store.table("matches").state().homes

    assert (
        merge_and_get_bucket_generations(1, {15: 55, 40: None, None: 30})
        == {0: 2, 1: 2, 2: 1, 3: 1, 5: 2}
        and len(lookup_calls) == 1
    )
    all_bucket_updates = {1: 11, 11: 21, 21: 31, 31: 51, 41: 1}
    assert (
        merge_and_get_bucket_generations(2, all_bucket_updates)
        == dict.fromkeys([0, 1, 2, 3, 5], 3)
        and len(lookup_calls) == 1
    )
    expected = (
        {match_id: match_id for match_id in range(40)}
        | {15: 55, 40: None}
        | all_bucket_updates
    )
    assert collect_sorted_rows(
        store.read("matches").select("id", "event_id")
    ) == sorted(expected.items())


def test_importing_many_small_events_avoids_small_files(spark, store):
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: 50_000}):
        store.import_tables(
            {"games": spark.range(0, 60_000, 1, 1).selectExpr("id", "id AS event_id")}
        )
    assert (
        len(store.read("games").inputFiles()) <= 4
        and store.read("games").count() == 60_000
    )
