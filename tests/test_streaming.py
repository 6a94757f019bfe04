"""Test that streams produce correct results despite out-of-order rows, duplicates, crashes and restarts."""

import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from sidewise import schemas
from sidewise.sources.buckets import EVENTS_PER_BUCKET
from sidewise.sources.dataset import Dataset
from sidewise.sources.landing import write_responses, stream_landed_responses
from sidewise.sources.store import Table
from sidewise.statements import load_statement
from sidewise.streaming import matches, pages, standings
from sidewise.streaming.replay import replay
from sidewise.streaming.runner import StreamConfig
from tests.fake_service import page
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    get_executed_plan,
    make_df,
    make_responses_df,
    collect_sorted_rows,
    run_sql,
    session_settings,
)

MATCH_STREAMS = {
    "stream_live_ratings": matches.keep_ratings,
    "stream_event_progress": matches.keep_progress,
    "stream_team_records": matches.keep_team_records,
}


@pytest.fixture
def rough_run(spark, tmp_path, monkeypatch):
    """Return a runner that streams a non-contiguous subset of the rows, then all of them.

    The second micro-batch crashes once, just before or after the given table is published, and is then retried.
    """

    def run_with_crash(df, order_col, start_query, failing_table, crash_after_publish):
        landing_dir = str(tmp_path / "landing")
        original_publish = Table.publish

        def run_stream():
            stream_df = spark.readStream.schema(df.schema).parquet(landing_dir)
            start_query(
                stream_df, StreamConfig(str(tmp_path / "progress"))
            ).awaitTermination()

        def failing_publish(self, version):
            if self.path != failing_table.path or crash_after_publish:
                original_publish(self, version)
            if self.path == failing_table.path:
                raise OSError("power cut")

        df.filter(col(order_col) % 7 >= 3).write.mode("append").parquet(landing_dir)
        run_stream()
        df.write.mode("append").parquet(landing_dir)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Table, "publish", failing_publish)
            run_stream()
        run_stream()

    return run_with_crash


@pytest.mark.parametrize(
    "published", [False, True], ids=["between the tables", "after both tables"]
)
@pytest.mark.parametrize("name", MATCH_STREAMS)
def test_match_streams_recover_from_crash(
    spark, store, messy_dir, rough_run, name, published
):
    feed_df = Dataset(spark, messy_dir).feed("matches")
    result_table = store.table("result")
    current_table = store.table("current")
    rough_run(
        feed_df,
        "seq",
        lambda stream_df, config: MATCH_STREAMS[name](
            stream_df, result_table, current_table, config
        ),
        current_table,
        published,
    )
    assert_matches_statement(result_table.read(), name, messy_dir)


@pytest.mark.parametrize(
    "published", [False, True], ids=["before the table", "after the table"]
)
def test_standings_stream_recovers_from_crash(
    spark, store, messy_dir, rough_run, published
):
    feed_df = Dataset(spark, messy_dir).feed("rankings")
    table = store.table("standings")
    seen_table = store.table("seen")
    rough_run(
        feed_df,
        "seq",
        lambda stream_df, config: standings.maintain_standings(
            stream_df, table, seen_table, config
        ),
        table,
        published,
    )
    assert_matches_statement(table.read(), "stream_standings", messy_dir)


def test_single_division_batch_reads_and_aggregates_only_that_division(
    spark, store, tmp_path, monkeypatch
):
    merge_calls = []
    original_merge = Table.merge
    landing_dir = str(tmp_path / "landing")

    def spy_merge(table, df, keys):
        merge_calls.append(
            (
                collect_sorted_rows(df.select("event_id", "match_count")),
                get_executed_plan(df),
            )
        )
        return original_merge(table, df, keys)

    monkeypatch.setattr(Table, "merge", spy_merge)
    for match_ids in (range(4_000), [4_007]):
        rows = [
            {"seq": n, "id": n, "req_event_id": n % 40, "req_division_id": 1}
            for n in match_ids
        ]
        make_df(spark, schemas.MATCH_FEED, rows).write.mode("append").parquet(
            landing_dir
        )
        feed_df = spark.readStream.schema(schemas.MATCH_FEED).parquet(landing_dir)
        config = StreamConfig(str(tmp_path / "run"))
        with session_settings(spark, {EVENTS_PER_BUCKET: 4}):
            matches.keep_progress(
                feed_df, store.table("progress"), store.table("current"), config
            ).awaitTermination()
    counts, plan = merge_calls[-1]
    assert counts == [(7, 101)] and re.search(
        r"PartitionFilters: \[[^\]]*\(_bucket#\d+ = 1\)", plan
    )
    for name in ("current", "progress"):
        assert store.table(name).state().homes == dict.fromkeys(range(10), 1) | {1: 2}


def test_standings_stream_rejects_different_checkpoint(
    spark, store, messy_dir, tmp_path
):
    def run_stream(checkpoint):
        feed_df = replay(Dataset(spark, messy_dir).feed("rankings"), "seq", batches=1)
        config = StreamConfig(str(tmp_path / checkpoint))
        standings.maintain_standings(
            feed_df, store.table("standings"), store.table("seen"), config
        ).awaitTermination()

    run_stream("first")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_stream("second")
    assert_matches_statement(store.read("standings"), "stream_standings", messy_dir)


def test_fetch_metrics_stream_recovers_from_crash(spark, store, messy_dir, rough_run):
    responses_df = Dataset(spark, messy_dir).responses()
    table = store.table("health")
    seen_table = store.table("seen")
    rough_run(
        responses_df,
        "response_id",
        lambda stream_df, config: pages.maintain_fetch_metrics(
            stream_df, table, seen_table, config
        ),
        table,
        True,
    )
    assert_matches_statement(table.read(), "stream_fetch_health", messy_dir)


def test_page_merge_stream_recovers_from_crash(spark, messy_dir, rough_run):
    dataset = Dataset(spark, messy_dir)
    store = dataset.working_copy(*schemas.TABLES)
    teams_table = store.table("teams")
    rough_run(
        dataset.responses(),
        "response_id",
        lambda stream_df, config: pages.merge_pages(stream_df, store, config),
        teams_table,
        False,
    )
    assert_matches_statement(store.read("matches"), "refresh_stream", messy_dir)
    invalid_responses = run_sql(
        messy_dir,
        f"SELECT response_id FROM ({load_statement('opened_pages')}) WHERE page IS NULL",
    )
    assert_same_rows(
        store.quarantine("responses").read().select("response_id"), invalid_responses
    )


def test_restart_reads_only_new_files_and_late_page_does_not_overwrite_newer_records(
    spark, store, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    config = StreamConfig(str(tmp_path / "progress"))
    versions = [
        [{"id": 1, "number": "old"}, {"id": 2, "number": "old"}],
        [{"id": 1, "number": "new"}],
    ]
    responses_df = make_responses_df(
        spark, [(1, "a", 200, page(records)) for records in versions]
    )

    def run_and_count_input_rows():
        query = pages.merge_pages(
            stream_landed_responses(spark, landing_dir), store, config
        )
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    for response_id in (2, 1):
        write_responses(
            responses_df.filter(col("response_id") == response_id), landing_dir
        )
        assert run_and_count_input_rows() == 1
    assert run_and_count_input_rows() == 0
    assert collect_sorted_rows(store.read("teams").select("id", "number")) == [
        (1, "new"),
        (2, "old"),
    ]
    assert (
        store.table("teams").state().generation == 2
        and store.table("matches").state().generation == 1
    )
