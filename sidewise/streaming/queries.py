"""Predefined streaming jobs over a data directory (see ``Dataset``).

Each job replays a recorded table in several micro-batches, runs until all input is processed, and
returns the stream's output table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sidewise import schemas
from sidewise.ingest.colors import (
    ANY_SHAPE,
    STANDARD_SHAPE,
    MatchLayout,
    unpivot_match_slots,
)
from sidewise.operators.concurrency import run_concurrently
from sidewise.sources.dataset import Dataset
from sidewise.sources.store import Store, Table, create_scratch_store
from sidewise.streaming import matches, pages, standings
from sidewise.streaming.replay import replay
from sidewise.streaming.runner import StreamConfig


def refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed pages into a copy of the four stored tables, and return the matches."""
    return _run_page_stream(Dataset(spark, data_dir), STANDARD_SHAPE)


def stream_new_colors_and_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pages with schema evolution for new colours and slots, and return the unpivoted match slots."""
    return unpivot_match_slots(_run_page_stream(Dataset(spark, data_dir), ANY_SHAPE))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly fetch metrics: pages and records received, throttling and failures."""
    store = create_scratch_store(spark)
    responses = replay(Dataset(spark, data_dir).responses(), "response_id")
    pages.maintain_fetch_metrics(
        responses, store.table("health"), store.table("seen"), _run(store)
    ).awaitTermination()
    return store.read("health")


def stream_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live standings with each team's current, previous and best rank."""
    store = create_scratch_store(spark)
    feed = replay(Dataset(spark, data_dir).feed("rankings"), "seq")
    standings.maintain_standings(
        feed, store.table("standings"), store.table("seen"), _run(store)
    ).awaitTermination()
    return store.read("standings")


def stream_live_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event ratings, updated incrementally from streamed results and corrections."""
    return _run_match_stream(Dataset(spark, data_dir), matches.keep_ratings)


def stream_event_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match progress for each division."""
    return _run_match_stream(Dataset(spark, data_dir), matches.keep_progress)


def stream_team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's win-loss record across events, with superseded results retracted."""
    return _run_match_stream(Dataset(spark, data_dir), matches.keep_team_records)


def _run_page_stream(dataset: Dataset, layout: MatchLayout) -> DataFrame:
    store, responses = run_concurrently(
        dataset.spark,
        lambda: dataset.working_copy(*schemas.TABLES),
        lambda: replay(dataset.responses(), "response_id"),
    )
    pages.merge_pages(responses, store, _run(store), layout).awaitTermination()
    return store.read("matches")


def _run_match_stream(
    dataset: Dataset,
    start_query: Callable[[DataFrame, Table, Table, StreamConfig], StreamingQuery],
) -> DataFrame:
    store = create_scratch_store(dataset.spark)
    feed = replay(dataset.feed("matches"), "seq")
    start_query(
        feed, store.table("result"), store.table("current"), _run(store)
    ).awaitTermination()
    return store.read("result")


def _run(store: Store) -> StreamConfig:
    return StreamConfig(f"{store.root}/checkpoint")
