"""Predefined refresh planning queries over a data directory (see ``Dataset``), as of the snapshot date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sidewise.defaults import SNAPSHOT_DAY
from sidewise.ingest.batches import get_latest_records
from sidewise.ingest.listings import filter_events_by_region_since
from sidewise.operators.fields import union_with_label
from sidewise.plans import freshness
from sidewise.sources.dataset import Dataset

SNAPSHOT_WINDOW = freshness.FetchWindow(SNAPSHOT_DAY)


def skip_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored event's phase and whether a refresh skips its matches and rankings."""
    dataset = Dataset(spark, data_dir)
    return freshness.compute_skip_decisions(
        dataset.stored("events"), _load_result_tables(dataset), SNAPSHOT_WINDOW
    )


def pending_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upstream events whose matches or rankings the next refresh will fetch, with the reason."""
    dataset = Dataset(spark, data_dir)
    return freshness.get_pending_fetches(
        _load_upstream_events(dataset),
        dataset.stored("events"),
        _load_result_tables(dataset),
        SNAPSHOT_WINDOW,
    )


def dimension_sync_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether events and teams would be loaded given a missing, current or freshly synced events table."""
    dataset = Dataset(spark, data_dir)
    upstream_events = _load_upstream_events(dataset)
    store_states = {
        "missing": None,
        "current": dataset.stored("events"),
        "fresh": upstream_events,
    }
    sync_checks = {
        state: freshness.check_dimension_sync(upstream_events, events)
        for state, events in store_states.items()
    }
    return union_with_label(sync_checks, "store_state")


def completeness_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stored event's record, teams, matches and rankings are complete."""
    dataset = Dataset(spark, data_dir)
    return freshness.check_completeness(
        dataset.stored("events"), dataset.stored("matches")
    )


def _load_upstream_events(dataset: Dataset) -> DataFrame:
    return filter_events_by_region_since(get_latest_records(dataset.feed("events")))


def _load_result_tables(dataset: Dataset) -> dict[str, DataFrame]:
    return {resource: dataset.stored(resource) for resource in ("matches", "rankings")}
