"""Predefined refresh jobs over a data directory (see ``Dataset``), as of the snapshot day.

The directory is never modified: each job works on an on-disk copy of the stored tables it needs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from sidewise import schemas
from sidewise.defaults import AUTUMN_TERM, SERVICE_URL, SNAPSHOT_DAY
from sidewise.ingest.batches import Batch
from sidewise.ingest.colors import unpivot_match_slots
from sidewise.ingest.loading import quarantine_unfinished_requests
from sidewise.ingest.recording import RecordedService
from sidewise.operators.fields import union_batches, union_with_label, conform_to_schema
from sidewise.operators.scratch import materialize, scratch_scope
from sidewise.plans.freshness import FetchWindow
from sidewise.ratings.sides import compute_event_counts
from sidewise.reports.catalog import compute_control_totals, get_row_provenance
from sidewise.reports.store import deliver_reports, build_overview
from sidewise.sources.dataset import Dataset
from sidewise.sources.store import Store, create_scratch_store
from sidewise.sync.changes import classify_changes
from sidewise.sync.drill import interrupt_refresh_before_publish
from sidewise.sync.lookups import ServiceUpstream
from sidewise.sync.refresh import RefreshSettings, backfill, refresh
from sidewise.sync.upstream import FeedUpstream

SNAPSHOT_SETTINGS = RefreshSettings(window=FetchWindow(SNAPSHOT_DAY))

_PROVENANCE_SCHEMA = schemas.struct(
    id=schemas.LONG, _seq=schemas.LONG, _run=schemas.LONG
)


def sync_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all tables, and label each row as inserted, replaced or kept."""
    data = Dataset(spark, data_dir)
    store = data.working_copy(*schemas.TABLES)
    before = {name: store.read(name) for name in schemas.TABLES}
    is_loaded = col("_run").eqNullSafe(
        refresh(store, FeedUpstream(data), SNAPSHOT_SETTINGS).run
    )

    def get_row_actions(name: str) -> DataFrame:
        after = conform_to_schema(
            store.table(name).read(provenance=True), _PROVENANCE_SCHEMA
        )
        changes = classify_changes(before[name], after, is_loaded, ["id"]).replace(
            "same", "replaced", "change"
        )
        return changes.select(
            "id",
            col("change").alias("action"),
            when(is_loaded, col("_seq")).alias("seq"),
        )

    return union_with_label(
        {name: get_row_actions(name) for name in schemas.TABLES}, "table_name"
    )


def sync_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load into an empty store, and return each row's source fetch."""
    store = create_scratch_store(spark)
    refresh(store, FeedUpstream(Dataset(spark, data_dir)), SNAPSHOT_SETTINGS)
    return get_row_provenance(store, ["seq"])


def sync_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a refresh before publishing teams and again before matches, resume it, and return control totals."""
    data = Dataset(spark, data_dir)
    store = data.working_copy(*schemas.TABLES)
    upstream = FeedUpstream(data)
    for table_name in ("teams", "matches"):
        interrupt_refresh_before_publish(store, upstream, SNAPSHOT_SETTINGS, table_name)
    refresh(store, upstream, SNAPSHOT_SETTINGS)
    return compute_control_totals(store)


def sync_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the events table, loading the region's listing if the counts differ."""
    return _refresh_and_read(Dataset(spark, data_dir), "events")


def sync_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the teams table, loading the high-school teams that attend the listed events."""
    return _refresh_and_read(Dataset(spark, data_dir), "teams")


def sync_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the matches table, loading only events whose matches can still change."""
    return _refresh_and_read(Dataset(spark, data_dir), "matches")


def sync_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the rankings table, loading only events whose standings can still change."""
    return _refresh_and_read(Dataset(spark, data_dir), "rankings")


def backfill_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetched matches, bypassing the skip rules to pick up late corrections, and label each row's change."""
    data = Dataset(spark, data_dir)
    merge = backfill(data.working_copy("matches"), data.feed("matches"))
    columns = schemas.MATCHES.names
    return classify_changes(
        merge.replaced, merge.after, col("_seq").isNotNull(), columns
    ).select(*columns, "change")


def sink_evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load matches with three slots per side, and return the table with its evolved schema."""
    data = Dataset(spark, data_dir)
    store = data.working_copy("matches")
    batch = Batch.of_feed("matches", data.feed("matches"))
    batch.prepare(store, batch.flat(slots=3)).commit()
    return store.read("matches")


def sync_new_colors_and_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh matches with schema evolution for new colours and slots, and return the unpivoted match slots."""
    return unpivot_match_slots(
        _refresh_and_read(Dataset(spark, data_dir), "matches", colors=None, slots=None)
    )


def refresh_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a store, backfill late corrections, write all reports, and return an overview of them."""
    data = Dataset(spark, data_dir)
    store = data.working_copy(*schemas.TABLES)
    with scratch_scope():
        refresh(store, FeedUpstream(data), SNAPSHOT_SETTINGS)
        backfill(store, data.feed("matches"))
    counts = materialize(compute_event_counts(store.read("matches")))
    return build_overview(
        deliver_reports(store, f"{store.root}/reports", counts=counts), counts
    )


def fetch_teams_for_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the deduplicated high-school teams for the requested events from the recorded service."""
    data = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    listing = _create_recorded_upstream(data, store).teams_at(data.requested_events())
    quarantine_unfinished_requests(store, listing.steps)
    return (
        listing.batch()
        .flat()
        .select(*schemas.TEAMS.names)
        .join(listing.mentions(), "id")
    )


def fetch_event_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch events from the recorded service, both by requested id and by the autumn term's date range."""
    data = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    upstream = _create_recorded_upstream(data, store)
    listings = {
        "ids": upstream.events_by_ids(data.requested_events()),
        "range": upstream.events_between(*AUTUMN_TERM),
    }
    quarantine_unfinished_requests(
        store, union_batches(listing.steps for listing in listings.values())
    )
    events = {
        name: listing.batch().flat().select(*schemas.EVENTS.names)
        for name, listing in listings.items()
    }
    return union_with_label(events, "lookup")


def _refresh_and_read(data: Dataset, table_name: str, **settings) -> DataFrame:
    store = data.working_copy("events", table_name)
    refresh(
        store,
        FeedUpstream(data),
        replace(SNAPSHOT_SETTINGS, tables=[table_name], **settings),
    )
    return store.read(table_name)


def _create_recorded_upstream(data: Dataset, store: Store) -> ServiceUpstream:
    return ServiceUpstream(
        data.spark,
        SERVICE_URL,
        RecordedService(data.service_answers()),
        f"{store.root}/landing",
    )
