"""Predefined ingestion jobs that run against a data directory (see ``Dataset``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from sidewise import schemas
from sidewise.defaults import AUTUMN_TERM
from sidewise.functions.labels import event_label
from sidewise.functions.times import iso_text
from sidewise.ingest import listings
from sidewise.ingest.batches import get_latest_records
from sidewise.ingest.chains import resolve_pagination
from sidewise.ingest.flatten import (
    explode_alliance_slots,
    flat_events,
    flat_matches,
    flat_rankings,
    flat_teams,
)
from sidewise.ingest.inference import load_inferred
from sidewise.ingest.loading import (
    fetch_pending,
    quarantine_unfinished_requests,
    load_pages,
)
from sidewise.ingest.pages import read_division_pages, build_record_index
from sidewise.ingest.recording import RecordedService
from sidewise.operators.concurrency import map_concurrently
from sidewise.operators.fields import union_with_label, conform_to_schema
from sidewise.operators.scratch import materialize
from sidewise.operators.selection import filter_by_ids
from sidewise.operators.versions import deduplicate_by_key
from sidewise.reports.catalog import profile_columns, get_row_provenance
from sidewise.sources.dataset import Dataset
from sidewise.sources.landing import write_responses, read_landed_responses
from sidewise.sources.service import Service
from sidewise.sources.store import create_scratch_store

# Default pagination limit for the two jobs that take ``max_pages``. All other jobs are unlimited.
DEFAULT_MAX_PAGES = 100
ROSTER_SCHEMA = schemas.TEAMS[: schemas.TEAMS.names.index("city")]


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every fetched version of each event into a typed row."""
    return flat_events(Dataset(spark, data_dir).feed("events"), ["seq"]).distinct()


def flatten_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every fetched version of each team into a row."""
    return flat_teams(Dataset(spark, data_dir).feed("teams"), ["seq"]).distinct()


def flatten_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every fetched version of each match, with score and team columns by colour and slot."""
    return flat_matches(
        deduplicate_by_key(Dataset(spark, data_dir).feed("matches"), "seq"), ["seq"]
    )


def flatten_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every fetched version of each ranking into a row."""
    return flat_rankings(Dataset(spark, data_dir).feed("rankings"), ["seq"]).distinct()


def alliance_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the latest matches into one row per alliance slot, including colours and teams that flat rows omit."""
    return explode_alliance_slots(
        get_latest_records(Dataset(spark, data_dir).feed("matches"))
    )


def project_and_pad_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and fetched teams under the roster schema, filling missing fields with null."""
    dataset = Dataset(spark, data_dir)
    source_dfs = {
        "stored_teams": dataset.stored("teams"),
        "team_feed": dataset.feed("teams"),
    }
    return union_with_label(
        {name: conform_to_schema(df, ROSTER_SCHEMA) for name, df in source_dfs.items()},
        "source",
    )


def events_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest upstream record and display label for each requested event."""
    dataset = Dataset(spark, data_dir)
    events_df = filter_by_ids(
        get_latest_records(dataset.feed("events")), "id", dataset.requested_events()
    )
    return flat_events(events_df).withColumn("label", event_label())


def events_in_region_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upstream events in the default region since the default date. A refresh starts from this listing."""
    return flat_events(
        listings.filter_events_by_region_since(
            get_latest_records(Dataset(spark, data_dir).feed("events"))
        )
    )


def events_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upstream events from all regions in the autumn term, adding ISO-formatted start and end times."""
    events_df = listings.within(
        get_latest_records(Dataset(spark, data_dir).feed("events")), *AUTUMN_TERM
    )
    return flat_events(events_df).withColumns(
        {f"{name}_iso": iso_text(col(name)) for name in ("start", "end")}
    )


def teams_at_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-school teams registered for any requested event."""
    dataset = Dataset(spark, data_dir)
    teams_df = get_latest_records(dataset.feed("teams"))
    return flat_teams(
        listings.filter_attending_teams(
            teams_df, dataset.attendance(), dataset.requested_events()
        )
    )


def fetch_api_pages(
    spark: SparkSession, data_dir: str, service: Service | None = None
) -> DataFrame:
    """Fetch all requests, write the responses to the landing directory, and list the pages read back per request.

    Replays the dataset's recorded responses unless a ``service`` is given. ``fault`` is 'timeout', 'bad_status' or
    'bad_body'. Requests that fail or hit a pagination cycle are also quarantined, with the exact status code.
    """
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    service = service or RecordedService(dataset.service_answers())
    pages_df = materialize(
        fetch_pending(dataset.requests(), f"{store.root}/landing", service)
    )
    quarantine_unfinished_requests(store, pages_df)
    return pages_df.drop("response_id").withColumn(
        "fault", regexp_replace("fault", "^status_.*", "bad_status")
    )


def scan_json_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write responses to the landing directory, quarantine invalid pages, and index the records on valid ones."""
    store = create_scratch_store(spark)
    landing_dir = f"{store.root}/landing"
    write_responses(Dataset(spark, data_dir).responses(), landing_dir)
    return build_record_index(read_landed_responses(spark, landing_dir), store)


def scan_paginated(
    spark: SparkSession, data_dir: str, max_pages: int | None = DEFAULT_MAX_PAGES
) -> DataFrame:
    """Follow each request's pagination links until the last page, a failure or ``max_pages``."""
    dataset = Dataset(spark, data_dir)
    return resolve_pagination(dataset.requests(), dataset.responses(), max_pages).drop(
        "fault"
    )


def scan_event_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flattened matches for every requested first division directly from the raw pages."""
    dataset = Dataset(spark, data_dir)
    return read_division_pages(dataset.requests(), dataset.responses(), "matches")


def scan_event_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flattened rankings for every requested first division directly from the raw pages."""
    dataset = Dataset(spark, data_dir)
    return read_division_pages(dataset.requests(), dataset.responses(), "rankings")


def load_pages_to_tables(
    spark: SparkSession, data_dir: str, max_pages: int | None = DEFAULT_MAX_PAGES
) -> DataFrame:
    """Load the captured responses into an empty store and return the source page of each stored row."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    load_pages(store, dataset.requests(), dataset.responses(), max_pages)
    return get_row_provenance(store, ["response_id", "position"])


def load_with_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the captured responses using schema inference and profile the resulting columns."""
    responses_df = Dataset(spark, data_dir).responses()
    store = create_scratch_store(spark)
    map_concurrently(
        spark,
        lambda resource: load_inferred(store, resource, responses_df),
        schemas.TABLES,
    )
    return profile_columns(
        {resource: store.read(resource) for resource in schemas.TABLES}
    )
