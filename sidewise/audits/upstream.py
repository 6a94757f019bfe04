"""Checks on fetched data: invalid records, schema drift, and changes that a refresh overwrites or misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    desc,
    exists,
    flatten,
    inline,
    lit,
    map_entries,
    size,
    sort_array,
    struct,
    when,
)

from sidewise.defaults import COLORS, SLOTS_PER_SIDE
from sidewise.functions.json_values import variant_to_map, json_type
from sidewise.functions.times import parse_iso_timestamp
from sidewise.ingest.batches import get_latest_records
from sidewise.ingest.chains import resolve_pagination
from sidewise.ingest.flatten import flat_matches
from sidewise.ingest.pages import opens_pages, explode_page_elements, explode_responses
from sidewise.operators.concurrency import run_concurrently
from sidewise.operators.ordered import add_running_columns
from sidewise.operators.scratch import materialize
from sidewise.operators.selection import filter_by_ids
from sidewise.operators.versions import deduplicate_by_key
from sidewise.plans.freshness import FetchWindow, get_closed_events
from sidewise.ratings.sides import SCORE_COLUMNS, SLOT_ID_COLUMNS
from sidewise.sources.store import Store

INVALID_MATCHES_TABLE = "match_records"
VALID_MATCHES_TABLE = "sound_match_records"


def match_validation_rules() -> dict[str, Column]:
    """Map each rule that flattening and rating rely on to a condition that is true when a feed record violates it."""
    alliances = col("alliances")
    event_id = col("event.id")
    timestamps = array("scheduled", "started", "updated_at")
    team_ids = flatten(array_compact(alliances["teams"]))["team"]["id"]
    non_null_ids = array_compact(team_ids)
    return {
        "no_id": col("id").isNull(),
        "no_event": event_id.isNull(),
        "wrong_event": event_id != col("req_event_id"),
        "no_division": col("division.id").isNull(),
        "bad_time": exists(
            timestamps,
            lambda text: text.isNotNull() & parse_iso_timestamp(text).isNull(),
        ),
        "bad_colors": ~sort_array(alliances["color"]).eqNullSafe(lit(sorted(COLORS))),
        "not_two_teams": exists(
            alliances,
            lambda alliance: ~array_size(alliance["teams"]).eqNullSafe(SLOTS_PER_SIDE),
        ),
        "no_team_id": size(non_null_ids) < size(team_ids),
        "team_twice": size(array_distinct(non_null_ids)) < size(non_null_ids),
        "no_score": exists(alliances, lambda alliance: alliance["score"].isNull()),
    }


def validate_and_write_matches(feed: DataFrame, store: Store) -> None:
    """Write each fetched record once, to the valid table or in full to quarantine with the ``rules`` it violates."""
    failed_rules = array_compact(
        array(
            *(when(failed, rule) for rule, failed in match_validation_rules().items())
        )
    )
    validated = feed.withColumn("rules", failed_rules)
    invalid_df, valid_df = (
        deduplicate_by_key(validated.filter(condition), "seq")
        for condition in ("size(rules) > 0", "size(rules) = 0")
    )
    run_concurrently(
        store.spark,
        lambda: store.set_aside(INVALID_MATCHES_TABLE, invalid_df, ["seq"]),
        lambda: store.table(VALID_MATCHES_TABLE).append_new(
            valid_df.drop("rules"), ["seq"]
        ),
    )


@opens_pages
def field_profile(responses: DataFrame) -> DataFrame:
    """Profile each resource's top-level fields: present, null and absent counts, and observed value types."""
    elements = explode_page_elements(deduplicate_by_key(responses, "response_id"))
    # Add a null sentinel key to each record so that records are counted in the same pass.
    entries = concat(map_entries(variant_to_map(col("record"))), array(lit(None)))
    field_values = elements.select("resource", "fetched_at", inline(entries))
    counts = materialize(
        field_values.groupBy(
            "resource", col("key").alias("field"), json_type(col("value")).alias("kind")
        ).agg(count("*").alias("cells"), F.min("fetched_at").alias("first_seen"))
    )
    record_counts = counts.filter(col("field").isNull()).select(
        "resource", col("cells").alias("records")
    )
    return (
        counts.filter(col("field").isNotNull())
        .join(record_counts, "resource")
        .groupBy("resource", "field")
        .agg(
            F.sum("cells").alias("present"),
            F.sum(when(col("kind").isNull(), col("cells")).otherwise(0)).alias(
                "null_values"
            ),
            (F.max("records") - F.sum("cells")).alias("absent"),
            array_join(sort_array(collect_set("kind")), ",").alias("value_types"),
            F.min("first_seen").alias("first_seen"),
        )
    )


@opens_pages
def paging_losses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Compare the total reported by upstream with the records received, for each fully paginated request.

    If a listing changes between page fetches, records shift across the page boundary: one is duplicated
    and another is skipped, even though every page is valid. ``shortfall`` is the reported total minus the
    records received, counting duplicate ids once.
    """
    page_steps = materialize(resolve_pagination(requests, responses))
    completed_ids = page_steps.filter(col("outcome") == "complete").select("request_id")
    pages = filter_by_ids(
        responses,
        "response_id",
        filter_by_ids(page_steps, "request_id", completed_ids).select("response_id"),
    )
    duplicate_count = count("record_id") - count_distinct("record_id")
    return (
        explode_responses(pages)
        .select("request_id", "response_id", "position", "record_id", "meta.total")
        .distinct()
        .groupBy("request_id")
        .agg(
            F.max("total").alias("announced"),
            count("position").alias("received"),
            duplicate_count.alias("repeated"),
        )
        .withColumn("shortfall", col("announced") - col("received") + col("repeated"))
    )


def find_missed_corrections(
    feed: DataFrame, matches: DataFrame, events: DataFrame, window: FetchWindow
) -> DataFrame:
    """Return fetched matches of closed events that are 'missing' from the store or have 'changed' scores or teams."""
    closed_events = materialize(get_closed_events(events, matches, window))
    match_result = struct(*SCORE_COLUMNS, *SLOT_ID_COLUMNS)
    fetched = flat_matches(
        get_latest_records(filter_by_ids(feed, "req_event_id", closed_events)),
        ["req_event_id"],
    )
    joined = fetched.select("id", "req_event_id", match_result.alias("new")).join(
        matches.select("id", match_result.alias("old")), "id", "left"
    )
    return joined.filter(~col("new").eqNullSafe(col("old"))).selectExpr(
        "id AS match_id",
        "req_event_id AS event_id",
        "if(old IS NULL, 'missing', 'changed') AS kind",
        *(f"old.{score} AS stored_{score}" for score in SCORE_COLUMNS),
        *(f"new.{score}" for score in SCORE_COLUMNS),
    )


def build_score_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each match's ``scored`` flag and scores, with a fetch count per version."""
    keys = ["match_id"]
    state = struct("scored", *SCORE_COLUMNS)
    fetches = materialize(
        flat_matches(feed.filter(col("id").isNotNull()), ["seq", "fetched_at"])
        .select(
            col("id").alias("match_id"), "seq", "fetched_at", "scored", *SCORE_COLUMNS
        )
        .distinct()
    )
    # Number fetches newest first, so the row number of a version's first fetch counts all fetches from then on.
    numbered = add_running_columns(
        fetches, keys, [desc("seq")], "since", lags={"before": (state, -1)}
    )
    version_starts = numbered.filter(~state.eqNullSafe(col("before"))).drop("before")
    versions = add_running_columns(
        version_starts,
        keys,
        ["seq"],
        "version",
        lags={"next": (struct("since", "fetched_at"), -1)},
    )
    return versions.selectExpr(
        "match_id",
        "version",
        "scored",
        *SCORE_COLUMNS,
        "since - coalesce(next.since, 0) AS fetches",
        "fetched_at AS valid_from",
        "next.fetched_at AS valid_to",
    )
