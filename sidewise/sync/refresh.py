"""Incremental refresh: list a region's events, determine what can still change, and merge it into the store.

The plan is computed from the store's state before the run, and is persisted before any table is
modified. The next call resumes an interrupted run from that plan. Replanning would be incorrect:
with the new events already stored, the counts would match and the teams would never be loaded.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from sidewise import defaults
from sidewise.ingest.batches import Batch
from sidewise.ingest.colors import MatchLayout
from sidewise.operators.concurrency import map_concurrently, run_concurrently
from sidewise.operators.scratch import materialize
from sidewise.plans.freshness import (
    FetchWindow,
    check_dimension_sync,
    get_pending_fetches,
)
from sidewise.sources.store import StagedWrite, Store
from sidewise.sync.upstream import Upstream

log = logging.getLogger(__name__)

DIMENSION_TABLES = ("events", "teams")
RESULT_TABLES = ("matches", "rankings")

LISTING_TABLE = "refresh/listing"
PLAN_TABLE = "refresh/plan"


class UnfinishedRefreshError(RuntimeError):
    """Raised when an interrupted refresh with different settings is still pending."""


def _get_current_window() -> FetchWindow:
    return FetchWindow(datetime.now(timezone.utc).date())


@dataclass(frozen=True)
class RefreshSettings:
    """Scope and options of a refresh. ``force`` loads events and teams even if the counts match.

    ``colors`` and ``slots`` determine the columns of the matches table. None infers them from the loaded
    records, with slots counted separately for each colour.
    """

    region: str = defaults.REGION
    since: datetime = defaults.SINCE
    window: FetchWindow = field(default_factory=_get_current_window)
    grades: Sequence[str] = defaults.GRADES
    divisions: Sequence[int] = defaults.DIVISIONS
    tables: Sequence[str] = DIMENSION_TABLES + RESULT_TABLES
    force: bool = False
    colors: Sequence[str] | None = defaults.COLORS
    slots: int | None = defaults.SLOTS_PER_SIDE

    def as_notes(self) -> dict:
        """Return the settings as JSON values. The window is excluded because a run may be resumed on a later day."""
        persisted = {
            name: value for name, value in vars(self).items() if name != "window"
        }
        return json.loads(json.dumps(persisted, default=str))


@dataclass(frozen=True)
class RefreshReport:
    """Summary of a refresh run. Rows it loaded have its run number in the provenance column ``_run``."""

    run: int
    listed_events: int
    pending_events: dict[str, int]
    loaded_rows: dict[str, int]


def refresh(
    store: Store, upstream: Upstream, settings: RefreshSettings | None = None
) -> RefreshReport:
    """Bring the store up to date, or resume an interrupted run. Missing tables are created.

    Tables are committed in order, each atomically. Events and teams are written concurrently. The much larger
    result tables are written only after those commit, so an early failure wastes no work on results.
    An interrupted run must be resumed with its original settings or none; ``abandon_plan`` discards it.
    """
    plan_table = store.table(PLAN_TABLE)
    if not plan_table.state().notes.get("open"):
        _persist_plan(store, upstream, settings or RefreshSettings())
    plan = plan_table.state().notes
    if settings and (
        mismatched := [
            name
            for name, value in settings.as_notes().items()
            if plan["settings"][name] != value
        ]
    ):
        raise UnfinishedRefreshError(
            f"Refresh {plan['run']} stopped and had other {', '.join(mismatched)}; finish or abandon it"
        )

    pending_tables = [
        name
        for name in plan["tables"]
        if store.table(name).state().notes.get("run") != plan["run"]
    ]
    for phase in (DIMENSION_TABLES, RESULT_TABLES):
        _load_tables(
            store, upstream, [name for name in pending_tables if name in phase], plan
        )
    plan_table.annotate(open=False)

    loaded_rows = {
        name: store.table(name).state().notes["loaded_rows"] for name in plan["tables"]
    }
    report = RefreshReport(
        plan["run"], plan["listed_events"], plan["pending_events"], loaded_rows
    )
    log.info("%s", report)
    return report


def abandon_plan(store: Store) -> bool:
    """Abandon the interrupted run, and return whether there was one. Committed tables are not rolled back.

    If events or teams were still pending, the next run loads them even if the counts match.
    """
    plan = store.table(PLAN_TABLE).state().notes
    if plan.get("open"):
        pending_tables = (
            name
            for name in plan["tables"]
            if store.table(name).state().notes.get("run") != plan["run"]
        )
        store.table(PLAN_TABLE).annotate(
            open=False,
            owes_dimensions=any(name in DIMENSION_TABLES for name in pending_tables),
        )
    return bool(plan.get("open"))


def backfill(
    store: Store, feed: DataFrame, settings: RefreshSettings | None = None
) -> StagedWrite:
    """Upsert every match in a feed, bypassing the skip rules to pick up late corrections."""
    settings_dict = (settings or RefreshSettings()).as_notes()
    return _prepare_batch(
        store, Batch.of_feed("matches", feed), settings_dict, stamp={}
    ).commit()


def _persist_plan(store: Store, upstream: Upstream, settings: RefreshSettings) -> None:
    """Persist the event listing and the pending events. Committing the latter marks the run as open."""
    listing = upstream.events(settings.region, settings.since)
    run_concurrently(
        store.spark,
        lambda: store.table(LISTING_TABLE).overwrite(listing.flat()),
        lambda: listing.set_aside(store),
    )

    listed_events = store.read(LISTING_TABLE)
    stored_events = store.read("events")
    event_ids = listed_events.selectExpr("id AS event_id")
    results = map_concurrently(
        store.spark, lambda name: store.table(name).read_near(event_ids), RESULT_TABLES
    )
    pending = get_pending_fetches(
        listed_events, stored_events, dict(zip(RESULT_TABLES, results)), settings.window
    )
    pending = pending.filter(col("resource").isin(*settings.tables))
    counts = (count_if(col("resource") == name).alias(name) for name in RESULT_TABLES)
    sync_check, staged = run_concurrently(
        store.spark,
        check_dimension_sync(listed_events, stored_events).first,
        lambda: store.table(PLAN_TABLE).prepare_overwrite(
            pending, ["event_id", "resource"], *counts
        ),
    )
    force_sync = settings.force or staged.old.notes.get("owes_dimensions")
    candidate_tables = (
        DIMENSION_TABLES if sync_check.needs_sync or force_sync else ()
    ) + RESULT_TABLES
    staged.commit(
        open=True,
        run=staged.new.generation,
        tables=[name for name in candidate_tables if name in settings.tables],
        settings=settings.as_notes(),
        listed_events=sync_check.upstream_count,
        pending_events={name: staged.totals[name] for name in RESULT_TABLES},
    )


def _load_tables(
    store: Store, upstream: Upstream, names: Sequence[str], plan: dict
) -> None:
    # Fetch one table at a time to stay within the upstream rate limit.
    batches = {
        name: _fetch(store, upstream, name, plan) for name in names if name != "events"
    }
    for staged in map_concurrently(
        store.spark, lambda name: _prepare_merge(store, batches.get(name), plan), names
    ):
        staged.commit(run=plan["run"], loaded_rows=staged.batch_rows)


def _fetch(store: Store, upstream: Upstream, table_name: str, plan: dict) -> Batch:
    if table_name == "teams":
        return upstream.teams(
            store.read(LISTING_TABLE).select(col("id").alias("event_id")),
            plan["settings"]["grades"],
        )
    pending = (
        store.read(PLAN_TABLE).filter(col("resource") == table_name).select("event_id")
    )
    return upstream.results(table_name, pending, plan["settings"]["divisions"])


def _prepare_merge(store: Store, batch: Batch | None, plan: dict) -> StagedWrite:
    """Stage the merge of a fetched batch, or of the plan's event listing if ``batch`` is None."""
    stamp = {"_run": lit(plan["run"]).cast("long")}
    if batch is None:
        return store.table("events").prepare_merge(
            store.table(LISTING_TABLE).read(provenance=True).withColumns(stamp)
        )
    return _prepare_batch(store, batch, plan["settings"], stamp)


def _prepare_batch(
    store: Store, batch: Batch, settings: dict, stamp: dict
) -> StagedWrite:
    if batch.resource != "matches":
        return batch.prepare(store, batch.flat().withColumns(stamp))
    layout = MatchLayout(settings["colors"], settings["slots"])
    if layout.follows_records:
        batch = replace(batch, winners=materialize(batch.winners))
    return batch.prepare(
        store, batch.flat(**layout.settled(batch.winners)).withColumns(stamp)
    )
