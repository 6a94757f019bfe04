"""Rules that determine which events a refresh skips.

Fetching is slow and rate limited, so an event is fetched only around its end date. It is skipped if
it ends more than ``lead_days`` from now, or ended more than ``grace_days`` ago and has stored rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from sidewise.defaults import GRACE_DAYS, LEAD_DAYS
from sidewise.functions.times import age_in_days
from sidewise.operators.fields import union_with_label
from sidewise.operators.selection import filter_by_ids


@dataclass(frozen=True)
class FetchWindow:
    """The reference date and the number of calendar days around an event's end in which it is fetched."""

    as_of: date
    lead_days: int = LEAD_DAYS
    grace_days: int = GRACE_DAYS

    def age(self) -> Column:
        """Return the number of days since an event's ``end``."""
        return age_in_days(col("end"), self.as_of)

    def phase(self) -> Column:
        """Classify an event as 'finished', 'future' or 'current' by its ``end``, or 'unknown' if that is null."""
        age = self.age()
        return (
            when(age.isNull(), "unknown")
            .when(age > self.grace_days, "finished")
            .when(age < -self.lead_days, "future")
            .otherwise("current")
        )


def compute_skip_decisions(
    events: DataFrame, tables: Mapping[str, DataFrame | None], window: FetchWindow
) -> DataFrame:
    """Return each stored event's age and phase, with ``has_<name>`` and ``skip_<name>`` flags for each table.

    A table passed as None has never been loaded, so no events are skipped for it.
    """
    decisions = events.withColumns(
        {"event_id": col("id"), "age_days": window.age(), "phase": window.phase()}
    )
    has_rows_cols, skip_cols = [], []
    for name, table in tables.items():
        has_rows = should_skip = lit(False)
        if table is not None:
            loaded_events = table.select("event_id", lit(True).alias(name)).distinct()
            decisions = decisions.join(loaded_events, "event_id", "left")
            has_rows = col(name).isNotNull()
            should_skip = (col("phase") == "future") | (
                (col("phase") == "finished") & has_rows
            )
        has_rows_cols.append(has_rows.alias(f"has_{name}"))
        skip_cols.append(should_skip.alias(f"skip_{name}"))
    return decisions.select("event_id", "age_days", "phase", *has_rows_cols, *skip_cols)


def get_pending_fetches(
    upstream_events: DataFrame,
    stored_events: DataFrame | None,
    tables: Mapping[str, DataFrame | None],
    window: FetchWindow,
) -> DataFrame:
    """Return ``resource``, ``event_id`` and ``reason`` for each table and upstream event ``id`` that is not skipped."""
    candidates = upstream_events.select(col("id").alias("event_id"))
    if stored_events is None:
        stored_events = upstream_events.select(
            "id", lit(None).cast("timestamp").alias("end")
        ).limit(0)
    phase = col("phase")
    reason = (
        when(phase.isNull(), "not_stored")
        .when(phase == "unknown", "no_end")
        .when(phase == "current", "current")
        .otherwise("no_rows")
    )
    decisions = candidates.join(
        compute_skip_decisions(stored_events, tables, window), "event_id", "left"
    ).select(
        "event_id",
        reason.alias("reason"),
        *(coalesce(f"skip_{name}", lit(False)).alias(name) for name in tables),
    )
    by_resource = decisions.unpivot(
        ["event_id", "reason"], list(tables), "resource", "skipped"
    )
    return by_resource.filter(~col("skipped")).select("resource", "event_id", "reason")


def get_closed_events(
    events: DataFrame, table: DataFrame, window: FetchWindow
) -> DataFrame:
    """Return the ``id`` of each finished event with rows in the table. These events are never refetched."""
    return filter_by_ids(
        events.filter(window.phase() == "finished"),
        "id",
        table.select("event_id").distinct(),
    ).select("id")


def check_dimension_sync(
    upstream_events: DataFrame, stored_events: DataFrame | None
) -> DataFrame:
    """Return a single row with ``stored_count``, ``upstream_count`` and ``needs_sync``.

    Events and teams are loaded only if ``needs_sync`` is true: the counts differ or the events table
    is missing. The check is cheap but cannot detect updates; use the refresh's ``force`` flag for those.
    """
    sources = (
        {"upstream": upstream_events}
        if stored_events is None
        else {"upstream": upstream_events, "stored": stored_events}
    )
    labeled_ids = union_with_label(
        {name: table.select("id") for name, table in sources.items()}, "source"
    )
    upstream_count = count_if(col("source") == "upstream")
    stored_count = (
        lit(None).cast("long")
        if stored_events is None
        else count_if(col("source") == "stored")
    )
    needs_sync = ~stored_count.eqNullSafe(upstream_count)
    return labeled_ids.agg(
        stored_count.alias("stored_count"),
        upstream_count.alias("upstream_count"),
        needs_sync.alias("needs_sync"),
    )


def check_completeness(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Flag whether each stored event's record, teams, matches and rankings have reached their final state."""
    match_stats = matches.groupBy("event_id").agg(
        count("*").alias("match_count"),
        count_if(col("red_score").isNotNull() & col("blue_score").isNotNull()).alias(
            "matches_with_scores"
        ),
        count("started").alias("matches_started"),
    )
    joined = events.withColumnRenamed("id", "event_id").join(
        match_stats, "event_id", "left"
    )
    match_count = col("match_count")
    return (
        joined.fillna(0, match_stats.columns)
        .fillna(False)
        .select(
            "event_id",
            "match_count",
            "matches_with_scores",
            lit(True).alias("event_complete"),
            (col("ongoing") | (col("matches_started") > 0)).alias("teams_complete"),
            ((match_count > 0) & (match_count == col("matches_with_scores"))).alias(
                "matches_complete"
            ),
            col("awards_finalized").alias("rankings_complete"),
        )
    )
