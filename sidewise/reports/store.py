"""Build and export the predefined reports from a store populated by a refresh or backfill."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from sidewise import schemas
from sidewise.ingest.colors import unpivot_match_slots
from sidewise.operators.concurrency import run_concurrently
from sidewise.operators.scratch import materialize
from sidewise.operators.selection import Ids, filter_by_ids
from sidewise.operators.skew import lookup_join
from sidewise.ratings.sides import compute_event_counts
from sidewise.reports.events import (
    EventReport,
    chart_points,
    build_event_directory,
    match_detail,
)
from sidewise.reports.exports import DerivedTable, export_tables
from sidewise.reports.totals import compute_team_totals
from sidewise.session import SHUFFLE_FILE_CLEANUP, borrowed_setting
from sidewise.sources.store import Store


def build_store_reports(
    store: Store, chosen: Ids | None = None, counts: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the event directory and ranking summary, plus match detail, summary, leaderboard, schedule, standings
    and chart series for the ``chosen`` events (all by default). Per-event reports read only those events' buckets.

    Match counts are computed once and shared. To reuse them, pass ``compute_event_counts`` of the stored matches.
    """
    events, teams, matches, rankings = store.read_all(
        *schemas.TABLES, events=chosen
    ).values()
    all_rankings = rankings if chosen is None else store.read("rankings")
    counts = materialize(compute_event_counts(matches)) if counts is None else counts
    event_reports, directory_df, totals_df, detail_df = run_concurrently(
        store.spark,
        EventReport(matches, teams, rankings, chosen, counts).tables,
        lambda: build_event_directory(events),
        lambda: compute_team_totals(all_rankings),
        lambda: match_detail(matches, events, chosen, counts),
    )
    return {
        "event_directory": directory_df,
        "ranking_summary": totals_df,
        "match_detail": detail_df,
        **event_reports,
    }


def extract_event_tables(
    store: Store, chosen: Ids | None = None
) -> dict[str, DataFrame]:
    """Filter the four tables to the ``chosen`` events, keeping teams that appear in their match slots or rankings.

    If ``chosen`` is None, the tables are returned unfiltered.
    """
    tables = store.read_all(*schemas.TABLES, events=chosen)
    if chosen is None:
        return tables
    team_ids = (
        unpivot_match_slots(tables["matches"])
        .select("team_id")
        .union(tables["rankings"].select("team_id"))
        .distinct()
    )
    events = filter_by_ids(tables["events"], "id", chosen)
    teams = filter_by_ids(tables["teams"], "id", team_ids)
    return tables | {"events": events, "teams": teams}


def deliver_reports(
    store: Store,
    folder: str,
    chosen: Ids | None = None,
    counts: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Export each report to its own subfolder, replacing the previous export all at once, and return them as written."""
    reports = build_store_reports(store, chosen, counts)
    # Shuffle files are not needed once a report is written, but Spark would keep them until garbage collection.
    with borrowed_setting(store.spark, SHUFFLE_FILE_CLEANUP, "true"):
        export_tables(
            reports, folder, derived={"series": DerivedTable("summary", chart_points)}
        )
    return {
        name: store.spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        for name, df in reports.items()
    }


def build_overview(reports: Mapping[str, DataFrame], counts: DataFrame) -> DataFrame:
    """Enrich the event summary with each event's directory position and each team's ranking summary position.

    ``counts`` is the result of ``compute_event_counts`` for the matches that the reports were built from.
    """
    directory_df = reports["event_directory"].selectExpr(
        "id AS event_id", "label AS event_label", "position AS event_position"
    )
    events_df = counts.join(directory_df, "event_id", "left")
    # Use a struct as a null-safe join key: structs compare equal even when their fields are null.
    totals_df = reports["ranking_summary"].selectExpr(
        "struct(team_id, team_name) AS team", "total_wp", "position AS summary_position"
    )
    summary_df = reports["summary"].withColumn(
        "team", struct("team_id", col("team_name_right").alias("team_name"))
    )
    return (
        lookup_join(summary_df, events_df, ["event_id"])
        .join(totals_df, "team")
        .select(
            "ranking_id",
            "event_id",
            "event_label",
            "event_position",
            "match_count",
            "team_id",
            "number",
            "team_name",
            "rank",
            "opr",
            "dpr",
            "ccwm",
            "total_wp",
            "summary_position",
        )
    )
