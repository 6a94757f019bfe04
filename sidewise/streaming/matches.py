"""Streaming jobs over fetched matches.

Each job stores the latest version of every match in its own ``current`` table, and updates its result
only where a micro-batch changed that table. The result is committed before the matches, so a
micro-batch that is replayed after a failure produces either the same changes or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from sidewise.functions.times import parse_iso_timestamp
from sidewise.ingest.flatten import flat_matches
from sidewise.operators.scratch import materialize
from sidewise.ratings.sides import (
    SCORE_COLUMNS,
    SLOT_ID_COLUMNS,
    outcome_conditions,
    played,
    seats,
    sides,
)
from sidewise.ratings.upkeep import commit_with_ratings
from sidewise.sources.store import StagedWrite, Table
from sidewise.streaming.runner import StreamConfig, apply_deltas, sum_by_key


def keep_ratings(
    feed: DataFrame, ratings: Table, current: Table, run: StreamConfig
) -> StreamingQuery:
    """Incrementally update each team's ratings per event."""

    def process_batch(batch_df: DataFrame) -> None:
        commit_with_ratings(current.prepare_newest(batch_df, ["id"], ["seq"]), ratings)

    return run.start(_extract_match_results(feed), process_batch)


def keep_progress(
    feed: DataFrame, progress: Table, current: Table, run: StreamConfig
) -> StreamingQuery:
    """Maintain total and scored match counts per requested division; ``complete`` divisions need no more fetching."""
    division_keys = ["event_id", "division_id"]
    fetches = feed.filter(col("id").isNotNull()).select(
        *(col(f"req_{key}").alias(key) for key in division_keys),
        "id",
        "seq",
        "fetched_at",
        "scored",
        parse_iso_timestamp(col("started")).alias("started"),
    )

    def process_batch(batch_df: DataFrame) -> None:
        staged = current.prepare_newest(batch_df, [*division_keys, "id"], ["seq"])
        affected = staged.batch.select(*division_keys).distinct()
        counts = (
            staged.after_near(affected)
            .join(affected, division_keys, "left_semi")
            .groupBy(*division_keys)
            .agg(
                count("*").alias("match_count"),
                count_if("scored").alias("scored_count"),
                (count_if("scored") == count("*")).alias("complete"),
                F.max("started").alias("last_started"),
                F.max("fetched_at").alias("last_fetched"),
            )
        )
        progress.merge(counts, division_keys)
        staged.commit()

    return run.start(fetches, process_batch)


def keep_team_records(
    feed: DataFrame, records: Table, current: Table, run: StreamConfig
) -> StreamingQuery:
    """Incrementally update each team's wins, losses, ties and points.

    Each micro-batch adds its results and retracts the ones it replaces, so team history is never rescanned.
    """

    def stage_update(staged: StagedWrite) -> StagedWrite:
        additions = _compute_team_deltas(staged.batch, 1)
        retractions = _compute_team_deltas(staged.replaced, -1)
        deltas = materialize(
            sum_by_key(additions.unionByName(retractions), ["team_id"])
        )
        updated_totals = apply_deltas(records, deltas, ["team_id"]).filter(
            "wins + losses + ties > 0"
        )
        return records.prepare_merge(updated_totals, ["team_id"], stale=deltas)

    def process_batch(batch_df: DataFrame) -> None:
        run.fold_once(
            current.prepare_newest(batch_df, ["id"], ["seq"]), records, stage_update
        )

    return run.start(_extract_match_results(feed), process_batch)


def _extract_match_results(feed: DataFrame) -> DataFrame:
    flattened = flat_matches(feed.filter(col("id").isNotNull()), ["seq"])
    return flattened.select(
        "id", "seq", "event_id", "scored", *SCORE_COLUMNS, *SLOT_ID_COLUMNS
    )


def _compute_team_deltas(matches: DataFrame, sign: int) -> DataFrame:
    metrics = outcome_conditions() | {
        "points_for": col("score"),
        "points_against": col("opponent_score"),
    }
    return seats(sides(played(matches))).select(
        "team_id",
        *((sign * metric.cast("long")).alias(name) for name, metric in metrics.items()),
    )
