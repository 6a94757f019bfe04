"""Incremental maintenance of the persisted event ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from sidewise.defaults import COLORS
from sidewise.operators.fields import union_batches
from sidewise.operators.skew import materialize_lookup
from sidewise.ratings.power import rate_events
from sidewise.ratings.sides import filter_event_matches
from sidewise.sources.store import StagedWrite, Table


def commit_with_ratings(
    staged_matches: StagedWrite, ratings_table: Table, counts: DataFrame | None = None
) -> DataFrame:
    """Commit a staged merge of matches, recompute ratings for the affected events and return their ids.

    A match that moves between events also affects its previous event, which is known only until the
    merge is committed. The ratings are therefore committed first: if the job fails between the two
    commits, retrying the same call brings both tables up to date.

    Passing pre-merge ``counts`` from ``compute_event_counts`` avoids recounting the affected events' matches.
    """
    incoming_deltas = staged_matches.batch.selectExpr("event_id", "1 AS gained")
    replaced_deltas = staged_matches.count_replaced("event_id").selectExpr(
        "event_id", "-rows AS gained"
    )
    count_deltas = filter_event_matches(incoming_deltas.unionByName(replaced_deltas))
    if counts is None:
        affected_events = materialize_lookup(count_deltas.select("event_id").distinct())
    else:
        counts = materialize_lookup(_compute_updated_counts(counts, count_deltas))
        affected_events = counts.select("event_id")
    updated_ratings = rate_events(
        staged_matches.after_near(affected_events), affected_events, counts
    )
    ratings_table.prepare_merge(
        updated_ratings, ["event_id"], stale=affected_events
    ).commit()
    staged_matches.commit()
    return affected_events


def _compute_updated_counts(counts: DataFrame, count_deltas: DataFrame) -> DataFrame:
    """Return each affected event's post-merge ``side_count``, assuming all of its matches have scores."""
    grouped = union_batches(
        [counts.select("event_id", "match_count"), count_deltas]
    ).groupBy("event_id")
    side_count = len(COLORS) * (
        coalesce(F.sum("match_count"), lit(0)) + F.sum("gained")
    )
    return grouped.agg(side_count.alias("side_count")).dropna()
