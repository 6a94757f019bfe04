"""Tests that intermediate rows exploded within an event are neither materialized nor shuffled."""

import pytest

from sidewise.operators.scratch import Snapshot, materialize
from sidewise.ratings.diagnostics import compute_standard_errors
from sidewise.ratings.power import rate_by_stage, rate_events
from sidewise.scouting.at_event import compute_schedule_strength
from sidewise.sources.dataset import Dataset
from tests.support import (
    assert_matches_statement,
    session_settings,
    get_shuffled_columns,
)

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


@pytest.fixture
def matches(spark, messy_dir):
    return Dataset(spark, messy_dir).stored("matches")


def test_matches_are_materialized_once_for_all_stages(matches, monkeypatch):
    row_counts, original_init = [], Snapshot.__init__
    monkeypatch.setattr(
        Snapshot,
        "__init__",
        lambda *args: original_init(*args) or row_counts.append(args[0].rows.count()),
    )
    assert not rate_by_stage(matches, 4).isEmpty()
    assert max(row_counts) <= matches.count()


def test_joining_sides_to_ratings_avoids_per_slot_shuffle(spark, matches):
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        exchanges = get_shuffled_columns(compute_standard_errors(matches))
    assert exchanges and not any(
        "score" in columns or "_team" in columns for columns in exchanges
    )


def test_schedule_strength_aggregates_within_partition_unless_event_is_oversized(
    spark, matches, messy_dir, group_limit
):
    ratings_df = materialize(rate_events(matches))
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        assert (
            len(get_shuffled_columns(compute_schedule_strength(ratings_df, matches)))
            == 2
        )
    with group_limit(20):
        assert_matches_statement(
            compute_schedule_strength(ratings_df, matches),
            "strength_of_schedule",
            messy_dir,
        )
