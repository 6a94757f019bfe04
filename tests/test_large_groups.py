"""Built-in queries must return the same results when a low group size limit forces their distributed code paths."""

import pytest

from sidewise.operators.scratch import materialize
from sidewise.ratings.power import rate_events
from sidewise.registry import discover_queries
from sidewise.scouting.across_events import get_pre_event_ratings, compute_rating_trend
from sidewise.sources.dataset import Dataset
from tests.support import assert_matches_statement

# Each limit falls between the small and large group sizes in the messy dataset.
GROUP_ROW_LIMITS = {
    "scan_paginated": 2,
    "event_ratings": 12,
    "rating_progression": 40,
    "rating_identifiability": 40,
    "rating_leaderboard": 30,
    "match_schedule": 20,
    "event_standings": 20,
    "organization_leaderboard": 5,
    "team_match_history": 30,
    "match_score_history": 4,
}


@pytest.mark.parametrize("name", GROUP_ROW_LIMITS)
def test_query_matches_reference_sql(spark, messy_dir, group_limit, name):
    with group_limit(GROUP_ROW_LIMITS[name]):
        assert_matches_statement(
            discover_queries()[name](spark, messy_dir), name, messy_dir
        )


def test_team_time_series_queries_match_reference_sql(spark, messy_dir, group_limit):
    dataset = Dataset(spark, messy_dir)
    ratings_df = materialize(rate_events(dataset.stored("matches")))
    events_df = dataset.stored("events")
    with group_limit(10):
        assert_matches_statement(
            compute_rating_trend(ratings_df, events_df), "team_rating_trend", messy_dir
        )
        assert_matches_statement(
            get_pre_event_ratings(ratings_df, dataset.attendance(), events_df),
            "pre_event_scouting",
            messy_dir,
        )
