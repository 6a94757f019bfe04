"""Updating ratings must not scan the feed or the affected matches more often than necessary."""

import pytest

from sidewise import schemas
from sidewise.operators.scratch import materialize
from sidewise.operators.skew import MAX_GROUP_ROWS_KEY
from sidewise.ratings.power import rate_events
from sidewise.ratings.sides import compute_event_counts
from sidewise.ratings.upkeep import commit_with_ratings
from sidewise.sources import in_place
from sidewise.sources.in_place import get_latest_by_position
from tests.support import (
    assert_same_rows,
    make_df,
    make_match_row,
    collect_sorted_rows,
    count_rows_read,
    session_settings,
)


def test_large_feed_deduplication_takes_two_scans(spark):
    feed = materialize(
        spark.range(0, 600, 1, 3).selectExpr("id AS seq", "id % 100 AS id")
    )
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: 100}):
        assert (
            count_rows_read(
                spark, lambda: get_latest_by_position(feed, ["id"], ["seq"])
            )
            < 2.5 * 600
        )


def test_deduplication_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (1, 1),
        (2, 1),
        (2, 1),
        (None, 1),
        (None, 2),
        (None, 2),
        (3, None),
        (4, None),
    ]
    feed = materialize(make_df(spark, "seq long, id long", rows))
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: 2}):
        assert collect_sorted_rows(get_latest_by_position(feed, ["id"], ["seq"])) == [
            (2, 1),
            (4, None),
            (None, 2),
        ]
        assert get_latest_by_position(feed.filter("seq > 9"), ["id"], ["seq"]).isEmpty()


def test_matches_of_selected_events_are_scanned_once_for_both_sides(spark):
    regular_rows = [
        make_match_row(
            match_id, (1, 2 + match_id % 2), (4,), (match_id, 9), event_id=match_id % 3
        )
        for match_id in range(300)
    ]
    edge_case_rows = [
        regular_rows[0],
        make_match_row(None, (1, 1), (), (3, 4)),
        make_match_row(400, (1,), (2,), (None, 4)),
        make_match_row(401, (1,), (2,), (3, 4), event_id=None),
    ]
    matches = materialize(
        make_df(spark, schemas.MATCHES, regular_rows + edge_case_rows)
    )
    events = make_df(spark, "id long", [(0,), (1,), (1,), (2,), (None,)])
    # Three scans: filter the matches, count them by event and compute the ratings.
    assert (
        count_rows_read(spark, lambda: rate_events(matches, events).collect())
        < 3.5 * 300
    )
    assert_same_rows(rate_events(matches, events), rate_events(matches))


def make_game_row(match_id, event_id, score=9):
    return make_match_row(
        match_id, (1, 2 + (match_id or 0) % 2), (4,), (score, 5), event_id=event_id
    )


def create_rating_tables(store, rows):
    """Create the matches and ratings tables and return them with the per-event match counts."""
    matches = (
        store.table("matches")
        .overwrite(make_df(store.spark, schemas.MATCHES, rows))
        .table
    )
    ratings = store.table("ratings").overwrite(rate_events(matches.read())).table
    return matches, ratings, materialize(compute_event_counts(matches.read()))


def test_merge_commit_scans_matches_only_to_compute_ratings(spark, store, monkeypatch):
    monkeypatch.setattr(in_place, "MAX_BROADCAST_IDS", 0)
    matches, ratings, counts = create_rating_tables(
        store, [make_game_row(match_id, match_id % 6) for match_id in range(600)]
    )
    batch = make_df(
        spark,
        schemas.MATCHES,
        [make_game_row(match_id, match_id, 50) for match_id in range(6)],
    )
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: 200}):
        merge = matches.prepare_merge(batch, tally_by=["event_id"])
        assert (
            count_rows_read(spark, lambda: commit_with_ratings(merge, ratings, counts))
            < 1.5 * 600
        )
    assert_same_rows(ratings.read(), rate_events(matches.read()))


@pytest.mark.parametrize(
    "limit, few",
    [(1_000, 0), (50, 0), (50, 50)],
    ids=["small", "by position", "by key"],
)
def test_ratings_update_for_moved_duplicate_and_unscored_matches_with_skewed_event(
    spark, store, monkeypatch, limit, few
):
    monkeypatch.setattr(in_place, "MAX_BROADCAST_IDS", few)
    edge_case_rows = [
        make_game_row(100, 2),
        make_game_row(101, 3),
        make_game_row(101, 4),
        make_game_row(102, None),
        make_game_row(None, 5),
        make_game_row(103, 6),
        make_game_row(104, 7),
    ]
    matches, ratings, counts = create_rating_tables(
        store, [make_game_row(match_id, 1) for match_id in range(70)] + edge_case_rows
    )
    batch = [
        make_game_row(0, 1, 70),
        make_game_row(100, 1),
        make_game_row(101, None),
        make_game_row(102, 8),
        make_game_row(102, 8),
        make_game_row(103, 6, None),
    ]
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: limit}):
        merge = matches.prepare_merge(
            make_df(spark, schemas.MATCHES, [*batch, make_game_row(None, 9)]),
            tally_by=["event_id"],
        )
        replaced_counts = (
            merge.count_replaced("event_id").groupBy("event_id").sum("rows")
        )
        assert collect_sorted_rows(replaced_counts) == [
            (event_id, 1) for event_id in (1, 2, 3, 4, 6, None)
        ]
        assert collect_sorted_rows(commit_with_ratings(merge, ratings, counts)) == [
            (event_id,) for event_id in (1, 2, 3, 4, 6, 8, 9)
        ]
    assert_same_rows(ratings.read(), rate_events(matches.read()))


@pytest.mark.parametrize("batch", [[], [make_game_row(500, 2)]], ids=["empty", "new"])
def test_insert_only_batch_affects_only_its_own_events(
    spark, store, monkeypatch, batch
):
    monkeypatch.setattr(in_place, "MAX_BROADCAST_IDS", 0)
    matches, ratings, counts = create_rating_tables(
        store, [make_game_row(match_id, match_id % 6) for match_id in range(60)]
    )
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: 50}):
        merge = matches.prepare_merge(
            make_df(spark, schemas.MATCHES, batch), tally_by=["event_id"]
        )
        assert collect_sorted_rows(commit_with_ratings(merge, ratings, counts)) == [
            (row["event_id"],) for row in batch
        ]
    assert_same_rows(ratings.read(), rate_events(matches.read()))
