"""Tests that known row counts are reused instead of recomputed with another scan."""

import json
from collections import Counter
from pathlib import Path

import pytest

from sidewise import schemas
from sidewise.operators.skew import MAX_GROUP_ROWS_KEY
from sidewise.ratings.power import rate_events
from sidewise.reports.events import match_detail, schedule
from sidewise.reports.store import deliver_reports
from sidewise.sources.buckets import EVENTS_PER_BUCKET
from sidewise.sources.store import METADATA_FILE
from tests.support import (
    assert_same_rows,
    make_df,
    make_match_row,
    collect_sorted_rows,
    count_rows_read,
    session_settings,
)

GAME_SCHEMA = "id long, event_id long"


@pytest.fixture
def games(spark, store):
    """Create a table of 40 events with 10 games each, split across 4 buckets."""
    with session_settings(spark, {EVENTS_PER_BUCKET: 10}):
        return (
            store.table("games")
            .overwrite(spark.range(400).selectExpr("id", "id DIV 10 AS event_id"))
            .table
        )


@pytest.mark.parametrize(
    "limit, passes", [(100, 2), (1_000, 1)], ids=["large", "small"]
)
def test_merge_does_not_scan_table_to_count_rows(spark, games, limit, passes):
    batch_df = make_df(
        spark, GAME_SCHEMA, [(game_id, game_id // 10) for game_id in (0, 100, 200, 300)]
    )
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: limit}):
        assert count_rows_read(spark, lambda: games.merge(batch_df)) < 400 * passes + 50


def test_bucket_sizes_track_null_keys_duplicates_moved_rows_and_emptied_buckets(
    spark, games
):
    games.merge(make_df(spark, GAME_SCHEMA, [(None, 1), (7, 55), (7, 55), (150, None)]))
    games.prepare_merge(
        make_df(spark, GAME_SCHEMA, []), stale=spark.range(200, 300)
    ).commit()
    games.annotate(run=1)
    state = games.state()
    assert state.sizes == {0: 101, 1: 99, 2: 0, 3: 100, 5: 2}
    assert Counter(row["_bucket"] for row in games.scan(state).collect()) == Counter(
        state.sizes
    )
    assert state.size_of([1, 2, 9]) == 99


def test_merge_records_bucket_sizes_when_missing_from_metadata(spark, games):
    metadata_path = Path(games.path, "_generation=1", METADATA_FILE)
    metadata = json.loads(metadata_path.read_text())
    del metadata["sizes"]
    metadata_path.write_text(json.dumps(metadata))
    metadata_path.with_name(f".{METADATA_FILE}.crc").unlink()
    assert games.state().size_of([0]) is None
    games.merge(make_df(spark, GAME_SCHEMA, [(400, 3)]))
    assert games.state().sizes == {0: 101} and games.read().count() == 401


def league(spark, store):
    """Load 600 matches skewed toward event 1, including one duplicate and rows with a null event, score or ID."""
    valid_rows = [
        make_match_row(
            match_id,
            (1, 2 + match_id % 2),
            (4,),
            (match_id, 9),
            event_id=max(match_id - 595, 1),
        )
        for match_id in range(595, 600)
    ]
    valid_rows += [
        make_match_row(match_id, (1, 2 + match_id % 2), (4,), (match_id, 9))
        for match_id in range(591)
    ]
    incomplete_rows = [
        make_match_row(700, (1,), (2,), (3, 4), event_id=None),
        make_match_row(701, (1,), (2,), (None, 4), event_id=7),
    ]
    rows = {
        "events": [{"id": event_id} for event_id in (1, 2, 7, 8)],
        "teams": [{"id": team_id} for team_id in range(1, 5)],
        "matches": [
            *valid_rows,
            *incomplete_rows,
            valid_rows[0],
            make_match_row(None, (1,), (2,), (3, 4)),
        ],
        "rankings": [{"id": 1, "event_id": 1, "team_id": 1}],
    }
    return store.import_tables(
        {name: make_df(spark, schemas.TABLES[name], rows[name]) for name in rows}
    )


def test_reports_count_matches_only_once(spark, store, tmp_path):
    league(spark, store)
    # Expect four scans: one for the counts and one each for the ratings, schedule and match detail.
    assert (
        count_rows_read(
            spark, lambda: deliver_reports(store, str(tmp_path / "reports"))
        )
        < 4.5 * 600
    )


def test_reports_with_shared_counts_match_standalone_reports_under_skew(
    spark, store, tmp_path, group_limit
):
    events_df, matches_df = league(spark, store).read_all("events", "matches").values()
    with group_limit(100):
        reports = deliver_reports(store, str(tmp_path / "reports"))
    assert collect_sorted_rows(reports["schedule"]) == collect_sorted_rows(
        schedule(matches_df)
    )
    assert collect_sorted_rows(reports["match_detail"]) == collect_sorted_rows(
        match_detail(matches_df, events_df, None)
    )
    counts_df = reports["match_detail"].select("event_id", "match_count").distinct()
    assert collect_sorted_rows(counts_df) == [(1, 595), (2, 1), (7, 1), (8, 0)]
    ratings_df = rate_events(matches_df)
    assert_same_rows(reports["leaderboard"].select(*ratings_df.columns), ratings_df)
