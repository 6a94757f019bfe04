"""Tests for bucket pruning: jobs filtered by event must not read matches or rankings from other buckets."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from sidewise import schemas
from sidewise.cli import main
from sidewise.reports.store import build_store_reports
from sidewise.sources.buckets import EVENTS_PER_BUCKET
from sidewise.sources.dataset import Dataset
from sidewise.sources.store import Store
from sidewise.sync.queries import SNAPSHOT_SETTINGS
from sidewise.sync.refresh import refresh
from sidewise.sync.upstream import FeedUpstream
from tests import messy_league
from tests.support import (
    assert_same_rows,
    make_df,
    make_match_row,
    collect_sorted_rows,
    session_settings,
    utc,
)

EVENT_IDS = (1, 2, 11, 21)


def write_corrupted_league(store, *corrupted_tables):
    """Give each event a five-team match and a ranking for a sixth team, then corrupt event 11 in the given tables."""
    spark = store.spark
    teams_by_event = {
        event_id: range(10 * event_id, 10 * event_id + 6) for event_id in EVENT_IDS
    }
    rows = {
        "events": [
            {
                "id": event_id,
                "name": "Cup",
                "start": utc(2023, 5, 1),
                "end": utc(2023, 5, 1),
            }
            for event_id in EVENT_IDS
        ],
        "teams": [
            {"id": team_id}
            for event_id in EVENT_IDS
            for team_id in teams_by_event[event_id]
        ],
        "matches": [
            make_match_row(
                event_id, team_ids[:3], team_ids[3:5], (8, 4), event_id=event_id
            )
            for event_id, team_ids in teams_by_event.items()
        ],
        "rankings": [
            {"id": event_id, "event_id": event_id, "team_id": team_ids[5]}
            for event_id, team_ids in teams_by_event.items()
        ],
    }
    table_schemas = schemas.TABLES | {
        "matches": f"{schemas.MATCHES.toDDL()}, red_2_id long, red_2_name string"
    }
    with session_settings(spark, {EVENTS_PER_BUCKET: 10}):
        store.import_tables(
            {name: make_df(spark, table_schemas[name], rows[name]) for name in rows}
        )
    # Deliberately corrupt the files so that any attempt to read them fails.
    for name in corrupted_tables:
        (file,) = Path(store.root, name).glob("*/_bucket=1/*.parquet")
        file.write_bytes(b"not Parquet")
    return store


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    return write_corrupted_league(
        Store(spark, str(tmp_path_factory.mktemp("league"))), "matches", "rankings"
    )


def test_event_filter_accepts_ids_or_dataframe(spark, league):
    matches_table = league.table("matches")
    event_ids_df = make_df(spark, "event long", [(2,), (2,), (21,), (None,), (99,)])
    assert collect_sorted_rows(
        matches_table.read(events=event_ids_df)
    ) == collect_sorted_rows(matches_table.read(events=[2, 21, 99]))
    assert collect_sorted_rows(
        matches_table.read(events=event_ids_df).select("id")
    ) == [(2,), (21,)]
    assert (
        matches_table.read(events=[]).isEmpty()
        and league.table("awards").read(events=1) is None
    )


def test_single_event_reports_do_not_filter_event_directory_or_ranking_summary(store):
    reports = build_store_reports(write_corrupted_league(store, "matches"), 2)
    assert_same_rows(
        reports["leaderboard"].select("team_id", "opr"),
        [(20, 4), (21, 4), (23, 2), (24, 2)],
    )
    assert (
        collect_sorted_rows(reports["standings"].select("event_id"))
        == collect_sorted_rows(reports["match_detail"].select("id"))
        == [(2,)]
    )
    assert (
        reports["event_directory"].count()
        == reports["ranking_summary"].count()
        == len(EVENT_IDS)
    )


def test_filtered_export_contains_exactly_the_teams_of_selected_events(
    spark, league, tmp_path, capsys
):
    main(["export", league.root, str(tmp_path / "export"), "--event", "2", "21"])
    assert json.loads(capsys.readouterr().out) == {
        "events": 2,
        "teams": 12,
        "matches": 2,
        "rankings": 2,
    }
    exported_df = spark.read.json(str(tmp_path / "export/teams")).selectExpr(
        "bigint(id)"
    )
    assert collect_sorted_rows(exported_df) == [
        (team_id,) for team_id in [*range(20, 26), *range(210, 216)]
    ]


def test_refresh_planning_reads_only_buckets_of_listed_events(spark, league, tmp_path):
    settings = replace(SNAPSHOT_SETTINGS, tables=["matches", "rankings"])
    common_fields = {
        "fetched_at": utc(2024, 1, 10),
        "start": "2023-12-01T09:00:00Z",
        "location": {"region": settings.region},
    }
    feeds_dir = messy_league.write(
        tmp_path,
        {
            "event_feed": [
                {"seq": event_id, "id": event_id, **common_fields}
                for event_id in (21, 22)
            ]
        },
    )
    report = refresh(league, FeedUpstream(Dataset(spark, feeds_dir)), settings)
    assert (report.listed_events, report.pending_events) == (
        2,
        {"matches": 1, "rankings": 1},
    )
