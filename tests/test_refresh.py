from dataclasses import replace
from datetime import date

import pytest

from sidewise import schemas
from sidewise.plans.freshness import FetchWindow, get_pending_fetches
from sidewise.sources.dataset import Dataset
from sidewise.sync.drill import interrupt_refresh_before_publish
from sidewise.sync.queries import SNAPSHOT_SETTINGS
from sidewise.sync.refresh import UnfinishedRefreshError, abandon_plan, refresh
from sidewise.sync.upstream import FeedUpstream
from tests import messy_league
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    utc,
)

WINDOW = FetchWindow(date(2024, 1, 15))
EVENT_END_TIMES = {
    1: utc(2024, 1, 12, 23, 59),
    2: utc(2024, 1, 12, 23, 59),
    3: utc(2024, 1, 13),
    4: utc(2024, 1, 17, 23, 59),
    5: utc(2024, 1, 18),
    6: None,
}


def pending(spark, loaded_event_ids, has_events=True, window=WINDOW):
    events = (
        make_df(spark, "id long, end timestamp", EVENT_END_TIMES.items())
        if has_events
        else None
    )
    matches = (
        None
        if loaded_event_ids is None
        else make_df(
            spark, "event_id long", [(event_id,) for event_id in loaded_event_ids]
        )
    )
    return dict(
        collect_sorted_rows(
            get_pending_fetches(
                spark.range(1, 8), events, {"matches": matches}, window
            ).drop("resource")
        )
    )


def test_skips_future_events_and_finished_events_with_rows(spark):
    assert pending(spark, [1, 3, 6, None]) == {
        2: "no_rows",
        3: "current",
        4: "current",
        6: "no_end",
        7: "not_stored",
    }


def test_empty_table_skips_future_events_and_missing_table_skips_none(spark):
    assert list(pending(spark, [])) == [1, 2, 3, 4, 6, 7]
    assert (
        list(pending(spark, None))
        == list(pending(spark, [1], has_events=False))
        == list(range(1, 8))
    )


def test_lead_and_grace_days_are_configurable(spark):
    assert list(
        pending(spark, [1, 3], window=replace(WINDOW, lead_days=3, grace_days=1))
    ) == [2, 4, 5, 6, 7]


def make_small_upstream(spark, feed_dir, event_name):
    def make_feed_row(seq, **record):
        return {"seq": seq, "fetched_at": utc(2024, 1, 10), **record}

    event = {
        "name": event_name,
        "start": "2023-05-01T09:00:00Z",
        "end": "2023-05-01T17:00:00Z",
    }
    tables = {
        "event_feed": [
            make_feed_row(1, id=1, location={"region": "North"}, **event),
            make_feed_row(2, id=2, location={"region": "South"}, **event),
            make_feed_row(3, id=None, **event),
        ],
        "team_feed": [
            make_feed_row(1, id=10, grade="College"),
            make_feed_row(2, id=11, grade="High School"),
        ],
        "attendance": [{"event_id": 1, "team_id": team_id} for team_id in (10, 11)],
        "match_feed": [
            make_feed_row(
                seq,
                id=match_id,
                req_event_id=1,
                req_division_id=division_id,
                event={"id": 1},
            )
            for seq, (match_id, division_id) in enumerate(
                [(100, 1), (101, 2), (None, 2)]
            )
        ],
    }
    feed_dir.mkdir()
    return FeedUpstream(Dataset(spark, messy_league.write(feed_dir, tables)))


def test_refresh_applies_filters_and_skips_updates_on_equal_counts_unless_forced(
    spark, store, tmp_path
):
    settings = replace(
        SNAPSHOT_SETTINGS, region="North", grades=["College"], divisions=[2]
    )
    report = refresh(
        store, make_small_upstream(spark, tmp_path / "first", "Open"), settings
    )
    assert (report.listed_events, report.pending_events) == (
        1,
        {"matches": 1, "rankings": 1},
    )
    assert report.loaded_rows == {"events": 1, "teams": 1, "matches": 1, "rankings": 0}
    assert [
        collect_sorted_rows(store.read(name).select("id")) for name in schemas.TABLES
    ] == [[(1,)], [(10,)], [(101,)], []]
    assert all(
        store.read(name).columns == schema.names
        for name, schema in schemas.TABLES.items()
    )

    updated_upstream = make_small_upstream(spark, tmp_path / "second", "Renamed")
    assert refresh(store, updated_upstream, settings).pending_events == {
        "matches": 0,
        "rankings": 1,
    }
    assert store.read("events").first().name == "Open"
    refresh(store, updated_upstream, replace(settings, force=True))
    assert store.read("events").first().name == "Renamed"
    assert [
        store.quarantine(f"{name}_without_id").read().count()
        for name in ("events", "matches")
    ] == [1, 1]


def test_interrupted_refresh_rejects_new_settings_until_abandoned_then_loads_pending_teams(
    spark, store, tmp_path
):
    upstream = make_small_upstream(spark, tmp_path / "feeds", "Open")
    settings = replace(SNAPSHOT_SETTINGS, region="North")
    interrupt_refresh_before_publish(store, upstream, settings, "teams")
    new_settings = replace(settings, grades=["College"], slots=3)
    with pytest.raises(UnfinishedRefreshError, match="grades, slots"):
        refresh(store, upstream, new_settings)
    assert abandon_plan(store) and not abandon_plan(store)
    refresh(store, upstream, new_settings)
    assert (
        collect_sorted_rows(store.read("teams").select("id")) == [(10,)]
        and "blue_2_id" in store.read("matches").columns
    )


def test_interrupted_refresh_updates_each_table_atomically(spark, messy_dir):
    dataset = Dataset(spark, messy_dir)
    store = dataset.working_copy(*schemas.TABLES)
    upstream = FeedUpstream(dataset)
    table_names = list(schemas.TABLES)

    def assert_refreshed_up_to(count):
        for name in table_names[:count]:
            assert_matches_statement(store.read(name), f"sync_{name}", messy_dir)
        for name in table_names[count:]:
            assert_same_rows(store.read(name), dataset.stored(name))

    for interrupted_table in ("teams", "matches"):
        interrupt_refresh_before_publish(
            store, upstream, SNAPSHOT_SETTINGS, interrupted_table
        )
        assert_refreshed_up_to(table_names.index(interrupted_table))
    refresh(store, upstream, SNAPSHOT_SETTINGS)
    assert_refreshed_up_to(len(table_names))


def test_refresh_interrupted_before_teams_fetches_no_results(
    spark, store, tmp_path, monkeypatch
):
    requested_resources = []
    original_results = FeedUpstream.results
    monkeypatch.setattr(
        FeedUpstream,
        "results",
        lambda *args: requested_resources.append(args[1]) or original_results(*args),
    )
    upstream = make_small_upstream(spark, tmp_path / "feeds", "Open")
    settings = replace(SNAPSHOT_SETTINGS, region="North")
    interrupt_refresh_before_publish(store, upstream, settings, "teams")
    assert requested_resources == []
    assert refresh(store, upstream, settings).loaded_rows == {
        "events": 1,
        "teams": 1,
        "matches": 1,
        "rankings": 0,
    }
    assert requested_resources == ["matches", "rankings"]
