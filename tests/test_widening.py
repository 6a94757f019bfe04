"""Test that the matches table schema evolves to fit any alliance colors and slots in the source data."""

from sidewise import schemas
from sidewise.cli import main
from sidewise.ingest.colors import unpivot_match_slots
from sidewise.sources.landing import write_responses
from sidewise.sync.refresh import RefreshSettings, backfill
from tests.fake_service import page
from tests.support import alliance, make_df, make_responses_df, collect_sorted_rows


def load(store, matches, colors=None, slots=None):
    records = [
        {"seq": match_id, "id": match_id, "alliances": alliances}
        for match_id, alliances in matches.items()
    ]
    backfill(
        store,
        make_df(store.spark, schemas.MATCH_FEED, records),
        RefreshSettings(colors=colors, slots=slots),
    )
    return store.read("matches")


def seats(matches):
    return collect_sorted_rows(
        unpivot_match_slots(matches).select("id", "color", "slot", "score", "team_id")
    )


def test_501_team_alliance_adds_slot_columns_only_for_its_color(store):
    load(store, {1: [alliance("red", 3, 7, 8)]})
    matches_df = load(
        store, {2: [alliance("red", 5, *range(501)), alliance("green", 6, 9)]}
    )
    added_columns = set(matches_df.columns) - set(schemas.MATCHES.names)
    assert added_columns == {"green_score", "green_0_id", "green_0_name"} | {
        f"red_{slot}_{suffix}" for slot in range(2, 501) for suffix in ("id", "name")
    }
    large_alliance_rows = [(2, "red", slot, 5, slot) for slot in range(501)]
    assert seats(matches_df) == [
        (1, "red", 0, 3, 7),
        (1, "red", 1, 3, 8),
        (2, "green", 0, 6, 9),
        *large_alliance_rows,
    ]


def test_loads_600_colors(store):
    matches_df = load(store, {1: [alliance(f"c{i:03}", i, i) for i in range(600)]})
    assert len(matches_df.columns) == len(schemas.MATCHES) + 3 * 600
    assert seats(matches_df) == [(1, f"c{i:03}", 0, i, i) for i in range(600)]


def test_case_variant_and_non_identifier_colors_stay_distinct_and_score_without_teams_is_kept(
    store,
):
    colors = sorted(["Red", "red", "", "a_0", "a`b.c", "'", "grün"])
    alliances = [alliance(color, i, i) for i, color in enumerate(colors)]
    matches_df = load(
        store, {1: alliances, 2: [alliance("teamless", 4), alliance(None, 1, 1), None]}
    )
    assert seats(matches_df) == [
        *((1, color, 0, i, i) for i, color in enumerate(colors)),
        (2, "teamless", 0, 4, None),
    ]


def test_colors_and_slots_can_be_configured_independently(store):
    alliances_by_match = {
        1: [alliance("red", 1, 1, 2, 3), alliance("green", 2, 4, 5, 6, 7)]
    }
    assert [
        row[4] for row in seats(load(store, alliances_by_match, colors=["red"]))
    ] == [1, 2, 3]
    assert [row[4] for row in seats(load(store, alliances_by_match, slots=1))] == [4, 1]


def test_stream_with_widen_keeps_third_team_of_updated_match_and_adds_new_colors(
    spark, store, tmp_path
):
    load(store, {1: [alliance("red", 3, 7, 8, 9)]})
    versions = [
        [
            {"id": 1, "alliances": [alliance("gold", 1, 2)]},
            {"id": 2, "alliances": [alliance("green", 6, 4, 5)]},
        ],
        [{"id": 1, "alliances": [alliance("red", 30, 7, 8, 9)]}],
    ]
    responses_df = make_responses_df(
        spark, [(1, "a", 200, page(records)) for records in versions], "matches"
    )
    for response_id in (2, 1):
        write_responses(
            responses_df.filter(f"response_id = {response_id}"),
            str(tmp_path / "landing"),
        )
        main(["stream", store.root, str(tmp_path / "landing"), "--widen"])
    updated_rows = [(1, "red", slot, 30, 7 + slot) for slot in range(3)]
    assert seats(store.read("matches")) == [
        *updated_rows,
        (2, "green", 0, 6, 4),
        (2, "green", 1, 6, 5),
    ]
    assert "gold_0_id" in store.read("matches").columns
