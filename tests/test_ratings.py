import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from sidewise import schemas
from sidewise.ratings.power import rate_events, rate_events_with_vacancy
from sidewise.ratings.upkeep import commit_with_ratings
from sidewise.reports.events import EventReport
from sidewise.sources.dataset import Dataset
from sidewise.statements import load_statement
from tests.support import (
    assert_same_rows,
    make_df,
    make_match_row,
    make_matches_df,
    collect_sorted_rows,
    run_sql,
)

ROUND_ROBIN = [
    ((1, 2), (3, 4), (30, 70)),
    ((1, 3), (2, 4), (40, 60)),
    ((1, 4), (2, 3), (50, 50)),
]

# Each case holds one event's matches, then the expected offensive and defensive ratings ordered by team ID (from 1).
WORKED_CASES = {
    "exact": (ROUND_ROBIN, [10, 20, 30, 40], [40, 30, 20, 10]),
    "underdetermined": (ROUND_ROBIN[:1], [15, 15, 35, 35], [35, 35, 15, 15]),
    "unplayed": (
        [*ROUND_ROBIN, ((1, 2), (3, 4), (0, 0))],
        [8.75, 18.75, 18.75, 28.75],
        [28.75, 18.75, 18.75, 8.75],
    ),
    "null score": (
        [*ROUND_ROBIN, ((1, 2), (3, 9), (5, None))],
        [10, 20, 30, 40],
        [40, 30, 20, 10],
    ),
    "negative": (
        [(red, blue, (0, 100)) for red, blue, _ in ROUND_ROBIN],
        [-50, 50, 50, 50],
        [100, 0, 0, 0],
    ),
    "empty slots": ([((1,), (None, 2), (30, 60))], [30, 60], [60, 30]),
    "empty side": ([((1, 2), (), (30, 60))], [15, 15], [30, 30]),
    "same team twice": ([((1, 1), (2, 3), (30, 60))], [30, 30, 30], [60, 15, 15]),
    "no matches": ([], [], []),
}


@pytest.mark.parametrize("case", WORKED_CASES)
def test_ratings_match_worked_examples(spark, case):
    games, expected_oprs, expected_dprs = WORKED_CASES[case]
    expected = [
        (1, team_id, opr, dpr, opr - dpr)
        for team_id, (opr, dpr) in enumerate(zip(expected_oprs, expected_dprs), 1)
    ]
    assert_same_rows(rate_events(make_matches_df(spark, games)), expected)


def test_vacant_slot_is_credited_with_part_of_the_score(spark):
    ratings = rate_events_with_vacancy(make_matches_df(spark, [((1,), (2,), (30, 60))]))
    assert_same_rows(
        ratings.select("team_id", "opr", "vacancy_opr"), [(1, 0, 30), (2, 30, 30)]
    )


def test_ratings_are_independent_of_color_row_order_and_partitioning(spark, messy_dir):
    matches = Dataset(spark, messy_dir).stored("matches")
    opposite_color = {"red": "blue", "blue": "red"}
    swapped = matches.toDF(
        *(
            "_".join(opposite_color.get(part, part) for part in name.split("_"))
            for name in matches.columns
        )
    )
    assert_same_rows(
        rate_events(swapped.repartition(5).sortWithinPartitions(desc("id"))),
        rate_events(matches),
    )


def test_single_event_report_equals_filtered_full_report(spark, small_dir):
    dataset = Dataset(spark, small_dir)
    event_id = dataset.stored("rankings").agg(F.min("event_id")).first()[0]
    report = EventReport(
        *map(dataset.stored, ("matches", "teams", "rankings")), events=event_id
    ).tables()
    statements = (
        "event_summary",
        "rating_leaderboard",
        "match_schedule",
        "event_standings",
        "comparison_series",
    )
    for table, name in zip(report.values(), statements, strict=True):
        expected = run_sql(
            small_dir,
            f"SELECT * FROM ({load_statement(name)}) WHERE event_id = {event_id}",
        )
        assert expected.num_rows
        assert_same_rows(table, expected)


def test_incremental_ratings_equal_full_recomputation_when_match_changes_event(
    spark, store
):
    existing_rows = [
        make_match_row(event_id, (1, 2), (3, 4), (30, 70), event_id=event_id)
        for event_id in (1, 2, 3)
    ]
    matches = store.table("matches")
    ratings = store.table("ratings")
    ratings.overwrite(
        rate_events(
            matches.overwrite(make_df(spark, schemas.MATCHES, existing_rows)).after
        )
    )

    moved_match_df = make_df(
        spark,
        schemas.MATCHES,
        [make_match_row(1, (1, 5), (3, 4), (10, 20), event_id=2)],
    )
    assert collect_sorted_rows(
        commit_with_ratings(matches.prepare_merge(moved_match_df), ratings)
    ) == [(1,), (2,)]
    assert_same_rows(ratings.read(), rate_events(matches.read()))
    assert ratings.read().filter("event_id = 1").isEmpty()
