"""Exporting the reports must join the rankings to the ratings only once."""

import pytest

from sidewise import schemas
from sidewise.reports.exports import DerivedTable, export_tables, read_export_row_counts
from sidewise.reports.store import deliver_reports, build_store_reports
from tests.support import assert_same_rows, make_df, make_match_row, count_rows_read


def populate_store(store, rankings):
    """Load one event with three teams, one of them duplicated and one without a name."""
    rows_by_table = {
        "events": [{"id": 1}],
        "teams": [
            {"id": 1, "team_name": "A"},
            {"id": 2, "team_name": "B"},
            {"id": 2, "team_name": "B"},
            {"id": 3},
        ],
        "matches": [
            make_match_row(1, (1, 2), (3,), (10, 4)),
            make_match_row(2, (1,), (3,), (30, 4)),
        ],
        "rankings": rankings,
    }
    store.import_tables(
        {
            name: make_df(store.spark, schemas.TABLES[name], rows_by_table[name])
            for name in rows_by_table
        }
    )


def test_chart_series_are_derived_from_exported_summary(spark, store, tmp_path):
    populate_store(
        store,
        [{"id": ranking_id, "event_id": 1, "team_id": 9} for ranking_id in range(600)],
    )
    # Four scans: one to count the rankings, and one each for the standings, the team totals and the summary.
    assert (
        count_rows_read(
            spark, lambda: deliver_reports(store, str(tmp_path / "reports"))
        )
        < 4.5 * 600
    )


@pytest.mark.parametrize(
    "keys, points",
    [
        (
            [(1, 1, 1), (1, 1, 1), (None, 1, 2), (2, 1, 3), (3, None, 1), (4, 1, None)],
            15,
        ),
        ([], 0),
    ],
    ids=["odd", "empty"],
)
def test_exported_series_preserve_null_and_duplicate_rankings(
    store, tmp_path, keys, points
):
    populate_store(
        store,
        [
            {
                "id": ranking_id,
                "event_id": event_id,
                "team_id": team_id,
                "rank": ranking_id,
            }
            for ranking_id, event_id, team_id in keys
        ],
    )
    exported = deliver_reports(store, str(tmp_path / "reports"))
    computed = build_store_reports(store)
    assert_same_rows(exported["series"], computed["series"])
    counts = read_export_row_counts(store.spark, str(tmp_path / "reports"))
    assert list(counts) == list(computed) and counts["series"] == points


def test_derived_table_failure_preserves_previous_export(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    export_tables(
        {"all": spark.range(4)},
        export_dir,
        "json",
        {"low": DerivedTable("all", lambda df: df.filter("id < 2"))},
    )
    failing_table = DerivedTable(
        "all", lambda df: df.filter("raise_error('broken') IS NULL")
    )
    with pytest.raises(Exception, match="broken"):
        export_tables(
            {"all": spark.range(9)}, export_dir, "json", {"low": failing_table}
        )
    assert read_export_row_counts(spark, export_dir) == {"all": 4, "low": 2}
