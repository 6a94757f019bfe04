"""Intermediate files from completed steps must be cleaned up rather than accumulate while reports are written."""

from pathlib import Path
from urllib.parse import urlparse

from sidewise.operators.scratch import get_scratch_root
from sidewise.reports import store as reports
from sidewise.reports.exports import export_tables
from sidewise.session import SHUFFLE_FILE_CLEANUP
from sidewise.sync import queries
from tests.support import assert_matches_statement


def test_staged_batches_and_report_shuffle_files_are_cleaned_up(
    spark, messy_dir, monkeypatch
):
    def list_snapshots():
        return set(
            Path(urlparse(get_scratch_root(spark)).path).glob("sidewise-snapshot-*")
        )

    def spy_deliver_reports(*args, **kwargs):
        # Only the match counts snapshot should remain, because the reports need it.
        assert len(list_snapshots() - initial_snapshots) == 1
        return reports.deliver_reports(*args, **kwargs)

    def spy_export_tables(*args, **kwargs):
        assert spark.conf.get(SHUFFLE_FILE_CLEANUP) == "true"
        return export_tables(*args, **kwargs)

    initial_snapshots = list_snapshots()
    monkeypatch.setattr(queries, "deliver_reports", spy_deliver_reports)
    monkeypatch.setattr(reports, "export_tables", spy_export_tables)
    assert_matches_statement(
        queries.refresh_and_report(spark, messy_dir), "refresh_and_report", messy_dir
    )
    assert spark.conf.get(SHUFFLE_FILE_CLEANUP) == "false"
