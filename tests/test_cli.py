import json

import pytest

from sidewise import cli
from sidewise.cli import TOKEN_ENV_VAR, main
from sidewise.registry import discover_queries
from tests.fake_service import FakeService, page
from tests.support import make_requests_df


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_queries())


def test_query_writes_to_output_directory(spark, small_dir, tmp_path):
    main(["query", small_dir, "skip_lists", "--output", str(tmp_path)])
    assert "skip_matches" in spark.read.parquet(str(tmp_path / "skip_lists")).columns


def test_store_commands_end_to_end(spark, store, small_dir, tmp_path, capsys):
    def run_cli(*args):
        main(args)
        return capsys.readouterr().out

    loaded_counts = json.loads(
        run_cli("refresh", store.root, "--feeds", small_dir, "--as-of", "2024-01-15")
    )["loaded_rows"]
    assert min(loaded_counts.values()) > 0
    assert "awards_finalized" in run_cli("catalog", store.root)
    assert (
        json.loads(run_cli("export", store.root, str(tmp_path / "export")))
        == loaded_counts
    )
    assert (
        spark.read.json(str(tmp_path / "export/events"))
        .first()
        .start.endswith((" am", " pm"))
    )

    backfilled_count = json.loads(run_cli("backfill", store.root, small_dir))["matches"]
    assert backfilled_count == store.read("matches").count() > loaded_counts["matches"]
    stored_events_df = store.read("events").selectExpr("id AS event_id")
    event_id, match_count = (
        store.read("matches")
        .join(stored_events_df, "event_id")
        .groupBy("event_id")
        .count()
        .first()
    )
    report_counts = json.loads(
        run_cli(
            "report",
            store.root,
            "--event",
            str(event_id),
            "--output",
            str(tmp_path / "reports"),
        )
    )
    assert (report_counts["event_directory"], report_counts["match_detail"]) == (
        loaded_counts["events"],
        match_count,
    )
    assert (
        report_counts["ranking_summary"]
        == store.read("rankings").select("team_id", "team_name").distinct().count()
    )
    assert "points_vs_rank" in run_cli("report", store.root)
    assert json.loads(run_cli("abandon", store.root)) == {"abandoned": False}
    assert json.loads(run_cli("rebucket", store.root)) == loaded_counts | {
        "matches": backfilled_count
    }
    assert (
        f"{store.root}/events/_generation=1"
        in run_cli("retired", store.root).splitlines()
    )


def test_fetch_lands_responses_and_reports_failures(
    spark, store, tmp_path, capsys, monkeypatch
):
    urls = [
        f"https://league.example/{name}?per_page=250" for name in ("known", "unknown")
    ]
    make_requests_df(spark, urls).write.parquet(str(tmp_path / "requests"))
    # Dummy token for the test, not a real credential.
    monkeypatch.setenv(TOKEN_ENV_VAR, "not-a-real-token")
    monkeypatch.setattr(
        cli, "HttpTransport", lambda token: FakeService({urls[0]: [(200, page([]))]})
    )
    main(
        [
            "fetch",
            store.root,
            str(tmp_path / "requests"),
            str(tmp_path / "landing"),
            "--pause",
            "0",
        ]
    )
    assert json.loads(capsys.readouterr().out) == {"complete": 1, "failed": 1}
    assert store.quarantine("requests").read().first().fault == "status_404"


def test_usage_errors_exit_with_helpful_message(store, monkeypatch):
    monkeypatch.delenv(TOKEN_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match="refresh it first"):
        main(["report", store.root])
    with pytest.raises(SystemExit, match=TOKEN_ENV_VAR):
        main(["refresh", store.root, "--service", "https://league.example"])
