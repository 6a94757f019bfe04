"""Command-line interface. See ``python -m sidewise --help``."""

from __future__ import annotations

import argparse
import json
import os
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime, time, timezone

from pyspark.sql import SparkSession

from sidewise import defaults, schemas
from sidewise.ingest.colors import ANY_SHAPE, MatchLayout
from sidewise.ingest.loading import fetch_pending, quarantine_unfinished_requests
from sidewise.operators.scratch import materialize, create_scratch_folder
from sidewise.plans.freshness import FetchWindow
from sidewise.registry import discover_queries
from sidewise.reports.catalog import describe_tables
from sidewise.reports.exports import (
    ForeignFilesError,
    export,
    export_formatted_tables,
    export_tables,
)
from sidewise.reports.store import extract_event_tables, build_store_reports
from sidewise.session import get_session
from sidewise.sources.dataset import Dataset
from sidewise.sources.landing import stream_landed_responses
from sidewise.sources.service import FetchPolicy, HttpTransport, LiveService
from sidewise.sources.store import MissingTableError, Store
from sidewise.streaming.pages import merge_pages
from sidewise.streaming.runner import StreamConfig
from sidewise.sync.lookups import ServiceUpstream, UpstreamError
from sidewise.sync.refresh import (
    UnfinishedRefreshError,
    RefreshSettings,
    abandon_plan,
    backfill,
    refresh,
)
from sidewise.sync.upstream import FeedUpstream, Upstream

TOKEN_ENV_VAR = "SIDEWISE_TOKEN"


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except (
        ForeignFilesError,
        MissingTableError,
        UnfinishedRefreshError,
        UpstreamError,
    ) as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sidewise", description="Load, rate and report on alliance competitions."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, *dir_args: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for dir_arg in dir_args:
            subparser.add_argument(dir_arg, help=f"the {dir_arg} folder")
        return subparser

    add_command("list", _list)
    add_command("abandon", _run_abandon, "store")
    add_command("catalog", _run_catalog, "store")
    add_command("rebucket", _run_rebucket, "store")
    add_command("retired", _run_retired, "store")
    export_parser = add_command("export", _run_export, "store", "target")
    export_parser.add_argument("--format", choices=["parquet", "json"], default="json")
    stream_parser = add_command("stream", _run_stream, "store", "landing")
    stream_parser.add_argument("--interval", help="keep running, like '30 seconds'")

    query_parser = add_command("query", _run_query, "data")
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of those that 'list' shows",
    )
    report_parser = add_command("report", _run_report, "store")
    for subparser in (export_parser, report_parser):
        subparser.add_argument(
            "--event", type=int, nargs="+", help="event ids; all events if left out"
        )
    for subparser in (query_parser, report_parser):
        subparser.add_argument(
            "--output",
            help="write Parquet under this folder instead of showing the first rows",
        )

    refresh_parser = add_command("refresh", _run_refresh, "store")
    source_group = refresh_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--feeds", help="a data folder with decoded feeds")
    source_group.add_argument(
        "--service",
        help=f"the service's base url; the token is read from {TOKEN_ENV_VAR}",
    )
    refresh_parser.add_argument(
        "--landing",
        help="keep the service's answers here; give it again only to resume",
    )
    fetch_parser = add_command("fetch", _fetch, "store", "requests", "landing")
    fetch_parser.add_argument(
        "--no-retry",
        action="store_true",
        help="leave out requests that the service has failed",
    )
    for subparser in (refresh_parser, fetch_parser):
        subparser.add_argument(
            "--lanes",
            type=int,
            default=FetchPolicy.lanes,
            help="calls in flight at once",
        )
        subparser.add_argument(
            "--pause",
            type=float,
            default=FetchPolicy.pause_seconds,
            help="seconds between events",
        )
        subparser.add_argument(
            "--wave",
            type=int,
            default=FetchPolicy.wave_requests,
            help="requests landed together",
        )
        subparser.add_argument(
            "--leg",
            type=int,
            default=FetchPolicy.leg_pages,
            help="pages of one landed together",
        )
        subparser.add_argument(
            "--repeat-filters",
            action="store_true",
            help="add the first page's filters to links",
        )
    refresh_parser.add_argument("--region", default=defaults.REGION)
    refresh_parser.add_argument(
        "--since", type=date.fromisoformat, default=defaults.SINCE.date()
    )
    refresh_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=datetime.now(timezone.utc).date()
    )
    refresh_parser.add_argument("--grades", nargs="+", default=defaults.GRADES)
    refresh_parser.add_argument(
        "--divisions", type=int, nargs="+", default=defaults.DIVISIONS
    )
    refresh_parser.add_argument(
        "--force",
        action="store_true",
        help="load events and teams even if the counts agree",
    )
    for subparser in (
        refresh_parser,
        stream_parser,
        add_command("backfill", _run_backfill, "store", "data"),
    ):
        subparser.add_argument("--colors", nargs="+", default=defaults.COLORS)
        subparser.add_argument(
            "--slots", type=int, default=defaults.SLOTS_PER_SIDE, help="teams per side"
        )
        subparser.add_argument(
            "--widen",
            action="store_true",
            help="keep every colour and slot that upstream brings",
        )
    return parser


def _list(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a built-in query over a data directory."""
    result = discover_queries()[options.name](get_session(), options.data)
    if options.output:
        print(
            json.dumps(
                {options.name: export(result, f"{options.output}/{options.name}")}
            )
        )
    else:
        result.show()


def _run_refresh(options: argparse.Namespace) -> None:
    """Refresh a store, or resume an interrupted refresh."""
    spark = get_session()
    since = datetime.combine(options.since, time(), timezone.utc)
    settings = RefreshSettings(
        **asdict(_build_match_shape(options)),
        region=options.region,
        since=since,
        window=FetchWindow(options.as_of),
        grades=options.grades,
        divisions=options.divisions,
        force=options.force,
    )
    print(
        json.dumps(
            asdict(
                refresh(
                    Store(spark, options.store),
                    _build_upstream(spark, options),
                    settings,
                )
            )
        )
    )


def _fetch(options: argparse.Namespace) -> None:
    """Fetch responses for a Parquet table of requests into the landing directory, resuming any earlier run."""
    spark = get_session()
    service = _build_live_service(options)
    requests = spark.read.schema(schemas.REQUESTS).parquet(options.requests)
    page_steps = materialize(
        fetch_pending(requests, options.landing, service, retry=not options.no_retry)
    )
    quarantine_unfinished_requests(Store(spark, options.store), page_steps)
    print(
        json.dumps(
            dict(
                page_steps.filter("outcome != 'more'")
                .groupBy("outcome")
                .count()
                .collect()
            )
        )
    )


def _run_rebucket(options: argparse.Namespace) -> None:
    """Rewrite a store's tables using the session's bucketing configuration."""
    store = Store(get_session(), options.store)
    print(
        json.dumps(
            {
                name: store.table(name).rebucket().batch_rows
                for name in store.read_all(*schemas.TABLES)
            }
        )
    )


def _run_retired(options: argparse.Namespace) -> None:
    """List a store's retired table directories, which can be deleted once no running job reads them."""
    store = Store(get_session(), options.store)
    for name in schemas.TABLES:
        for path in store.table(name).retired_folders():
            print(path)


def _run_abandon(options: argparse.Namespace) -> None:
    """Abandon an interrupted refresh so that the next one can use different settings."""
    print(json.dumps({"abandoned": abandon_plan(Store(get_session(), options.store))}))


def _run_backfill(options: argparse.Namespace) -> None:
    """Upsert all matches from a data directory's feed into a store to pick up late corrections."""
    spark = get_session()
    settings = RefreshSettings(**asdict(_build_match_shape(options)))
    write_result = backfill(
        Store(spark, options.store),
        Dataset(spark, options.data).feed("matches"),
        settings,
    )
    print(json.dumps({"matches": write_result.batch_rows}))


def _run_stream(options: argparse.Namespace) -> None:
    """Merge the pages that have landed since the last run into a store."""
    spark = get_session()
    stream_config = StreamConfig(f"{options.store}/checkpoint", options.interval)
    responses = stream_landed_responses(spark, options.landing)
    merge_pages(
        responses,
        Store(spark, options.store),
        stream_config,
        _build_match_shape(options),
    ).awaitTermination()


def _run_report(options: argparse.Namespace) -> None:
    """Build a store's event directory, ranking summary and event reports."""
    reports = build_store_reports(Store(get_session(), options.store), options.event)
    if options.output:
        print(json.dumps(export_tables(reports, options.output)))
        return
    for name, df in reports.items():
        print(name)
        df.show()


def _run_catalog(options: argparse.Namespace) -> None:
    """Show a store's tables, columns and row counts."""
    store = Store(get_session(), options.store)
    describe_tables(
        store.spark, {name: store.read(name) for name in schemas.TABLES}
    ).show(1_000, truncate=False)


def _run_export(options: argparse.Namespace) -> None:
    """Export a store's tables, optionally filtered by event, with plain ids and formatted timestamps."""
    tables = extract_event_tables(Store(get_session(), options.store), options.event)
    print(json.dumps(export_formatted_tables(tables, options.target, options.format)))


def _build_match_shape(options: argparse.Namespace) -> MatchLayout:
    return ANY_SHAPE if options.widen else MatchLayout(options.colors, options.slots)


def _build_upstream(spark: SparkSession, options: argparse.Namespace) -> Upstream:
    if options.feeds:
        return FeedUpstream(Dataset(spark, options.feeds))
    landing_dir = options.landing or create_scratch_folder(spark, "landing").path
    return ServiceUpstream(
        spark, options.service, _build_live_service(options), landing_dir
    )


def _build_live_service(options: argparse.Namespace) -> LiveService:
    if TOKEN_ENV_VAR not in os.environ:
        raise SystemExit(f"Set {TOKEN_ENV_VAR} to the service's access token")
    policy = FetchPolicy(
        options.lanes,
        options.pause,
        wave_requests=options.wave,
        leg_pages=options.leg,
        repeat_filters=options.repeat_filters,
    )
    return LiveService(HttpTransport(os.environ[TOKEN_ENV_VAR]), policy)
