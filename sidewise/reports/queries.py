"""Predefined report queries over a data folder (see ``Dataset``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sidewise import schemas
from sidewise.ingest.batches import get_latest_records
from sidewise.operators.fields import union_with_label, conform_to_schema
from sidewise.operators.scratch import create_scratch_folder
from sidewise.reports import catalog, events, exports, totals
from sidewise.sources.dataset import Dataset

CATALOG_TABLES = (*schemas.TABLES, "awards")
EXPORTED_TABLES = ("events", "matches", "rankings")


def event_summary(
    spark: SparkSession, data_dir: str, event_id: int | None = None
) -> DataFrame:
    """Return team ratings joined to the official standings, for one event or all events.

    The underlying ``EventReport`` also provides the leaderboard, schedule, standings and chart series.
    """
    return _build_event_report(Dataset(spark, data_dir), event_id).summary()


def rating_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each event's stored teams by offensive rating, with team number and display name."""
    return _build_event_report(Dataset(spark, data_dir)).leaderboard()


def comparison_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the three charts comparing average points, official rank and offensive rating."""
    return _build_event_report(Dataset(spark, data_dir)).chart_series()


def match_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's matches in playing order."""
    return events.schedule(Dataset(spark, data_dir).stored("matches"))


def event_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's official standings in rank order."""
    return events.standings(Dataset(spark, data_dir).stored("rankings"))


def event_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all stored events with their display label, newest first."""
    return events.build_event_directory(Dataset(spark, data_dir).stored("events"))


def event_match_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full match rows for the requested events, with one placeholder row per event without matches."""
    dataset = Dataset(spark, data_dir)
    return events.match_detail(
        dataset.stored("matches"), dataset.stored("events"), dataset.requested_events()
    )


def schedule_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate match start delays per event and field."""
    return events.compute_schedule_delays(Dataset(spark, data_dir).stored("matches"))


def ranking_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's ranking totals and averages across all events, ranked by total win points."""
    return totals.compute_team_totals(Dataset(spark, data_dir).stored("rankings"))


def organization_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank organizations (schools and clubs) within each season by their teams' win points."""
    dataset = Dataset(spark, data_dir)
    return totals.compute_organization_totals(
        dataset.stored("rankings"), dataset.stored("teams"), dataset.stored("events")
    )


def store_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tables exist, with their columns, data types and row counts."""
    dataset = Dataset(spark, data_dir)
    return catalog.describe_tables(
        spark, {name: dataset.find_stored(name) for name in CATALOG_TABLES}
    )


def raw_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export events, matches and rankings formatted for display, and return the formatted columns as written."""
    dataset = Dataset(spark, data_dir)
    output_dir = _create_export_folder(spark)
    row_counts = exports.export_formatted_tables(
        {name: dataset.stored(name) for name in EXPORTED_TABLES}, output_dir
    )
    formatted_schema = schemas.struct(
        **dict.fromkeys(exports.ID_COLUMNS + exports.TIME_COLUMNS, schemas.TEXT)
    )

    def read_formatted_columns(name: str) -> DataFrame:
        exported_df = spark.read.parquet(f"{output_dir}/{name}")
        text_df = conform_to_schema(exported_df, formatted_schema).toDF(
            *(f"{column}_text" for column in formatted_schema.names)
        )
        return text_df.withColumn("table_rows", lit(row_counts[name]).cast("long"))

    return union_with_label(
        {name: read_formatted_columns(name) for name in EXPORTED_TABLES}, "table_name"
    )


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest nested team records as JSON, and return their main fields as read back."""
    teams = get_latest_records(Dataset(spark, data_dir).feed("teams")).select(
        *schemas.TEAM_RECORD.names
    )
    return exports.export_json(teams, _create_export_folder(spark)).select(
        "id",
        "number",
        "team_name",
        "robot_name",
        "organization",
        "registered",
        "grade",
        col("location").isNotNull().alias("has_location"),
        "location.address_1",
        "location.city",
        "location.postcode",
        "location.coordinates.*",
        col("program.code").alias("program_code"),
    )


def _create_export_folder(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'export').path}/latest"


def _build_event_report(
    dataset: Dataset, event_id: int | None = None
) -> events.EventReport:
    return events.EventReport(
        dataset.stored("matches"),
        dataset.stored("teams"),
        dataset.stored("rankings"),
        event_id,
    )
