"""Built-in audit queries over a data directory (see ``Dataset``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from sidewise import schemas
from sidewise.audits import stored, upstream
from sidewise.defaults import SNAPSHOT_DAY
from sidewise.plans.freshness import FetchWindow
from sidewise.sources.dataset import Dataset
from sidewise.sources.store import create_scratch_store


def validate_match_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid match records separately and return one row per rule violation."""
    store = create_scratch_store(spark)
    upstream.validate_and_write_matches(Dataset(spark, data_dir).feed("matches"), store)
    return (
        store.quarantine(upstream.INVALID_MATCHES_TABLE)
        .read()
        .select("seq", explode("rules").alias("rule"), "id")
    )


def page_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and types of upstream JSON fields to detect schema drift early."""
    return upstream.field_profile(Dataset(spark, data_dir).responses())


def paging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fully fetched request's distinct record count with the total reported by upstream."""
    dataset = Dataset(spark, data_dir)
    return upstream.paging_losses(dataset.requests(), dataset.responses())


def missed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find upstream match changes that a refresh will skip because their event is considered closed."""
    dataset = Dataset(spark, data_dir)
    window = FetchWindow(SNAPSHOT_DAY)
    return upstream.find_missed_corrections(
        dataset.feed("matches"),
        dataset.stored("matches"),
        dataset.stored("events"),
        window,
    )


def match_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the match score history that upserts overwrite, with each version's validity interval."""
    return upstream.build_score_history(Dataset(spark, data_dir).feed("matches"))


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile official win-loss records and point totals against the stored matches."""
    dataset = Dataset(spark, data_dir)
    return stored.reconcile_standings(
        dataset.stored("rankings"), dataset.stored("matches")
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events and teams that are referenced but not stored, and are therefore dropped from reports."""
    return stored.find_orphan_references(
        *map(Dataset(spark, data_dir).stored, schemas.TABLES)
    )


def attendance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the teams that signed up, played and were ranked at each event."""
    dataset = Dataset(spark, data_dir)
    return stored.reconcile_attendance(
        dataset.attendance(), dataset.stored("matches"), dataset.stored("rankings")
    )
