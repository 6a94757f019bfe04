"""Prepare fetched records for upsert: keep the latest record per id and quarantine records with a null id."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from sidewise.ingest.flatten import FLATTENERS
from sidewise.operators.concurrency import run_concurrently
from sidewise.operators.scratch import materialize
from sidewise.operators.versions import latest
from sidewise.sources.in_place import get_latest_by_position
from sidewise.sources.store import StagedWrite, Store

FEED_PROVENANCE_COLUMNS = ("_seq",)
PAGE_PROVENANCE_COLUMNS = ("_response_id", "_position")


def page_provenance() -> list[Column]:
    """Return a page element's response id and position as provenance columns."""
    return [col(name.removeprefix("_")).alias(name) for name in PAGE_PROVENANCE_COLUMNS]


def get_latest_records(feed: DataFrame) -> DataFrame:
    """Return the most recently fetched version of each feed record, dropping records with a null id."""
    return latest(feed.filter(col("id").isNotNull()), ["id"], ["seq"])


@dataclass(frozen=True)
class Batch:
    """Nested records of one resource. ``origin`` names the provenance columns that order fetches; higher is later."""

    resource: str
    origin: Sequence[str]
    winners: DataFrame
    without_id: DataFrame

    @classmethod
    def of_feed(cls, resource: str, feed: DataFrame) -> Batch:
        return cls.of_records(
            resource, feed.withColumnRenamed("seq", "_seq"), FEED_PROVENANCE_COLUMNS
        )

    @classmethod
    def of_records(
        cls, resource: str, records: DataFrame, provenance_cols: Sequence[str]
    ) -> Batch:
        has_id = col("id").isNotNull()
        return cls(
            resource,
            provenance_cols,
            get_latest_by_position(records.filter(has_id), ["id"], provenance_cols),
            records.filter(~has_id),
        )

    def narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> Batch:
        """Return a copy with ``filter_fn`` applied to the latest records. Earlier versions are not considered."""
        return replace(self, winners=filter_fn(self.winners))

    def flat(self, **options) -> DataFrame:
        """Flatten the latest records to the table's schema, keeping the provenance columns."""
        return FLATTENERS[self.resource](self.winners, self.origin, **options)

    def prepare(
        self, store: Store, df: DataFrame | None = None, tally_by: Sequence[str] = ()
    ) -> StagedWrite:
        """Quarantine records with a null id and stage an upsert of ``df`` (by default ``flat()``).

        For ``tally_by``, see ``Table.prepare_merge``.
        """
        staged_write, _ = run_concurrently(
            store.spark,
            lambda: store.table(self.resource).prepare_merge(
                self.flat() if df is None else df, tally_by=tally_by
            ),
            lambda: self.set_aside(store),
        )
        return staged_write

    def load(self, store: Store) -> StagedWrite:
        """Upsert the latest records into the store."""
        return self.prepare(store).commit()

    def set_aside(self, store: Store) -> None:
        """Quarantine records with a null id."""
        table_name = f"{self.resource}_without_id"
        records = self.without_id.distinct()
        # A multi-bucket table reads new rows twice, so materialize them to avoid scanning all records each time.
        if len(store.quarantine(table_name).state().homes) > 1:
            records = materialize(records)
        store.set_aside(table_name, records, self.origin)
