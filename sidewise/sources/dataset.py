"""Readers for a folder of Parquet inputs: a store snapshot, the decoded feeds and the raw API capture."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sidewise import files, schemas
from sidewise.sources.store import Store, create_scratch_store

_FEEDS = {
    "events": ("event_feed", schemas.EVENT_FEED),
    "teams": ("team_feed", schemas.TEAM_FEED),
    "matches": ("match_feed", schemas.MATCH_FEED),
    "rankings": ("ranking_feed", schemas.RANKING_FEED),
}


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the ``<name>.parquet`` files or folders under ``folder``.

    A resource is one of 'events', 'teams', 'matches' and 'rankings'.
    """

    spark: SparkSession
    folder: str

    def stored(self, resource: str) -> DataFrame:
        """Read a resource's flattened table, with one row per id."""
        return self._read(f"stored_{resource}", schemas.TABLES[resource])

    def find_stored(self, name: str) -> DataFrame | None:
        """Read a flattened table with the schema inferred from its files, or return None if it does not exist."""
        path = self._path(f"stored_{name}")
        return self.spark.read.parquet(path) if files.exists(self.spark, path) else None

    def working_copy(self, *resources: str) -> Store:
        """Copy the given resources' flattened tables into a scratch store, for jobs that merge into them."""
        return create_scratch_store(self.spark).import_tables(
            {name: self.stored(name) for name in resources}
        )

    def feed(self, resource: str) -> DataFrame:
        """Read every fetched version of a resource's nested records."""
        return self._read(*_FEEDS[resource])

    def attendance(self) -> DataFrame:
        """Read the team registrations for each event."""
        return self._read("attendance", schemas.ATTENDANCE)

    def requests(self) -> DataFrame:
        """Read the API requests, with one row per paginated request."""
        return self._read("api_requests", schemas.REQUESTS)

    def requested_events(self) -> DataFrame:
        """Return the distinct non-null ``event_id`` values in the requests."""
        return self.requests().select("event_id").dropna().distinct()

    def responses(self) -> DataFrame:
        """Read the raw API responses."""
        return self._read("api_pages", schemas.RESPONSES)

    def service_answers(self) -> DataFrame:
        """Read the recorded service response for each URL and attempt."""
        return self._read("service_answers", schemas.ANSWERS)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))
