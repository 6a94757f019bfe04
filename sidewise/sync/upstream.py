"""The upstream interface used by a refresh, and a feed-backed implementation. See ``lookups`` for the service client."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame

from sidewise.ingest import listings
from sidewise.ingest.batches import Batch
from sidewise.sources.dataset import Dataset


class Upstream(Protocol):
    """A source of records. ``events`` arguments are DataFrames with a single ``event_id`` column."""

    def events(self, region: str, since: datetime) -> Batch:
        """Return the region's events that start at or after ``since``."""

    def teams(self, events: DataFrame, grades: Sequence[str]) -> Batch:
        """Return the teams in the given grades that attend any of the events."""

    def results(
        self, resource: str, events: DataFrame, divisions: Sequence[int]
    ) -> Batch:
        """Return the 'matches' or 'rankings' for the given events and divisions."""


@dataclass(frozen=True)
class FeedUpstream:
    """Upstream backed by feeds that a separate fetcher has already decoded."""

    data: Dataset

    def events(self, region: str, since: datetime) -> Batch:
        batch = Batch.of_feed("events", self.data.feed("events"))
        return batch.narrowed(
            lambda events: listings.filter_events_by_region_since(events, region, since)
        )

    def teams(self, events: DataFrame, grades: Sequence[str]) -> Batch:
        batch = Batch.of_feed("teams", self.data.feed("teams"))
        return batch.narrowed(
            lambda teams: listings.filter_attending_teams(
                teams, self.data.attendance(), events, grades
            )
        )

    def results(
        self, resource: str, events: DataFrame, divisions: Sequence[int]
    ) -> Batch:
        return Batch.of_feed(
            resource,
            listings.filter_by_events_and_divisions(
                self.data.feed(resource), events, divisions
            ),
        )
