"""The upstream service's query filters, applied to its current nested records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sidewise.defaults import DIVISIONS, GRADES, REGION, SINCE
from sidewise.functions.times import parse_iso_timestamp
from sidewise.operators.selection import Ids, filter_by_ids


def filter_events_by_region_since(
    events: DataFrame, region: str = REGION, since: datetime = SINCE
) -> DataFrame:
    """Return events that match ``region`` exactly and start at or after ``since``."""
    return events.filter(
        (col("location.region") == region)
        & (parse_iso_timestamp(col("start")) >= lit(since))
    )


def within(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return events that fall entirely within a time range, inclusive of both bounds."""
    return events.filter(
        (parse_iso_timestamp(col("start")) >= lit(start))
        & (parse_iso_timestamp(col("end")) <= lit(end))
    )


def filter_attending_teams(
    teams: DataFrame,
    attendance: DataFrame,
    event_ids: Ids,
    grades: Sequence[str] = GRADES,
) -> DataFrame:
    """Return teams in the given grades that registered for any of the given events."""
    team_ids = (
        filter_by_ids(attendance, "event_id", event_ids).select("team_id").distinct()
    )
    return filter_by_ids(teams.filter(col("grade").isin(*grades)), "id", team_ids)


def filter_by_events_and_divisions(
    records: DataFrame, event_ids: Ids, divisions: Sequence[int] = DIVISIONS
) -> DataFrame:
    """Return the match or ranking records that were fetched for the given events and divisions."""
    return filter_by_ids(
        records.filter(col("req_division_id").isin(*divisions)),
        "req_event_id",
        event_ids,
    )
