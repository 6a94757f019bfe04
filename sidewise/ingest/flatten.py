"""Flatten nested upstream records. Each function is a single projection with no shuffle.

Missing or unparseable values become null. Columns named in ``carry`` are passed through as the leading columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode, transform
from pyspark.sql.types import StructType

from sidewise import schemas
from sidewise.defaults import COLORS, SLOTS_PER_SIDE
from sidewise.functions.alliances import alliance_by_color
from sidewise.functions.times import parse_iso_timestamp
from sidewise.ingest.colors import color_prefix

_ADDRESS_FIELDS = ("region", "postcode", "city")


def flat_events(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Flatten event records to the events table schema."""
    return _flatten_records(records, schemas.EVENT_RECORD, schemas.EVENTS, carry)


def flat_teams(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Flatten team records to the teams table schema."""
    return _flatten_records(records, schemas.TEAM_RECORD, schemas.TEAMS, carry)


def flat_rankings(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Flatten ranking records to the rankings table schema."""
    return _flatten_records(records, schemas.RANKING_RECORD, schemas.RANKINGS, carry)


def flat_matches(
    records: DataFrame,
    carry: Sequence[str] = (),
    colors: Sequence[str] = COLORS,
    slots: int | Mapping[str, int] = SLOTS_PER_SIDE,
) -> DataFrame:
    """Flatten match records, with a score column per colour and team id and name columns per colour and slot.

    ``slots`` is either one count for all colours or a count per colour. If a record lists a colour twice,
    later values overwrite earlier ones.
    """
    columns = []
    for index, color in enumerate(colors):
        alliance, prefix = f"_sides[{index}]", color_prefix(color)
        columns.append(f"{alliance}.score AS `{prefix}_score`")
        for slot in range(slots if isinstance(slots, int) else slots[color]):
            team = f"get({alliance}.teams, {slot}).team"
            columns += [
                f"{team}.{field} AS `{prefix}_{slot}_{field}`"
                for field in ("id", "name")
            ]
    alliances = transform(
        lit(list(colors)), lambda color: alliance_by_color(col("alliances"), color)
    )
    return _flatten_records(
        records.withColumn("_sides", alliances),
        schemas.MATCH_RECORD,
        schemas.MATCH_HEADER,
        carry,
        columns,
    )


FLATTENERS = {
    "events": flat_events,
    "teams": flat_teams,
    "matches": flat_matches,
    "rankings": flat_rankings,
}


def explode_alliance_slots(records: DataFrame) -> DataFrame:
    """Return one row per listed team of each alliance, for any colour and any alliance size."""
    match_columns = [col("id").alias("match_id"), col("event.id").alias("event_id")]
    return (
        records.select(
            *match_columns, posexplode("alliances").alias("alliance_pos", "alliance")
        )
        .select("*", posexplode("alliance.teams").alias("slot", "seat"))
        .select(
            "match_id",
            col("alliance_pos").cast("long"),
            col("slot").cast("long"),
            "event_id",
            "alliance.color",
            "alliance.score",
            col("seat.team.id").alias("team_id"),
            col("seat.team.name").alias("team_name"),
        )
    )


def field_path(record_schema: StructType, column: str) -> str:
    """Return the SQL path of the record field that a flat column is read from.

    A top-level field of the same name takes precedence. Otherwise, address fields map to
    ``location.<column>`` and ``x_y`` maps to ``x.y``.
    """
    if column in record_schema.names:
        return f"`{column}`"
    return (
        f"location.{column}" if column in _ADDRESS_FIELDS else column.replace("_", ".")
    )


def _flatten_records(
    records: DataFrame,
    record_schema: StructType,
    table_schema: StructType,
    carry: Sequence[str],
    extra_exprs: Sequence[str] = (),
) -> DataFrame:
    """Select each table column from its ``field_path``, parsing timestamp strings.

    Columns are passed as SQL expressions, which takes far fewer JVM calls than building Column objects.
    """
    timestamps = {
        field.name: parse_iso_timestamp(col(field.name))
        for field in table_schema
        if field.dataType == schemas.TIME
    }
    columns = (
        f"{field_path(record_schema, name)} AS `{name}`" for name in table_schema.names
    )
    return records.withColumns(timestamps).selectExpr(*carry, *columns, *extra_exprs)
