"""Reshape matches to one row per side, per team on a side, or per pair of teams in a match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from sidewise.defaults import COLORS, QUALIFICATION_ROUND, SLOTS_PER_SIDE
from sidewise.functions.alliances import match_team_ids, side_team_ids

SCORE_COLUMNS = [f"{color}_score" for color in COLORS]
SLOT_ID_COLUMNS = [
    f"{color}_{slot}_id" for color in COLORS for slot in range(SLOTS_PER_SIDE)
]


def filter_scored_matches(matches: DataFrame) -> DataFrame:
    """Return the matches where both scores are non-null, including unplayed matches recorded as 0-0."""
    return matches.filter(_has_scores())


def filter_event_matches(matches: DataFrame) -> DataFrame:
    """Return the matches with a non-null ``event_id``."""
    return matches.filter(col("event_id").isNotNull())


def played(matches: DataFrame) -> DataFrame:
    """Return the matches with a recorded result."""
    return filter_scored_matches(matches.filter(col("scored")))


def filter_played_qualifiers(matches: DataFrame) -> DataFrame:
    """Return the matches used for standings: played qualification matches with a known event and division."""
    is_qualifier = (col("round") == QUALIFICATION_ROUND) & col(
        "division_id"
    ).isNotNull()
    return played(filter_event_matches(matches).filter(is_qualifier))


def compute_event_counts(matches: DataFrame) -> DataFrame:
    """Compute each event's ``match_count`` (played or not) and ``side_count`` (its row count in ``sides``)."""
    side_count = (len(COLORS) * count_if(_has_scores())).alias("side_count")
    return (
        filter_event_matches(matches)
        .groupBy("event_id")
        .agg(count("*").alias("match_count"), side_count)
    )


def match_sort_order() -> list[Column]:
    """Return the sort expressions that order matches within an event."""
    return [asc_nulls_first("round"), asc_nulls_first("matchnum"), asc("id")]


def sides(matches: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each flattened match with both scores into two rows, one per side.

    The output columns are ``match_id``, ``passthrough_cols``, ``color``, ``teams`` and ``opponents``
    (arrays of distinct non-null ids), ``score`` and ``opponent_score``.
    """
    return _explode_colors(
        matches.withColumns(
            {f"{color}_teams": side_team_ids(color) for color in COLORS}
        ),
        passthrough_cols,
    )


def explode_nested_sides(records: DataFrame) -> DataFrame:
    """Explode nested records into the ``sides`` schema with ``event_id``, keeping all teams in each alliance.

    A record must have exactly one alliance of each color; alliances of other colors are ignored.
    """

    def filter_alliances_by_color(color: str) -> Column:
        return F.filter("alliances", lambda alliance: alliance["color"] == color)

    columns = {"event_id": col("event.id")}
    for color in COLORS:
        alliance = when(size(color) == 1, get(color, 0))
        teams = array_distinct(array_compact(alliance["teams"]["team"]["id"]))
        columns |= {
            f"{color}_score": alliance["score"],
            f"{color}_teams": coalesce(teams, array()),
        }
    by_color = records.withColumns(
        {color: filter_alliances_by_color(color) for color in COLORS}
    )
    return _explode_colors(by_color.withColumns(columns), ["event_id"])


def seats(sides_df: DataFrame) -> DataFrame:
    """Explode each side into one row per team, adding ``team_id``."""
    return sides_df.withColumn("team_id", explode("teams"))


def explode_team_pairs(seats_df: DataFrame) -> DataFrame:
    """Explode each ``seats`` row into one row per team in the match, adding ``other_id`` and a ``same_side`` flag.

    Self-pairs are included. A match has four slots, so each input row produces at most four rows.
    """
    pairs = seats_df.select(
        "*", posexplode(concat("teams", "opponents")).alias("_index", "other_id")
    )
    return pairs.withColumn("same_side", col("_index") < size("teams")).drop("_index")


def margin() -> Column:
    """Return a side's score minus its opponent's score."""
    return col("score") - col("opponent_score")


def outcome_conditions() -> dict[str, Column]:
    """Return the predicates that classify a side under 'wins', 'losses' or 'ties'."""
    score = col("score")
    opponent_score = col("opponent_score")
    return {
        "wins": score > opponent_score,
        "losses": score < opponent_score,
        "ties": score == opponent_score,
    }


def get_participants(matches: DataFrame) -> DataFrame:
    """Return each event's distinct teams with their match counts."""
    appearances = filter_event_matches(matches).select(
        "event_id", explode(match_team_ids()).alias("team_id")
    )
    return appearances.groupBy("event_id", "team_id").agg(
        count("*").alias("match_count")
    )


def sum_over_teams(
    df: DataFrame,
    teams: Column,
    team_values: DataFrame,
    keys: Sequence[str],
    column_defaults: dict[str, float | None],
) -> DataFrame:
    """Add columns that sum ``team_values`` over each row's ``teams`` (at most two).

    ``team_values`` has one row per ``keys`` and ``team_id``, and is read once per slot. ``column_defaults``
    maps each column to sum to the value used for an unmatched team; a default of None makes the sum null.
    """
    totals = df.withColumns({name: lit(0.0) for name in column_defaults})
    lookup = team_values.select(
        *keys, col("team_id").alias("_team"), struct(*column_defaults).alias("_found")
    )
    for slot in range(SLOTS_PER_SIDE):
        terms = {
            name: when(col("_team").isNull(), 0.0).otherwise(
                coalesce(f"_found.{name}", lit(default))
            )
            for name, default in column_defaults.items()
        }
        totals = (
            totals.withColumn("_team", get(teams, slot))
            .join(lookup, [*keys, "_team"], "left")
            .withColumns({name: col(name) + term for name, term in terms.items()})
            .drop("_team", "_found")
        )
    return totals


def _has_scores() -> Column:
    red_score, blue_score = map(col, SCORE_COLUMNS)
    return red_score.isNotNull() & blue_score.isNotNull()


def _explode_colors(matches: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Produce one row per side, exploding only the color so that Spark can still prune unused columns."""
    return (
        filter_scored_matches(matches)
        .selectExpr("*", "explode(array('red', 'blue')) AS color")
        .selectExpr(
            "id AS match_id",
            *passthrough_cols,
            "color",
            "if(color = 'red', red_teams, blue_teams) AS teams",
            "if(color = 'red', blue_teams, red_teams) AS opponents",
            "if(color = 'red', red_score, blue_score) AS score",
            "if(color = 'red', blue_score, red_score) AS opponent_score",
        )
    )
