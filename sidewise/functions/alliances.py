"""Extract scores and teams from nested alliances and from the slot columns of flattened matches."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    concat,
    get,
    greatest,
    least,
    size,
    when,
)

from sidewise.defaults import COLORS


def alliance_by_color(alliances: Column, color: Column) -> Column:
    """Return the last alliance of a color, or null. Earlier ones with more teams fill the remaining slots."""

    def merge_alliances(acc: Column, current: Column) -> Column:
        current_teams, previous_teams = (
            coalesce(alliance["teams"], array()) for alliance in (current, acc)
        )
        teams = concat(
            current_teams,
            F.slice(previous_teams, size(current_teams) + 1, size(previous_teams)),
        )
        return when(acc.isNull(), current).otherwise(current.withField("teams", teams))

    typed_null = get(alliances, -1)
    return aggregate(
        F.filter(alliances, lambda alliance: alliance["color"] == color),
        typed_null,
        merge_alliances,
    )


def side_team_ids(color: str) -> Column:
    """Return the distinct non-null team ids in one side's two slots of a flattened match, sorted ascending."""
    slot_cols = (f"{color}_0_id", f"{color}_1_id")
    min_id = least(*slot_cols)
    max_id = greatest(*slot_cols)
    return (
        when(min_id < max_id, array(min_id, max_id))
        .when(min_id == max_id, array(min_id))
        .otherwise(array())
    )


def match_team_ids() -> Column:
    """Return the distinct non-null team ids in all four slots of a flattened match."""
    return array_union(*(side_team_ids(color) for color in COLORS))
