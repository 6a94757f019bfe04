"""Aggregate official ranking points across events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count_distinct,
    desc_nulls_last,
    lit,
    lower,
    trim,
)

from sidewise.operators.ordered import rank_descending, add_running_columns
from sidewise.operators.scratch import materialize
from sidewise.ratings.power import join_season_id

_STAT_COLUMNS = ("wins", "losses", "wp", "ap", "sp")


def compute_team_totals(rankings: DataFrame) -> DataFrame:
    """Compute each team's totals and per-ranking averages, ranked by total win points descending."""
    totals_df = rankings.groupBy("team_id", "team_name").agg(
        *(F.sum(name).alias(f"total_{name}") for name in _STAT_COLUMNS),
        *(avg(name).alias(f"avg_{name}") for name in _STAT_COLUMNS),
    )
    sort_order = [
        desc_nulls_last("total_wp"),
        asc_nulls_last("team_id"),
        asc_nulls_last("team_name"),
    ]
    return add_running_columns(totals_df, [], sort_order, "position").select(
        "position", *totals_df.columns
    )


def compute_organization_totals(
    rankings: DataFrame, teams: DataFrame, events: DataFrame
) -> DataFrame:
    """Rank organizations per season by their teams' win points. Names are trimmed and lowercased before grouping."""
    team_orgs_df = teams.select(
        col("id").alias("team_id"), lower(trim("organization")).alias("organization")
    )
    totals_df = (
        join_season_id(rankings, events)
        .join(team_orgs_df.filter(col("organization") != ""), "team_id")
        .groupBy("season_id", "organization")
        .agg(
            count_distinct("team_id").alias("team_count"),
            count_distinct("event_id").alias("event_count"),
            *(
                coalesce(F.sum(name), lit(0)).alias(f"total_{name}")
                for name in ("wins", "wp")
            ),
        )
    )
    return rank_descending(
        materialize(totals_df), ["season_id"], "total_wp", "position"
    ).select(
        "season_id",
        "organization",
        "position",
        "team_count",
        "event_count",
        "total_wins",
        "total_wp",
    )
