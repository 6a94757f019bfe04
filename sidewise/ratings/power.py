"""Power ratings for any grouping of matches: by event, by division, by season or pooled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
)

from sidewise.operators import least_squares
from sidewise.operators.ordered import add_running_columns
from sidewise.operators.scratch import materialize
from sidewise.operators.selection import Ids, filter_by_ids
from sidewise.operators.skew import get_max_group_rows, materialize_lookup
from sidewise.ratings.sides import (
    SCORE_COLUMNS,
    SLOT_ID_COLUMNS,
    filter_event_matches,
    played,
    match_sort_order,
    seats,
    sides,
    filter_scored_matches,
)

RATING_COLUMNS = ("opr", "dpr", "ccwm")

# Convergence threshold for systems that span events, as a mean residual in points.
POOLED_TOLERANCE = 1e-6

# Sentinel id for an event's empty slots; no real team has this id.
_VACANCY_TEAM_ID = -(2**63)


def compute_ratings(
    sides_df: DataFrame,
    group_keys: Sequence[str],
    extra_targets: Mapping[str, Column] | None = None,
    tolerance: float = least_squares.DEFAULT_TOLERANCE,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute team ratings independently for each group of sides.

    The result contains ``group_keys``, ``team_id``, the team's number of ``sides``, the three ratings
    and one column per extra target, which can be any expression over a side row. All targets are
    solved in a single pass. For ``sizes``, see ``dispatch_by_group_size``.
    """
    extra_targets = extra_targets or {}
    targets = {"opr": col("score"), "dpr": col("opponent_score"), **extra_targets}
    return least_squares.minimum_norm(
        sides_df, group_keys, "teams", targets, tolerance, sizes=sizes
    ).selectExpr(
        *group_keys,
        "member AS team_id",
        "equations AS sides",
        "opr",
        "dpr",
        "opr - dpr AS ccwm",
        *extra_targets,
    )


def rate_events(
    matches: DataFrame, event_ids: Ids | None = None, counts: DataFrame | None = None
) -> DataFrame:
    """Compute team ratings for every event, or only for ``event_ids``, from all matches with both scores.

    Passing ``counts`` from ``compute_event_counts`` avoids an extra scan of the matches. Its
    ``side_count`` may be an upper bound.
    """
    selected_matches = filter_by_ids(
        filter_event_matches(matches), "event_id", event_ids
    )
    # Counting the matches requires an extra scan, as does splitting off oversized events.
    if isinstance(event_ids, DataFrame) and (
        counts is None or _has_oversized_event(counts)
    ):
        # Materialize one row per match and explode it into sides only on read.
        selected_matches = materialize(
            filter_scored_matches(selected_matches).select(
                "id", "event_id", *SCORE_COLUMNS, *SLOT_ID_COLUMNS
            )
        )
    sizes = None if counts is None else counts.select("event_id", "side_count")
    return compute_ratings(
        sides(selected_matches, "event_id"), ["event_id"], sizes=sizes
    ).drop("sides")


def rate_events_with_vacancy(matches: DataFrame) -> DataFrame:
    """Compute event ratings, treating all of an event's empty slots as one extra team rated ``vacancy_opr``."""
    filled_matches = matches.withColumns(
        {slot: coalesce(slot, lit(_VACANCY_TEAM_ID)) for slot in SLOT_ID_COLUMNS}
    )
    ratings = materialize(rate_events(filled_matches))
    is_vacancy = col("team_id") == _VACANCY_TEAM_ID
    vacancy_ratings = ratings.filter(is_vacancy).select(
        "event_id", col("opr").alias("vacancy_opr")
    )
    return ratings.filter(~is_vacancy).join(vacancy_ratings, "event_id", "left")


def rate_pooled(matches: DataFrame) -> DataFrame:
    """Compute one rating per team by solving a single system over all matches."""
    return compute_ratings(sides(matches), [], tolerance=POOLED_TOLERANCE)


def join_season_id(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add each row's ``season_id``, dropping rows whose event has no season."""
    event_seasons = events.filter(col("season_id").isNotNull()).select(
        col("id").alias("event_id"), "season_id"
    )
    return df.join(event_seasons, "event_id")


def rate_seasons(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Compute one rating per team and season from played matches, with the team's ``event_count``."""
    season_sides = sides(
        join_season_id(played(matches), events), "season_id", "event_id"
    )
    season_sides = materialize(
        season_sides.select("season_id", "event_id", "teams", "score", "opponent_score")
    )
    event_count = count_distinct("event_id").alias("event_count")
    team_event_counts = (
        seats(season_sides).groupBy("season_id", "team_id").agg(event_count)
    )
    return team_event_counts.join(
        compute_ratings(season_sides, ["season_id"], tolerance=POOLED_TOLERANCE),
        ["season_id", "team_id"],
    )


def rate_by_stage(matches: DataFrame, num_stages: int) -> DataFrame:
    """Compute cumulative event ratings after each of ``num_stages`` equal parts of the schedule."""
    scored_matches = filter_scored_matches(filter_event_matches(matches)).select(
        "id", "event_id", "round", "matchnum", *SCORE_COLUMNS, *SLOT_ID_COLUMNS
    )
    match_counts = materialize_lookup(
        scored_matches.groupBy("event_id").agg(count("*").alias("length"))
    )
    numbered_matches = add_running_columns(
        scored_matches, ["event_id"], match_sort_order(), "turn"
    ).join(match_counts, "event_id")
    # Materialize one row per match and explode it into stages only on read.
    stage_matches = (
        materialize(numbered_matches.drop("round", "matchnum"))
        .withColumn("stage", explode(expr(f"sequence(1L, {num_stages}L)")))
        .withColumn(
            "matches_used",
            expr(f"(length * stage + {num_stages - 1}) DIV {num_stages}"),
        )
        .filter(col("turn") <= col("matches_used"))
    )
    group_keys = ["event_id", "stage", "matches_used"]
    return compute_ratings(sides(stage_matches, *group_keys), group_keys)


def _has_oversized_event(counts: DataFrame) -> bool:
    return not counts.filter(
        col("side_count") > get_max_group_rows(counts.sparkSession)
    ).isEmpty()
