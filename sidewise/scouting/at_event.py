"""Scouting reports within an event, based on that event's ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    size,
    stddev_pop,
    try_divide,
    when,
)

from sidewise.defaults import COLORS, QUALIFICATION_ROUND, RATING_TIE_TOLERANCE
from sidewise.functions.alliances import side_team_ids
from sidewise.operators.colocation import run_colocated
from sidewise.operators.ordered import rank_descending
from sidewise.operators.scratch import materialize
from sidewise.operators.versions import latest
from sidewise.ratings.power import RATING_COLUMNS, compute_ratings, rate_events
from sidewise.ratings.sides import (
    filter_event_matches,
    explode_team_pairs,
    outcome_conditions,
    played,
    filter_played_qualifiers,
    seats,
    sides,
    sum_over_teams,
)
from sidewise.reports.events import CHARTS

# The top-ranked teams in a division are alliance captains: they pick partners rather than being picked.
NUM_CAPTAINS = 8

# A match is forecast as even if the predicted scores differ by at most this many points.
TIE_MARGIN = 0.001

_EVENT_TEAM_KEY = ["event_id", "team_id"]
_DIVISION_KEY = ["event_id", "division_id"]


def compute_rank_correlations(ratings: DataFrame, rankings: DataFrame) -> DataFrame:
    """Compute Pearson correlations between official rank, average points and offensive rating per division.

    A correlation is null if there are fewer than three rankings or either column is constant.
    """

    def correlation(x: str, y: str) -> Column:
        has_variance = [
            F.max(name) - F.min(name) > RATING_TIE_TOLERANCE for name in (x, y)
        ]
        pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        return when((count("*") >= 3) & has_variance[0] & has_variance[1], pearson)

    valid_rankings_df = rankings.filter(
        "division_id IS NOT NULL AND rank IS NOT NULL AND average_points IS NOT NULL"
    )
    return (
        valid_rankings_df.join(ratings, _EVENT_TEAM_KEY)
        .groupBy(*_DIVISION_KEY)
        .agg(
            count("*").alias("ranking_count"),
            *(correlation(x, y).alias(name) for name, (x, y, _) in CHARTS.items()),
        )
    )


def build_pick_list(
    ratings: DataFrame,
    rankings: DataFrame,
    num_picks: int = 5,
    num_captains: int = NUM_CAPTAINS,
) -> DataFrame:
    """Return each division's top non-captain teams by contribution to winning margin (CCWM).

    If standings were reissued, each team's latest ranking is used. Tied teams share a ``pick``.
    """
    latest_rankings_df = latest(
        rankings.filter(col("division_id").isNotNull()),
        [*_DIVISION_KEY, "team_id"],
        ["id"],
    )
    output_columns = ["rank", "team_name", *RATING_COLUMNS]
    available_df = latest_rankings_df.filter(col("rank") > num_captains)
    candidates_df = available_df.join(ratings, _EVENT_TEAM_KEY).select(
        *_DIVISION_KEY, "team_id", *output_columns
    )
    ranked_df = rank_descending(
        materialize(candidates_df), _DIVISION_KEY, "ccwm", "pick", RATING_TIE_TOLERANCE
    )
    return ranked_df.filter(col("pick") <= num_picks).select(
        *_DIVISION_KEY, "team_id", "pick", *output_columns
    )


def compute_schedule_strength(ratings: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute the mean offensive rating of each team's partners and opponents across all its matches at an event.

    Pairs are symmetric, so each team's rating is joined once, before exploding into pairs and grouping by the other team.
    """
    return run_colocated(
        _aggregate_schedule_strength,
        filter_event_matches(matches),
        ratings,
        ["event_id"],
    )


def _aggregate_schedule_strength(
    matches: DataFrame, ratings: DataFrame, event: list[str]
) -> DataFrame:
    pairs_df = explode_team_pairs(
        seats(sides(matches, *event)).join(ratings, [*event, "team_id"])
    )
    is_self = col("team_id") == col("other_id")
    role_conditions = {
        "partner": ~is_self & col("same_side"),
        "opponent": ~is_self & ~col("same_side"),
    }
    return (
        pairs_df.groupBy(*event, "other_id")
        .agg(
            *(
                count_if(condition).alias(f"{role}_count")
                for role, condition in role_conditions.items()
            ),
            F.max(when(is_self, col("opr"))).alias("opr"),
            *(
                avg(when(condition, col("opr"))).alias(f"{role}_opr")
                for role, condition in role_conditions.items()
            ),
        )
        .withColumnRenamed("other_id", "team_id")
    )


def forecast_unplayed(matches: DataFrame) -> DataFrame:
    """Predict the scores and ``favorite`` of each unplayed match, using ratings from the event's played matches."""
    forecast_df = filter_event_matches(matches).filter(~col("scored").eqNullSafe(True))
    ratings = materialize(rate_events(played(matches)))
    for color in COLORS:
        team_ids = side_team_ids(color)
        forecast_df = sum_over_teams(
            forecast_df, team_ids, ratings, ["event_id"], {"opr": None}
        )
        forecast_df = forecast_df.withColumn(
            f"{color}_forecast", when(size(team_ids) > 0, col("opr"))
        )
    red_margin = col("red_forecast") - col("blue_forecast")
    favorite = (
        when(red_margin > TIE_MARGIN, "red")
        .when(red_margin < -TIE_MARGIN, "blue")
        .when(red_margin.isNotNull(), "even")
    )
    return forecast_df.select(
        col("id").alias("match_id"),
        "event_id",
        "red_forecast",
        "blue_forecast",
        favorite.alias("favorite"),
    )


def compute_knockout_performance(matches: DataFrame) -> DataFrame:
    """Return each alliance's record per knockout pairing, with the score predicted by its qualification ratings.

    ``expected_score`` is null if any of the alliance's teams played no qualification match in that division.
    """
    pairing_key = [*_DIVISION_KEY, "round", "instance"]
    ratings = materialize(
        compute_ratings(
            sides(filter_played_qualifiers(matches), *_DIVISION_KEY), _DIVISION_KEY
        )
    )
    knockouts_df = (
        played(matches)
        .filter(col("round") > QUALIFICATION_ROUND)
        .dropna(subset=pairing_key)
    )
    alliance_records_df = (
        sides(knockouts_df, *pairing_key)
        .filter(size("teams") > 0)
        .groupBy(*pairing_key, "teams")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in outcome_conditions().items()
            ),
            avg("score").alias("mean_score"),
        )
    )
    return sum_over_teams(
        alliance_records_df, col("teams"), ratings, _DIVISION_KEY, {"opr": None}
    ).selectExpr(
        *pairing_key,
        "teams[0] AS team_a",
        "get(teams, 1) AS team_b",
        *outcome_conditions(),
        "mean_score",
        "opr AS expected_score",
    )
