"""Scouting reports that track team performance across events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    struct,
    when,
)

from sidewise.operators.fields import union_batches
from sidewise.operators.ordered import add_running_columns
from sidewise.operators.scratch import materialize
from sidewise.operators.versions import latest
from sidewise.ratings.power import RATING_COLUMNS, join_season_id
from sidewise.ratings.sides import (
    margin,
    explode_team_pairs,
    outcome_conditions,
    played,
    seats,
    sides,
)

_EVENT_TEAM_KEY = ["event_id", "team_id"]


def compute_rating_trend(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Return each team's offensive ratings over time, with the change, three-event moving average and running maximum."""
    dated_ratings_df = materialize(
        ratings.select(*_EVENT_TEAM_KEY, "opr").join(
            _select_event_times(events, "start"), "event_id"
        )
    )
    opr = col("opr")
    windowed_df = add_running_columns(
        dated_ratings_df,
        ["team_id"],
        ["start", "event_id"],
        "event_no",
        maxima={"best_opr": opr},
        lags={"last": (opr, 1), "second_last": (opr, 2)},
    )
    return windowed_df.selectExpr(
        "team_id",
        "event_id",
        "event_no",
        "start",
        "opr",
        "opr - last AS opr_change",
        "(opr + coalesce(last, 0) + coalesce(second_last, 0)) / least(event_no, 3) AS recent_opr",
        "best_opr",
    )


def build_match_history(matches: DataFrame) -> DataFrame:
    """Return each team's played matches in chronological order, with partner, result and cumulative wins."""
    outcomes = outcome_conditions()
    team_matches_df = seats(sides(played(matches), "event_id", "started")).select(
        "team_id",
        "match_id",
        "color",
        "event_id",
        "started",
        get(array_remove("teams", col("team_id")), 0).alias("partner_id"),
        "score",
        "opponent_score",
    )
    sort_order = [asc_nulls_last("started"), "match_id", "color"]
    windowed_df = add_running_columns(
        team_matches_df,
        ["team_id"],
        sort_order,
        "game_no",
        sums={"wins_so_far": outcomes["wins"].cast("long")},
    )
    result = (
        when(outcomes["wins"], "win").when(outcomes["losses"], "loss").otherwise("tie")
    )
    return windowed_df.select(
        *team_matches_df.columns, result.alias("result"), "game_no", "wins_so_far"
    )


def build_season_profile(
    ratings: DataFrame, rankings: DataFrame, events: DataFrame, teams: DataFrame
) -> DataFrame:
    """Aggregate event ratings and the latest ranking at each event into one row per season and team."""
    latest_rankings_df = latest(
        rankings.filter(col("team_id").isNotNull()), _EVENT_TEAM_KEY, ["id"]
    )
    outcome_columns = ("wins", "losses", "ties")
    combined_df = union_batches(
        [
            ratings,
            latest_rankings_df.select(*_EVENT_TEAM_KEY, "id", "rank", *outcome_columns),
        ]
    )
    profile_df = (
        join_season_id(combined_df, events)
        .groupBy("season_id", "team_id")
        .agg(
            count("opr").alias("rated_events"),
            count("id").alias("ranked_events"),
            avg("opr").alias("avg_opr"),
            F.max("opr").alias("best_opr"),
            avg("ccwm").alias("avg_ccwm"),
            F.min("rank").alias("best_rank"),
            *(F.sum(name).alias(name) for name in outcome_columns),
        )
    )
    team_numbers_df = teams.select(col("id").alias("team_id"), "number")
    return profile_df.join(team_numbers_df, "team_id", "left").select(
        "season_id", "team_id", "number", *profile_df.columns[2:]
    )


def compute_pair_records(matches: DataFrame) -> DataFrame:
    """Compute partner and head-to-head records for every pair of teams that played in the same match."""
    pairs_df = explode_team_pairs(seats(sides(played(matches)))).filter(
        col("team_id") < col("other_id")
    )
    is_partner = col("same_side")
    is_opponent = ~col("same_side")
    outcomes = outcome_conditions()
    return pairs_df.groupBy(
        col("team_id").alias("team_a"), col("other_id").alias("team_b")
    ).agg(
        count_if(is_partner).alias("together"),
        count_if(is_partner & outcomes["wins"]).alias("together_wins"),
        count_if(is_opponent).alias("against"),
        count_if(is_opponent & outcomes["wins"]).alias("a_wins"),
        count_if(is_opponent & outcomes["losses"]).alias("b_wins"),
        count_if(is_opponent & outcomes["ties"]).alias("ties"),
        F.sum(when(is_opponent, margin()).otherwise(0)).alias("a_margin"),
    )


def get_pre_event_ratings(
    ratings: DataFrame, attendance: DataFrame, events: DataFrame
) -> DataFrame:
    """For each signup, return the team's ratings from the latest other event that ended before this one starts.

    This as-of join unions a team's results and signups into one timeline and forward-fills the latest
    result, so its cost stays linear even for a team that attends a very large number of events.
    """
    results_df = materialize(
        ratings.join(_select_event_times(events, "end"), "event_id")
    )
    timeline_df = union_batches(
        [
            _build_signup_timeline(attendance, events, results_df),
            _build_result_timeline(results_df),
        ]
    )
    sort_order = ["time", "is_result", "event_id"]
    filled_df = add_running_columns(
        materialize(timeline_df),
        ["team_id"],
        sort_order,
        "step",
        maxima={"seen": col("known")},
    )
    return (
        filled_df.filter(~col("is_result"))
        .withColumn(
            "form", expr("if(seen.last.event_id = event_id, seen.previous, seen.last)")
        )
        .selectExpr(
            *_EVENT_TEAM_KEY,
            "coalesce(seen.number, 0) - coalesce(own, 0) AS earlier_events",
            "form.event_id AS last_event_id",
            *(f"form.{name}" for name in RATING_COLUMNS),
        )
    )


def _build_result_timeline(results_df: DataFrame) -> DataFrame:
    """Return a row per team and event end, where ``known`` holds the running result count and the last two results."""
    result = struct("end", "event_id", *RATING_COLUMNS)
    numbered_df = add_running_columns(
        results_df,
        ["team_id"],
        ["end", "event_id"],
        "number",
        lags={"previous": (result, 1)},
    )
    snapshot = struct("number", result.alias("last"), "previous").alias("known")
    return numbered_df.select(
        *_EVENT_TEAM_KEY,
        col("end").alias("time"),
        lit(True).alias("is_result"),
        snapshot,
    )


def _build_signup_timeline(
    attendance: DataFrame, events: DataFrame, results_df: DataFrame
) -> DataFrame:
    """Return deduplicated signups, timestamped with the event start.

    Stale dates can make an event end before it starts. In that case ``own`` is 1 for the teams rated there,
    because their result from that same event precedes the signup on the timeline and must be excluded.
    """
    inverted_dates_df = events.filter(col("end") < col("start")).select(
        col("id").alias("event_id")
    )
    same_event_results_df = results_df.join(inverted_dates_df, "event_id").select(
        *_EVENT_TEAM_KEY, lit(1).alias("own")
    )
    return (
        attendance.filter(col("team_id").isNotNull())
        .distinct()
        .join(same_event_results_df, _EVENT_TEAM_KEY, "left")
        .join(_select_event_times(events, "start"), "event_id")
        .selectExpr(*_EVENT_TEAM_KEY, "start AS time", "false AS is_result", "own")
    )


def _select_event_times(events: DataFrame, time_column: str) -> DataFrame:
    return events.filter(col(time_column).isNotNull()).select(
        col("id").alias("event_id"), time_column
    )
