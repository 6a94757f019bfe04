"""The reports on an event. Each covers all events in one job; a single event is just a filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    count_if,
    desc_nulls_first,
    unix_micros,
)

from sidewise.defaults import RATING_TIE_TOLERANCE
from sidewise.functions.labels import event_label, team_label
from sidewise.operators.fields import union_batches
from sidewise.operators.ordered import rank_descending, add_running_columns
from sidewise.operators.scratch import materialize
from sidewise.operators.selection import Ids, filter_by_ids
from sidewise.ratings.power import RATING_COLUMNS, rate_events
from sidewise.ratings.sides import (
    filter_event_matches,
    compute_event_counts,
    match_sort_order,
)
from sidewise.schemas import STANDING_COLUMNS

# For each chart, the columns that give a point's x, y and size.
CHARTS = {
    "points_vs_rank": ("average_points", "rank", "average_points"),
    "points_vs_opr": ("average_points", "opr", "opr"),
    "rank_vs_opr": ("rank", "opr", "opr"),
}

_SCHEDULE_COLUMNS = (
    "name",
    "field",
    "red_0_name",
    "red_1_name",
    "red_score",
    "blue_0_name",
    "blue_1_name",
    "blue_score",
)


class EventReport:
    """The tables that sum up the chosen events, or all. Asked for together, they share one solution.

    Given the matches' ``event_counts``, they don't count them again.
    """

    def __init__(
        self,
        matches: DataFrame,
        teams: DataFrame,
        rankings: DataFrame,
        events: Ids | None = None,
        counts: DataFrame | None = None,
    ):
        self._matches = matches
        self._teams = teams
        self._events = events
        self._counts = counts
        self._rankings = filter_by_ids(rankings, "event_id", events)
        self._ratings: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        """All five tables by name."""
        self._ratings = materialize(self._named_ratings())
        return {
            "summary": self.summary(),
            "leaderboard": self.leaderboard(),
            "schedule": schedule(
                filter_by_ids(self._matches, "event_id", self._events), self._counts
            ),
            "standings": standings(self._rankings),
            "series": self.chart_series(),
        }

    def summary(self) -> DataFrame:
        """Each official ranking beside the team's ratings; the ranking's own name is ``team_name_right``."""
        official = self._rankings.withColumnsRenamed(
            {"id": "ranking_id", "team_name": "team_name_right"}
        )
        return official.join(
            self._ratings or self._named_ratings(), ["event_id", "team_id"]
        ).select(
            "ranking_id",
            "event_id",
            "division_id",
            "team_id",
            "number",
            "team_name",
            *RATING_COLUMNS,
            "team_name_right",
            *STANDING_COLUMNS,
        )

    def leaderboard(self) -> DataFrame:
        """Each event's teams by offensive rating; tied teams share a position."""
        ratings = self._ratings or materialize(self._named_ratings())
        ranked = rank_descending(
            ratings, ["event_id"], "opr", "position", RATING_TIE_TOLERANCE
        )
        return ranked.select(
            "event_id", "team_id", "position", "number", "team_name", *RATING_COLUMNS
        )

    def chart_series(self) -> DataFrame:
        """The points of the charts that compare average points, rank and rating. Sizes are never negative."""
        return chart_points(self.summary())

    def _named_ratings(self) -> DataFrame:
        """Teams that are not stored drop out only here, after they have taken part in the solution."""
        names = self._teams.select(
            col("id").alias("team_id"), "number", team_label().alias("team_name")
        )
        return rate_events(self._matches, self._events, self._counts).join(
            names, "team_id"
        )


def chart_points(summary: DataFrame) -> DataFrame:
    """For each row of an event summary, its point in each of the ``CHARTS``."""
    points = ", ".join(
        f"'{series}', double({x}), double({y}), if({size} < 0, 0D, {size})"
        for series, (x, y, size) in CHARTS.items()
    )
    stacked = summary.selectExpr(
        "*", f"stack({len(CHARTS)}, {points}) AS (series, x, y, size)"
    )
    return stacked.selectExpr(
        "ranking_id",
        "series",
        "event_id",
        "team_id",
        "team_name AS label",
        "x",
        "y",
        "size",
    )


def schedule(matches: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Each event's matches in playing order, with teams and scores. Their ``event_counts`` spare a pass."""
    listed = filter_event_matches(matches).select(
        "id", "event_id", "round", "matchnum", *_SCHEDULE_COLUMNS
    )
    sizes = None if counts is None else counts.select("event_id", "match_count")
    return add_running_columns(
        listed, ["event_id"], match_sort_order(), "position", sizes=sizes
    ).select(col("id").alias("match_id"), "event_id", "position", *_SCHEDULE_COLUMNS)


def standings(rankings: DataFrame) -> DataFrame:
    """Each event's official standings in rank order, exactly as upstream gave them."""
    listed = filter_event_matches(rankings).select(
        "id", "event_id", "team_name", *STANDING_COLUMNS
    )
    return add_running_columns(
        listed, ["event_id"], [asc_nulls_first("rank"), "id"], "position"
    ).select(
        col("id").alias("ranking_id"),
        "event_id",
        "position",
        "team_name",
        *STANDING_COLUMNS,
    )


def build_event_directory(events: DataFrame) -> DataFrame:
    """All events with their display label, newest first."""
    numbered = add_running_columns(
        events.select("id", "name", "start"),
        [],
        [desc_nulls_first("start"), "id"],
        "position",
    )
    return numbered.select(
        "id", "position", "name", "start", event_label().alias("label")
    )


def match_detail(
    matches: DataFrame,
    events: DataFrame,
    chosen: Ids | None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """The whole match rows of the chosen stored events. One without matches gives a single marker row.

    The matches' ``event_counts``, if given, spare a pass over them.
    """
    counts = compute_event_counts(matches) if counts is None else counts
    wanted = materialize(
        filter_by_ids(events, "id", chosen)
        .select(col("id").alias("event_id"))
        .join(counts, "event_id", "left")
        .selectExpr(
            "event_id",
            "match_count IS NOT NULL AS has_data",
            "coalesce(match_count, 0) AS match_count",
        )
    )
    # An inner join can split a huge event over tasks, which an outer join from the events could not.
    rows = union_batches(
        [matches.join(wanted, "event_id"), wanted.filter(~col("has_data"))]
    )
    return rows.select("has_data", "match_count", *matches.columns)


def compute_schedule_delays(
    matches: DataFrame, late_after_minutes: float = 10
) -> DataFrame:
    """Per event and field, how many minutes behind schedule its matches started. Early starts count negative."""
    delay = (unix_micros("started") - unix_micros("scheduled")) / 60e6
    return (
        filter_event_matches(matches)
        .filter(delay.isNotNull())
        .groupBy("event_id", "field")
        .agg(
            count("*").alias("timed_matches"),
            count_if(delay > late_after_minutes).alias("late_matches"),
            avg(delay).alias("mean_delay"),
            F.max(delay).alias("worst_delay"),
        )
    )
