"""Predefined rating queries over a data directory (see ``Dataset``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, signum

from sidewise.ingest.batches import Batch, get_latest_records
from sidewise.operators.concurrency import run_concurrently
from sidewise.operators.scratch import materialize
from sidewise.operators.selection import filter_by_ids
from sidewise.ratings import diagnostics, power, yardsticks
from sidewise.ratings.sides import (
    filter_event_matches,
    compute_event_counts,
    margin,
    explode_nested_sides,
    get_participants,
    filter_played_qualifiers,
    seats,
    sides,
)
from sidewise.ratings.upkeep import commit_with_ratings
from sidewise.sources.dataset import Dataset


def event_ratings(
    spark: SparkSession, data_dir: str, event_id: int | None = None
) -> DataFrame:
    """Compute team ratings for all events or a single event. The plus-minus rating ``pmr`` equals ``ccwm``."""
    return power.rate_events(_matches(spark, data_dir), event_id).withColumn(
        "pmr", col("opr") - col("dpr")
    )


def alliance_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-format ratings input: one row per team and side of each match with both scores."""
    return seats(sides(_matches(spark, data_dir), "event_id")).select(
        "match_id",
        "color",
        "team_id",
        "event_id",
        "score",
        "opponent_score",
        margin().alias("margin"),
    )


def match_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct teams in each event's matches, including unplayed matches."""
    return get_participants(_matches(spark, data_dir))


def qualifier_ratings_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratings per division from played qualification matches, with each team's win share."""
    division_keys = ["event_id", "division_id"]
    win_share = (signum(margin()) + 1) / 2
    return power.compute_ratings(
        sides(filter_played_qualifiers(_matches(spark, data_dir)), *division_keys),
        division_keys,
        {"win_share": win_share},
    )


def ratings_vacancy_as_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event ratings consistent with tools that treat an event's empty slots as one extra team."""
    return power.rate_events_with_vacancy(_matches(spark, data_dir))


def ratings_any_alliance_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event ratings directly from the latest nested records, supporting more than two teams per alliance."""
    records = get_latest_records(Dataset(spark, data_dir).feed("matches"))
    equations = filter_event_matches(explode_nested_sides(records)).select(
        "event_id", "teams", "score", "opponent_score"
    )
    return power.compute_ratings(materialize(equations), ["event_id"]).drop("sides")


def rating_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's ratings after each quarter of an event's schedule."""
    return power.rate_by_stage(_matches(spark, data_dir), 4).select(
        "event_id",
        col("stage").alias("quarter"),
        "team_id",
        "matches_used",
        "opr",
        "ccwm",
    )


def ratings_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one rating per team across all events with a single distributed solve."""
    return power.rate_pooled(_matches(spark, data_dir))


def season_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one rating per team and season, comparable across that season's events."""
    dataset = Dataset(spark, data_dir)
    return power.rate_seasons(dataset.stored("matches"), dataset.stored("events"))


def refresh_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched matches, update the ratings table and return the affected events' old and new ratings."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_copy("matches")
    ratings_table = store.table("ratings")
    stored_matches = store.read("matches")
    counts = materialize(compute_event_counts(stored_matches))
    initial_write, staged_merge = run_concurrently(
        spark,
        lambda: ratings_table.overwrite(
            power.rate_events(stored_matches, counts=counts)
        ),
        lambda: Batch.of_feed("matches", dataset.feed("matches")).prepare(
            store, tally_by=["event_id"]
        ),
    )
    affected_events = commit_with_ratings(staged_merge, ratings_table, counts)
    previous_ratings = filter_by_ids(
        initial_write.after, "event_id", affected_events
    ).select("event_id", "team_id", col("opr").alias("opr_before"))
    return previous_ratings.join(
        filter_by_ids(ratings_table.read(), "event_id", affected_events),
        ["event_id", "team_id"],
        "full",
    )


def rating_fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute goodness-of-fit metrics for each event's offensive ratings."""
    return diagnostics.compute_fit_quality(_matches(spark, data_dir))


def rating_standard_errors(
    spark: SparkSession, data_dir: str, method: str = "sampled"
) -> DataFrame:
    """Compute each offensive event rating's standard error, to within 10% unless ``method`` is 'exact'."""
    return diagnostics.compute_standard_errors(_matches(spark, data_dir), method)


def rating_identifiability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which event ratings are uniquely determined by the matches and which rely on the minimum-norm solution."""
    return diagnostics.check_identifiability(_matches(spark, data_dir))


def team_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of teams linked by shared matches."""
    return diagnostics.find_comparable_groups(_matches(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate alliance score quantiles per season and match round."""
    dataset = Dataset(spark, data_dir)
    return yardsticks.compute_score_quantiles(
        dataset.stored("matches"), dataset.stored("events")
    )


def approx_active_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active teams and partnerships per month and per season."""
    dataset = Dataset(spark, data_dir)
    return yardsticks.estimate_activity(
        dataset.stored("matches"), dataset.stored("events")
    )


def approx_rating_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate percentile of each event rating within its season."""
    dataset = Dataset(spark, data_dir)
    return yardsticks.compute_rating_percentiles(
        materialize(power.rate_events(dataset.stored("matches"))),
        dataset.stored("events"),
    )


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).stored("matches")
