"""Predefined scouting queries over a data folder (see ``Dataset``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sidewise.operators.scratch import materialize
from sidewise.ratings.power import rate_events
from sidewise.scouting import across_events, at_event
from sidewise.sources.dataset import Dataset


def rank_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between official rank, average points and offensive rating per division."""
    dataset = Dataset(spark, data_dir)
    return at_event.compute_rank_correlations(
        _ratings(dataset), dataset.stored("rankings")
    )


def alliance_pick_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each division's five best teams outside the top eight, by contribution to winning margin (CCWM)."""
    dataset = Dataset(spark, data_dir)
    return at_event.build_pick_list(_ratings(dataset), dataset.stored("rankings"))


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating of each team's partners and opponents, which explains gaps between rank and rating."""
    dataset = Dataset(spark, data_dir)
    return at_event.compute_schedule_strength(
        materialize(_ratings(dataset)), dataset.stored("matches")
    )


def unplayed_match_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each event's remaining matches using ratings from its played matches."""
    return at_event.forecast_unplayed(Dataset(spark, data_dir).stored("matches"))


def knockout_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each knockout alliance's results with the score predicted by its qualification ratings."""
    return at_event.compute_knockout_performance(
        Dataset(spark, data_dir).stored("matches")
    )


def team_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's offensive rating across events, with the change and moving average."""
    dataset = Dataset(spark, data_dir)
    return across_events.compute_rating_trend(
        _ratings(dataset), dataset.stored("events")
    )


def team_match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's played matches, with partner, result and cumulative wins."""
    return across_events.build_match_history(Dataset(spark, data_dir).stored("matches"))


def team_season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team and season, combining official results and event ratings."""
    dataset = Dataset(spark, data_dir)
    return across_events.build_season_profile(
        _ratings(dataset), *map(dataset.stored, ("rankings", "events", "teams"))
    )


def team_pair_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partner and head-to-head records for every pair of teams that played in the same match."""
    return across_events.compute_pair_records(
        Dataset(spark, data_dir).stored("matches")
    )


def pre_event_scouting(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each team signed up for an event, return its latest ratings as of the event start."""
    dataset = Dataset(spark, data_dir)
    return across_events.get_pre_event_ratings(
        _ratings(dataset), dataset.attendance(), dataset.stored("events")
    )


def _ratings(dataset: Dataset) -> DataFrame:
    return rate_events(dataset.stored("matches"))
