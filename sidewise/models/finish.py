"""Predict a team's final rank in its division from its historical rankings and ratings."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stddev_pop,
)

from sidewise.operators.scratch import materialize
from sidewise.operators.skew import lookup_join
from sidewise.ratings.power import rate_events

# Smoothing prior: each team's means include this many pseudo-events with an average result.
PRIOR_EVENTS = 1.0

_MEDIAN_RELATIVE_RANK = 0.5

# Features per team and event, each centered so that an average result is near zero.
_FEATURES = ("placing", "scoring", "winning")


def compute_relative_ranks(rankings_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return each valid ranking with its event's ``start`` and its rank divided by the division's maximum rank."""
    division_keys = ["event_id", "division_id"]
    valid_df = rankings_df.filter((col("rank") >= 1) & col("team_id").isNotNull())
    event_starts_df = events_df.filter(col("start").isNotNull()).select(
        col("id").alias("event_id"), "start"
    )
    divisions_df = (
        valid_df.groupBy(*division_keys)
        .agg(F.max("rank").alias("last_rank"))
        .join(event_starts_df, "event_id")
    )
    return lookup_join(valid_df, divisions_df, division_keys).selectExpr(
        "id AS ranking_id",
        "event_id",
        "team_id",
        "start",
        "rank / last_rank AS relative_rank",
    )


def predict_final_ranks(
    rankings_df: DataFrame,
    events_df: DataFrame,
    matches_df: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Train on events that start before ``cutoff`` and predict relative ranks for the remaining events.

    Fits a linear regression on each team's mean features. Training uses leave-one-out means over the
    team's other training events to avoid target leakage.
    """
    is_train = col("start") < lit(cutoff)
    ranks_df = materialize(compute_relative_ranks(rankings_df, events_df))
    ratings_df = rate_events(matches_df, events_df.filter(is_train).select("id"))
    train_df = materialize(
        _build_features(ranks_df.filter(is_train), materialize(ratings_df))
    )
    team_totals_df = train_df.groupBy("team_id").agg(
        count("*").alias("events"),
        *(F.sum(name).alias(f"total_{name}") for name in _FEATURES),
    )

    leave_one_out_means = [
        (col(f"total_{name}") - col(name)) / (col("events") - 1 + PRIOR_EVENTS)
        for name in _FEATURES
    ]
    intercept, *weights = _fit_linear_regression(
        lookup_join(train_df, team_totals_df, ["team_id"]),
        leave_one_out_means,
        col("placing"),
    )

    weighted_sum = sum(
        weight * col(f"total_{name}") for name, weight in zip(_FEATURES, weights)
    )
    prediction = (
        _MEDIAN_RELATIVE_RANK
        + intercept
        + coalesce(weighted_sum / (col("events") + PRIOR_EVENTS), lit(0.0))
    )
    return lookup_join(
        ranks_df.filter(~is_train), team_totals_df, ["team_id"], "left"
    ).select(
        "ranking_id",
        "event_id",
        "team_id",
        "relative_rank",
        greatest(least(prediction, lit(1.0)), lit(0.0)).alias(
            "predicted_relative_rank"
        ),
    )


def _build_features(ranks_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Build features per event and team: the centered relative rank and the ratings as within-event z-scores."""
    event_stats_df = ratings_df.groupBy("event_id").agg(
        *(avg(name).alias(f"mean_{name}") for name in ("opr", "ccwm")),
        *(
            greatest(stddev_pop(name), lit(1.0)).alias(f"spread_{name}")
            for name in ("opr", "ccwm")
        ),
    )
    standardized_df = lookup_join(ratings_df, event_stats_df, ["event_id"]).selectExpr(
        "event_id",
        "team_id",
        "(opr - mean_opr) / spread_opr AS scoring",
        "(ccwm - mean_ccwm) / spread_ccwm AS winning",
    )
    centered_ranks_df = ranks_df.groupBy("event_id", "team_id").agg(
        (avg("relative_rank") - _MEDIAN_RELATIVE_RANK).alias("placing")
    )
    return centered_ranks_df.join(
        standardized_df, ["event_id", "team_id"], "left"
    ).fillna(0.0, _FEATURES)


def _fit_linear_regression(
    df: DataFrame, features: list[Column], label: Column
) -> list[float]:
    """Return the OLS intercept and weights (all zero for empty input). Only the cross products are collected."""
    terms = [lit(1.0), *features]
    cross_products = df.agg(
        *(F.sum(a * b) for a in terms for b in (*terms, label))
    ).first()
    moments = np.array([value or 0.0 for value in cross_products]).reshape(
        len(terms), -1
    )
    return np.linalg.lstsq(moments[:, :-1], moments[:, -1], rcond=1e-9)[0].tolist()
