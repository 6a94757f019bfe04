"""Predefined model queries over a data directory (see ``Dataset``). Predictions use held-out data only."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sidewise.models.finish import predict_final_ranks
from sidewise.models.styles import cluster_playing_styles
from sidewise.ratings.power import rate_events
from sidewise.ratings.sides import played
from sidewise.sources.dataset import Dataset

TRAINING_CUTOFF = datetime(2023, 11, 1, tzinfo=timezone.utc)


def final_rank_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual relative ranks for events that start on or after the training cutoff."""
    dataset = Dataset(spark, data_dir)
    return predict_final_ranks(
        dataset.stored("rankings"),
        dataset.stored("events"),
        dataset.stored("matches"),
        TRAINING_CUTOFF,
    )


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster teams into four playing styles by their offensive and defensive ratings."""
    return cluster_playing_styles(
        rate_events(Dataset(spark, data_dir).stored("matches"))
    )


def _train_test_split(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    matches_df = played(dataset.stored("matches"))
    is_train = col("started") < lit(TRAINING_CUTOFF)
    return matches_df.filter(is_train), matches_df.filter(~is_train)
