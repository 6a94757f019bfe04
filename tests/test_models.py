"""Tests for model accuracy on held-out data and the invariants that callers rely on."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from sidewise.models import queries
from sidewise.models.finish import predict_final_ranks
from sidewise.models.styles import cluster_playing_styles
from sidewise.sources.dataset import Dataset
from sidewise.statements import load_statement
from tests.support import assert_same_rows, make_df, collect_sorted_rows, run_sql

PLAYED_SIDES_SQL = f"""(
    SELECT *, started < TIMESTAMP '2023-11-01' AS earlier FROM ({load_statement("stored_sides")}) WHERE scored)"""
LATER_FINISHES_SQL = """
    SELECT r.id, event_id, team_id, rank / max(rank) OVER (PARTITION BY event_id, division_id)
    FROM stored_rankings r JOIN stored_events e ON e.id = event_id
    WHERE team_id IS NOT NULL AND division_id IS NOT NULL AND rank >= 1
      AND start >= TIMESTAMPTZ '2023-11-01 00:00:00+00'"""


def test_predicted_ranks_outperform_constant_baseline(spark, medium_dir):
    result = queries.final_rank_model(spark, medium_dir).toArrow()
    assert_same_rows(
        result.drop_columns("predicted_relative_rank"),
        run_sql(medium_dir, LATER_FINISHES_SQL),
    )
    pdf = result.to_pandas()
    mae = (pdf.predicted_relative_rank - pdf.relative_rank).abs().mean()
    assert mae <= 0.93 * (pdf.relative_rank - 0.5).abs().mean()


def test_predicted_ranks_do_not_leak_post_cutoff_results(spark, messy_dir):
    rankings_df, events_df, matches_df = map(
        Dataset(spark, messy_dir).stored, ("rankings", "events", "matches")
    )
    cutoff = queries.TRAINING_CUTOFF
    is_holdout = col("event_id").isin(
        [event.id for event in events_df.where(col("start") >= lit(cutoff)).collect()]
    )

    def perturb_holdout(df, column):
        value = col(column)
        return df.withColumn(
            column, when(is_holdout & (value > 0), 200 - value).otherwise(value)
        )

    original = predict_final_ranks(rankings_df, events_df, matches_df, cutoff).toArrow()
    perturbed_df = predict_final_ranks(
        perturb_holdout(rankings_df, "rank"),
        events_df,
        perturb_holdout(matches_df, "red_score"),
        cutoff,
    )
    assert_same_rows(
        original.drop_columns("predicted_relative_rank"),
        run_sql(messy_dir, LATER_FINISHES_SQL),
    )
    assert_same_rows(
        perturbed_df.drop("relative_rank"), original.drop_columns("relative_rank")
    )
    assert original.to_pandas().predicted_relative_rank.between(0, 1).all()


def test_styles_form_four_compact_clusters_ordered_by_opr(spark, medium_dir):
    result = queries.team_style_clusters(spark, medium_dir).toArrow()
    expected_means = run_sql(
        medium_dir,
        f"SELECT team_id, avg(opr), avg(dpr) FROM ({load_statement('event_ratings')}) GROUP BY ALL",
    )
    assert_same_rows(result.drop_columns("cluster"), expected_means)

    pdf = result.to_pandas()
    features, labels = pdf[["avg_opr", "avg_dpr"]].to_numpy(), pdf.cluster.to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    assert set(labels) == {0, 1, 2, 3} and (np.diff(centroids[:, 0]) > 0).all()
    assert (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()


@pytest.mark.parametrize("levels", [[5.0], [5.0, 9.0], [1.0, 1.1, 1.2, 900.0]])
def test_few_distinct_points_each_get_their_own_cluster(spark, levels):
    rows = [(team, levels[team % len(levels)], 3.0) for team in range(20)]
    styles_df = cluster_playing_styles(
        make_df(spark, "team_id long, opr double, dpr double", rows)
    )
    assert collect_sorted_rows(styles_df.select("team_id", "cluster")) == [
        (team, team % len(levels)) for team in range(20)
    ]
