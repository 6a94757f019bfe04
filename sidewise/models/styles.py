"""Cluster teams into playing styles by their offensive and defensive ratings."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
)

from sidewise.defaults import RATING_TIE_TOLERANCE
from sidewise.operators.scratch import Snapshot

_FEATURE_COLUMNS = ("opr", "dpr")


def cluster_playing_styles(
    ratings_df: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return each team's mean event ratings and k-means ``cluster``, numbered from 0 by ascending mean OPR.

    Both ratings are standardized first so that they carry equal weight.
    """
    team_means_df = ratings_df.groupBy("team_id").agg(
        *(avg(name).alias(f"avg_{name}") for name in _FEATURE_COLUMNS)
    )
    snapshot = Snapshot(
        team_means_df.sortWithinPartitions("team_id"),
        count("*").alias("teams"),
        *(avg(f"avg_{name}").alias(f"mean_{name}") for name in _FEATURE_COLUMNS),
        *(
            stddev_pop(f"avg_{name}").alias(f"spread_{name}")
            for name in _FEATURE_COLUMNS
        ),
    )
    if not snapshot.totals["teams"]:
        return snapshot.rows.withColumn("cluster", lit(0).cast("long"))

    def standardize(name: str) -> Column:
        mean = snapshot.totals[f"mean_{name}"]
        stddev = snapshot.totals[f"spread_{name}"]
        # Round so that teams differing only by numerical noise from the solver get identical features.
        return (
            F.round((col(f"avg_{name}") - mean) / stddev, 6)
            if stddev > RATING_TIE_TOLERANCE
            else lit(0.0)
        )

    features_df = snapshot.rows.withColumn(
        "features", array_to_vector(array(*map(standardize, _FEATURE_COLUMNS)))
    )
    clustered_df = (
        KMeans(k=num_clusters, seed=seed, initSteps=4, maxIter=100, tol=5e-3)
        .fit(features_df)
        .transform(features_df)
    )
    opr_by_cluster = dict(clustered_df.groupBy("prediction").avg("avg_opr").collect())
    cluster = (
        array_position(
            lit(sorted(opr_by_cluster, key=opr_by_cluster.get)), col("prediction")
        )
        - 1
    )
    return clustered_df.select(*team_means_df.columns, cluster.alias("cluster"))
