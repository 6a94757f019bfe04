"""Utilities for handling data skew.

Most groups are tiny and are fastest to process within a single task. However, a months-long league
or a touring team can account for a third of all rows. Operators therefore count group sizes first
and use a fully distributed implementation for groups above a threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from sidewise.operators.scratch import Snapshot, materialize

MAX_GROUP_ROWS_KEY = "spark.sidewise.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

MAX_BROADCAST_KEYS = 10_000

Transform = Callable[[DataFrame], DataFrame]


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task may hold."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def dispatch_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    small_group_fn: Transform,
    large_group_fn: Transform,
    limit: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply ``small_group_fn`` to the groups that fit in a task and ``large_group_fn`` to the rest.

    ``limit`` overrides the session's row limit. With no keys, the whole table is one group and is always
    treated as large. Counting eagerly triggers a job, so materialize ``rows`` first if it is expensive
    to compute. To reuse existing counts, pass ``sizes``: the key columns followed by each group's row count.
    """
    if not keys:
        return large_group_fn(rows)
    sizes = (
        rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
        if sizes is None
        else sizes.toDF(*keys, "_rows")
    )
    large_keys_df = sizes.filter(
        col("_rows") > (limit or get_max_group_rows(rows.sparkSession))
    ).select(*keys)
    return dispatch_by_keys(rows, large_keys_df, small_group_fn, large_group_fn)


def dispatch_by_keys(
    rows: DataFrame, keys_df: DataFrame, unmatched_fn: Transform, matched_fn: Transform
) -> DataFrame:
    """Apply ``matched_fn`` to the groups whose keys are in ``keys_df`` and ``unmatched_fn`` to the rest."""
    collected_keys = keys_df.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if not collected_keys.num_rows:
        return unmatched_fn(rows)
    if collected_keys.num_rows <= MAX_BROADCAST_KEYS:
        keys_df = broadcast(
            rows.sparkSession.createDataFrame(collected_keys, keys_df.schema)
        )
    else:
        keys_df = materialize(keys_df)
    join_condition = [rows[key].eqNullSafe(keys_df[key]) for key in keys_df.columns]
    return unmatched_fn(rows.join(keys_df, join_condition, "left_anti")).unionByName(
        matched_fn(rows.join(keys_df, join_condition, "left_semi"))
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a computed lookup table with one row per key.

    Adaptive query execution splits a skewed partition only when both sides of the join come directly
    from a shuffle. A lookup aggregated on the join keys needs no further shuffle, so a rebalance hint forces one.
    """
    return rows.join(lookup_df.hint("rebalance"), list(keys), how)


def broadcast_if_small(lookup_df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row ``count`` is within the per-task limit."""
    return (
        broadcast(lookup_df)
        if count <= get_max_group_rows(lookup_df.sparkSession)
        else lookup_df
    )


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize and count a narrow table, so that a join can choose to broadcast it before shuffling."""
    snapshot = Snapshot(lookup_df, F.count("*").alias("rows"))
    return broadcast_if_small(snapshot.rows, snapshot.totals["rows"])


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would leave most of them idle. Large inputs are returned unchanged.

    Spark splits files by compressed size, which is a poor predictor of the downstream work.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
