"""Co-located joins and aggregations within groups, shuffling each input once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from sidewise.operators.skew import dispatch_by_group_size, get_max_group_rows

# Takes the input, a lookup table and the key columns. Every join and aggregation must include those keys.
GroupJob = Callable[[DataFrame, DataFrame, list[str]], DataFrame]


def run_colocated(
    job: GroupJob, df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a job that explodes rows, joins them to a lookup table and aggregates them, all within groups.

    Small groups are co-partitioned with the lookup table first, so the exploded rows are never shuffled.
    Groups too large for one task fall back to regular Spark joins. ``df`` is read more than once.
    """
    spark = df.sparkSession
    num_partitions = max(
        df.count() // get_max_group_rows(spark) + 1,
        spark.sparkContext.defaultParallelism,
    )

    def partition_by_keys(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn(
            "_task", pmod(F.hash(*keys), lit(num_partitions))
        ).repartitionById(num_partitions, "_task")

    def run_small_groups(small_df: DataFrame) -> DataFrame:
        return job(
            partition_by_keys(small_df),
            partition_by_keys(lookup_df).hint("shuffle_hash"),
            ["_task", *keys],
        ).drop("_task")

    return dispatch_by_group_size(
        df,
        keys,
        run_small_groups,
        lambda large_df: job(large_df, lookup_df, list(keys)),
    )
