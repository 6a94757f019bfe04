"""Helpers for filtering rows by id."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from sidewise.operators.skew import lookup_join

Ids = DataFrame | Collection[int] | int


def filter_by_ids(df: DataFrame, column: str, ids: Ids | None) -> DataFrame:
    """Return the rows whose ``column`` is in ``ids``, or all rows if ``ids`` is None.

    Literal ids become a predicate that is pushed down to the scan. A single-column DataFrame may be of any size.
    """
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        return lookup_join(df, ids.toDF(column), [column], "left_semi").select(
            *df.columns
        )
    return df.filter(col(column).isin([ids] if isinstance(ids, int) else list(ids)))


def create_id_df(spark: SparkSession, ids: Ids) -> DataFrame:
    """Return ``ids`` as a DataFrame with a single ``id`` column."""
    if isinstance(ids, DataFrame):
        return ids.toDF("id")
    id_array = lit([ids] if isinstance(ids, int) else list(ids)).cast("array<long>")
    return spark.range(1).select(explode(id_array).alias("id"))


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are not in ``other_df``, for a ``df`` already aggregated to one row per key.

    Spark would push a native anti join below that aggregation, where the keys can still be skewed.
    """
    joined_df = df.join(
        other_df.select(*keys, lit(True).alias("_found")), list(keys), "left"
    )
    return joined_df.filter(col("_found").isNull()).select(*df.columns)
