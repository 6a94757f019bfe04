"""Deduplication and filtering of records by version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, struct


def get_latest_n_records(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    count: int,
    row_number_col: str,
) -> DataFrame:
    """Return the ``count`` latest versions of each key, numbered from 1 in ``row_number_col``.

    Spark applies a row number limit both before and after the shuffle, so a key with many
    versions shuffles only ``count`` rows from each input partition.
    """
    window_spec = Window.partitionBy(*keys).orderBy(*map(desc, version_cols))
    return df.withColumn(row_number_col, row_number().over(window_spec)).filter(
        col(row_number_col) <= count
    )


def latest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by ``version_cols``."""
    return get_latest_n_records(df, keys, version_cols, 1, "_place").drop("_place")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, assuming duplicates are identical. Cheaper than ``distinct`` for wide or nested rows."""
    return latest(df, [key], [key])


def filter_newer_records(
    batch_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the batch rows that have a new key or a strictly higher version than the stored row.

    Merging only these rows makes the upsert idempotent and independent of arrival order. A stored
    row with a null version is superseded by any batch row.
    """
    # Filter the stored rows first: a small batch can be broadcast in a semi join, but not as the left side of a left join.
    matched_df = stored_df.dropna(subset=list(version_cols)).join(
        batch_df.select(*keys), list(keys), "left_semi"
    )
    stored_versions = matched_df.select(*keys, struct(*version_cols).alias("_known"))
    is_newer = col("_known").isNull() | (struct(*version_cols) > col("_known"))
    return (
        batch_df.join(stored_versions, list(keys), "left")
        .filter(is_newer)
        .select(*batch_df.columns)
    )
