"""Row-level change detection for a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when


def classify_changes(
    before: DataFrame, after: DataFrame, is_loaded: Column, columns: Sequence[str]
) -> DataFrame:
    """Return the rows ``after`` a merge with a ``change`` column: 'inserted', 'updated', 'same' or 'kept'.

    A loaded row is 'same' if it equals its previous version in all ``columns``. Only loaded rows are
    joined; 'kept' rows, usually most of the table, bypass the join.
    """
    previous = before.select("id", struct(*columns).alias("_earlier"))
    change_type = (
        when(col("_earlier").isNull(), "inserted")
        .when(col("_earlier") == struct(*columns), "same")
        .otherwise("updated")
    )
    loaded = (
        after.filter(is_loaded)
        .join(previous, "id", "left")
        .select(*after.columns, change_type.alias("change"))
    )
    return loaded.unionByName(
        after.filter(~is_loaded).withColumn("change", lit("kept"))
    )
