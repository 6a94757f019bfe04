"""Store metadata: table schemas, column profiles, row provenance and control totals for validating loads."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, from_json, inline, lit

from sidewise.operators.fields import union_with_label
from sidewise.sources.store import Store

_COLUMN_METADATA_FIELDS = ("ordinal", "column_name", "column_type")
_NAME_COLUMNS = {
    "events": "name",
    "teams": "team_name",
    "matches": "name",
    "rankings": "team_name",
}

# Per-table expressions whose sum changes when rows are missing, duplicated or stale.
_CONTROL_TOTAL_EXPRESSIONS = {
    "events": "int(awards_finalized)",
    "teams": "int(registered)",
    "matches": "coalesce(red_score, 0) + coalesce(blue_score, 0)",
    "rankings": "wp",
}


def describe_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Return one row per column of each table, with the table's row count. A missing table yields one placeholder row."""

    def describe_table(table: DataFrame | None) -> DataFrame:
        if table is None:
            return spark.sql(
                "SELECT 0L, string(NULL), string(NULL), false, bigint(NULL)"
            )
        summary = table.agg(count("*").alias("row_count"))
        return _expand_per_column(summary, table).select(
            *_COLUMN_METADATA_FIELDS, lit(True), "row_count"
        )

    output_cols = (*_COLUMN_METADATA_FIELDS, "table_exists", "row_count")
    return union_with_label(
        {
            name: describe_table(table).toDF(*output_cols)
            for name, table in tables.items()
        },
        "table_name",
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each table, with the row count and the non-null count (``filled``)."""

    def profile_table(table: DataFrame) -> DataFrame:
        summary = table.agg(
            count("*").alias("row_count"),
            array(*map(count, table.columns)).alias("counts"),
        )
        return _expand_per_column(summary, table).selectExpr(
            *_COLUMN_METADATA_FIELDS, "row_count", "counts[ordinal - 1] AS filled"
        )

    return union_with_label(
        {name: profile_table(table) for name, table in tables.items()}, "table_name"
    )


def get_row_provenance(store: Store, provenance_cols: Sequence[str]) -> DataFrame:
    """Return each stored row's table, id, event and name, with the requested provenance columns."""

    def read_provenance(table_name: str) -> DataFrame:
        table = store.table(table_name).read(provenance=True)
        event_id = (
            col("event_id") if "event_id" in table.columns else lit(None).cast("long")
        )
        return table.select(
            "id",
            *(col(f"_{column}").alias(column) for column in provenance_cols),
            event_id.alias("event_id"),
            col(_NAME_COLUMNS[table_name]).alias("name"),
        )

    return union_with_label(
        {name: read_provenance(name) for name in _NAME_COLUMNS}, "table_name"
    )


def compute_control_totals(store: Store) -> DataFrame:
    """Compute each table's row count, distinct id count and ``control_total``."""
    totals = {
        name: store.read(name).selectExpr(
            "count(*) AS row_count",
            "count(DISTINCT id) AS distinct_ids",
            f"coalesce(sum({expression}), 0) AS control_total",
        )
        for name, expression in _CONTROL_TOTAL_EXPRESSIONS.items()
    }
    return union_with_label(totals, "table_name")


def _expand_per_column(summary: DataFrame, table: DataFrame) -> DataFrame:
    """Explode a table's single-row summary into one row per column, adding the column's ordinal, name and type."""
    column_metadata = [
        dict(zip(_COLUMN_METADATA_FIELDS, (ordinal, *column)))
        for ordinal, column in enumerate(table.dtypes, 1)
    ]
    schema = "array<struct<ordinal long, column_name string, column_type string>>"
    return summary.select(
        "*", inline(from_json(lit(json.dumps(column_metadata)), schema))
    )
