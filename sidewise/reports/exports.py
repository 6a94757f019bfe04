"""Export tables for end users and downstream programs.

An export is a plain folder that any reader can open. It is written to a staging directory next to the
target and published with two directory renames: the previous export moves to ``_replaced``, where it
stays until the user deletes it, and the staging directory moves to the target path. Readers see the
previous export, the new one or (between the two renames) none, but never partial or mixed output.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from sidewise import files
from sidewise.functions.times import readable_text
from sidewise.operators.concurrency import map_concurrently
from sidewise.sources.landing import JSON_OPTIONS

# JSON file that marks a folder as an export and records its format and row counts. Spark and Arrow ignore it.
MANIFEST = "_EXPORT"
# Table name used by a single-table export, which has no subfolders.
ROOT_TABLE = "."

ID_COLUMNS = ("id", "event_id")
TIME_COLUMNS = ("start", "end", "started", "updated_at")


class ForeignFilesError(FileExistsError):
    """The target folder contains files that were not written by an export."""


@dataclass(frozen=True)
class DerivedTable:
    """A table built from the exported files of table ``source``, so that the source is computed only once."""

    source: str
    make: Callable[[DataFrame], DataFrame]


def format_for_display(df: DataFrame) -> DataFrame:
    """Cast ID columns to strings and format the main timestamp columns like '5 Jan 2024, 3:04 pm'."""
    formatted_columns = {
        name: col(name).cast("string") for name in ID_COLUMNS if name in df.columns
    }
    formatted_columns |= {
        name: readable_text(col(name)) for name in TIME_COLUMNS if name in df.columns
    }
    return df.withColumns(formatted_columns)


def export(df: DataFrame, folder: str, file_format: str = "parquet") -> int:
    """Export a single DataFrame to ``folder`` and return its row count."""
    return export_tables({ROOT_TABLE: df}, folder, file_format)[ROOT_TABLE]


def export_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    file_format: str = "parquet",
    derived: Mapping[str, DerivedTable] | None = None,
) -> dict[str, int]:
    """Export each table to a subfolder named after it, publish them all at once and return the row counts.

    The ``derived`` tables are written last and override any table of the same name.
    Raises ``ForeignFilesError`` if the folder contains unrelated files, since they would be moved with it.
    """
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    folder = files.qualify_path(spark, folder)
    _check_no_foreign_files(spark, folder)
    staging_dir = files.TempDirectory(
        spark, f"{posixpath.dirname(folder)}/_drafts", "export"
    )
    options, derived = JSON_OPTIONS if file_format == "json" else {}, derived or {}

    def write_table(name: str, df: DataFrame) -> int:
        observation = Observation()
        writer = (
            df.observe(observation, count("*").alias("rows"))
            .write.mode("append")
            .format(file_format)
        )
        writer.options(**options).save(f"{staging_dir.path}/{name}")
        return observation.get["rows"]

    def write_tables(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
        return dict(
            zip(
                dfs,
                map_concurrently(spark, lambda name: write_table(name, dfs[name]), dfs),
            )
        )

    def read_staged_table(name: str) -> DataFrame:
        return spark.read.load(
            f"{staging_dir.path}/{name}", file_format, tables[name].schema, **options
        )

    try:
        row_counts = write_tables(
            {name: df for name, df in tables.items() if name not in derived}
        )
        row_counts |= write_tables(
            {
                name: table.make(read_staged_table(table.source))
                for name, table in derived.items()
            }
        )
        files.write_text(
            spark,
            f"{staging_dir.path}/{MANIFEST}",
            json.dumps({"format": file_format, "rows": row_counts}),
        )
        _publish_export(spark, staging_dir, folder)
    except Exception:
        staging_dir.remove()
        raise
    return row_counts


def export_formatted_tables(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> dict[str, int]:
    """Like ``export_tables``, with IDs and timestamps formatted for display."""
    return export_tables(
        {name: format_for_display(df) for name, df in tables.items()},
        folder,
        file_format,
    )


def export_json(df: DataFrame, folder: str) -> DataFrame:
    """Write one JSON object per record, preserving nesting and nulls, and return the data read back."""
    export(df, folder, "json")
    return df.sparkSession.read.schema(df.schema).options(**JSON_OPTIONS).json(folder)


def read_export_row_counts(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the row count per table from the export's manifest, or an empty dict if there is no export."""
    manifest_path = f"{folder}/{MANIFEST}"
    return (
        json.loads(files.read_text(spark, manifest_path))["rows"]
        if files.exists(spark, manifest_path)
        else {}
    )


def _check_no_foreign_files(spark: SparkSession, folder: str) -> None:
    exported_tables = read_export_row_counts(spark, folder)
    expected_names = (
        {*exported_tables, MANIFEST, "_SUCCESS"} if exported_tables else set()
    )
    for name in map(posixpath.basename, files.matching(spark, f"{folder}/*")):
        if name not in expected_names and not (
            ROOT_TABLE in exported_tables and name.startswith("part-")
        ):
            raise ForeignFilesError(
                f"{folder} holds {name}, which is not part of an export; choose another folder"
            )


def _publish_export(
    spark: SparkSession, staging_dir: files.TempDirectory, folder: str
) -> None:
    """Move the staging directory to ``folder``, rolling back to the previous export on failure."""
    if not files.exists(spark, folder):
        staging_dir.publish(folder)
        return
    parent, name = posixpath.split(folder)
    backup_path = (
        f"{parent}/_replaced/{name}-before-{posixpath.basename(staging_dir.path)}"
    )
    files.move(spark, folder, backup_path)
    try:
        staging_dir.publish(folder)
    except Exception:
        files.move(spark, backup_path, folder)
        raise
