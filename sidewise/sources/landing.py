"""Append-only landing zone that stores raw API responses as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sidewise import files, schemas

# Keep null fields and microsecond precision so that the JSON round-trips losslessly.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_responses(responses_df: DataFrame, folder: str) -> None:
    """Append responses to the landing folder as new files."""
    responses_df.select(*schemas.RESPONSES.names).write.mode("append").options(
        **JSON_OPTIONS
    ).json(folder)


def read_landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read all landed responses, or return an empty DataFrame if the folder does not exist yet."""
    paths = [folder] if files.exists(spark, folder) else []
    return spark.read.schema(schemas.RESPONSES).options(**JSON_OPTIONS).json(paths)


def stream_landed_responses(
    spark: SparkSession, folder: str, max_files_per_trigger: int = 1_000
) -> DataFrame:
    """Read the landed responses as a stream that processes each file once."""
    reader = spark.readStream.schema(schemas.RESPONSES).options(**JSON_OPTIONS)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).json(folder)
