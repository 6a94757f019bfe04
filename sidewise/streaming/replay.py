"""Replay a recorded table as a stream, to backfill streaming tables from historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from sidewise.operators.scratch import create_scratch_folder
from sidewise.sources.in_place import write_partitioned_unsorted


def replay(df: DataFrame, hash_column: str, batches: int = 3) -> DataFrame:
    """Write the rows unchanged to Parquet, and read them back as a stream of about ``batches`` micro-batches.

    Rows are hash-partitioned on ``hash_column``, so they arrive in no particular order.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, "replay").path
    bucketed_df = df.withColumn("delivery", pmod(xxhash64(hash_column), lit(batches)))
    write_partitioned_unsorted(bucketed_df, "delivery", path)
    file_count = len(
        spark.read.schema(df.schema)
        .parquet(path, recursiveFileLookup=True)
        .inputFiles()
    )
    if not file_count:
        # Write an empty file to trigger one empty micro-batch, so the stream still creates its tables.
        df.write.mode("append").parquet(path)
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", max(-(-file_count // batches), 1)
    )
    return reader.parquet(path, recursiveFileLookup=True)
