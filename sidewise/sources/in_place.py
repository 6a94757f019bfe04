"""Helpers that avoid shuffling and sorting a large table's full rows, so only keys are shuffled or spilled."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_count,
    bit_or,
    broadcast,
    expr,
    spark_partition_id,
    xxhash64,
)

from sidewise.operators.scratch import Snapshot
from sidewise.operators.skew import get_max_group_rows
from sidewise.operators.versions import latest
from sidewise.session import MAX_CONCURRENT_FILE_WRITERS, borrowed_setting

# If one task's rows span more files than this, prefer a shuffle because it compacts the small files.
MAX_FILES_PER_TASK = 20

# Each bitmap word covers up to 64 rows.
MAX_BROADCAST_BITMAP_WORDS = 1_500_000

# This many ids produce an 8 MB hash table, which is within Spark's default broadcast threshold.
MAX_BROADCAST_IDS = 100_000

# Each open file buffers a row group in memory, so these two limits bound a task's write memory.
MAX_OPEN_FILES, ROW_GROUP_BYTES = 40, 4 << 20

_POSITION_COLUMNS = ("_file", "_row")
_WORD = "_row DIV 64 AS _word"
_BIT = "int(_row % 64)"


class RowSplit(NamedTuple):
    """Matched (``gone``) and unmatched (``kept``) stored rows, with matched row counts (``tally``) if computed."""

    gone: DataFrame
    kept: DataFrame
    tally: DataFrame | None = None


def is_clustered_by_bucket(rows: DataFrame, bucket: Column) -> bool:
    """Return whether the input is large and would produce well-sized files if written by bucket without a shuffle."""
    file_ids_df = rows.select(xxhash64(spark_partition_id(), bucket).alias("file"))
    return _should_avoid_shuffle(
        rows, *file_ids_df.agg(F.count("*"), approx_count_distinct("file")).first()
    )


def write_partitioned_unsorted(
    rows: DataFrame, partition_column: str, path: str
) -> None:
    """Append rows to a partitioned Parquet directory in their input order.

    By default Spark sorts each task's rows by the partition column, which spills for a full input split. Here each
    task keeps one file open per partition value, and only sorts the remaining rows after reaching ``MAX_OPEN_FILES``.
    """
    with borrowed_setting(
        rows.sparkSession, MAX_CONCURRENT_FILE_WRITERS, str(MAX_OPEN_FILES)
    ):
        rows.write.mode("append").option(
            "parquet.block.size", ROW_GROUP_BYTES
        ).partitionBy(partition_column).parquet(path)


def split_without_shuffle(
    stored: DataFrame,
    keys: DataFrame,
    count: int | None = None,
    key_count: int | None = None,
    tally_by: Sequence[str] = (),
) -> RowSplit | None:
    """Semi join and anti join a Parquet scan with ``keys`` without shuffling the scanned rows.

    If ``key_count`` is given and small enough, the keys are broadcast. Otherwise a separate pass joins only the
    key columns, and the matched row positions are broadcast back to the scan as a bitmap. That pass also produces
    partial counts of the matches by ``tally_by``, in a ``rows`` column that the caller must sum.
    Returns None when regular joins are better: for few rows, small files or a bitmap too large to broadcast.
    That decision requires counting ``stored``, unless its ``count`` is given.
    """
    if not _should_avoid_shuffle(
        stored, stored.count() if count is None else count, len(stored.inputFiles())
    ):
        return None
    if key_count is not None and _can_broadcast_keys(keys, key_count):
        columns = [f"`{name}`" for name in stored.columns]
        matched_df, unmatched_df = (
            stored.join(broadcast(keys), keys.columns, how)
            for how in ("left_semi", "left_anti")
        )
        return RowSplit(matched_df.select(*columns), unmatched_df.select(*columns))
    indexed_df = _located(stored)
    bitmap = _build_position_bitmap(
        indexed_df.join(keys, keys.columns, "left_semi"), tally_by
    )
    if not bitmap:
        return None
    if not tally_by:
        return _split_by_bitmap(indexed_df, bitmap.rows)
    split = _split_by_bitmap(
        indexed_df,
        bitmap.rows.groupBy("_file", "_word").agg(bit_or("_hits").alias("_hits")),
    )
    return split._replace(
        tally=bitmap.rows.select(*tally_by, bit_count("_hits").alias("rows"))
    )


def get_latest_by_position(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, like ``latest``, for input that is cheap to read several times.

    For a large Parquet scan, only keys and versions are shuffled and sorted, and rows are then selected by position.
    """
    try:
        indexed_df = _located(rows)
    except AnalysisException:
        return latest(rows, keys, version)
    row_count, position_count = (
        _build_bitmap_words(indexed_df)
        .agg(F.sum("_count"), F.sum(bit_count("_hits")))
        .first()
    )
    # Rows that fan out after the scan share a position, in which case it cannot identify the latest record.
    if row_count == position_count and (row_count or 0) > get_max_group_rows(
        rows.sparkSession
    ):
        if bitmap := _build_position_bitmap(latest(indexed_df, keys, version)):
            latest_df, *_ = _split_by_bitmap(indexed_df, bitmap.rows)
            return latest_df
    return latest(rows, keys, version)


def _located(scan_df: DataFrame) -> DataFrame:
    return scan_df.selectExpr(
        "*", "xxhash64(_metadata.file_path) AS _file", "_metadata.row_index AS _row"
    )


def _build_bitmap_words(
    indexed_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    bitmask = expr(f"bit_or(shiftleft(1L, {_BIT})) AS _hits")
    return indexed_df.groupBy("_file", expr(_WORD), *group_by).agg(
        bitmask, F.count("*").alias("_count")
    )


def _build_position_bitmap(
    matched_df: DataFrame, group_by: Sequence[str] = ()
) -> Snapshot | None:
    """Build a bitmap of row positions per ``group_by`` group, or return None if it is too large to broadcast."""
    word_count = (
        approx_count_distinct(xxhash64("_file", "_word")) if group_by else F.count("*")
    )
    bitmap = Snapshot(
        _build_bitmap_words(matched_df, group_by).drop("_count"),
        word_count.alias("words"),
    )
    return bitmap if bitmap.totals["words"] <= MAX_BROADCAST_BITMAP_WORDS else None


def _split_by_bitmap(indexed_df: DataFrame, bitmap_df: DataFrame) -> RowSplit:
    joined_df = indexed_df.selectExpr("*", _WORD).join(
        broadcast(bitmap_df), ["_file", "_word"], "left"
    )
    is_match = expr(f"bit_get(coalesce(_hits, 0L), {_BIT}) = 1")
    columns = [
        f"`{name}`" for name in indexed_df.columns if name not in _POSITION_COLUMNS
    ]
    return RowSplit(
        joined_df.filter(is_match).select(*columns),
        joined_df.filter(~is_match).select(*columns),
    )


def _can_broadcast_keys(keys: DataFrame, count: int) -> bool:
    return count * len(keys.columns) <= min(
        MAX_BROADCAST_IDS, get_max_group_rows(keys.sparkSession)
    )


def _should_avoid_shuffle(rows: DataFrame, count: int, file_count: int) -> bool:
    max_rows = get_max_group_rows(rows.sparkSession)
    return count > max_rows and file_count * max_rows <= MAX_FILES_PER_TASK * count
