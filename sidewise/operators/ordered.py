"""Exact row numbers, running totals and ranks, even for groups too large for a single window partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from sidewise.operators.scratch import materialize
from sidewise.operators.skew import dispatch_by_group_size


def add_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    row_number_col: str,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    lags: Mapping[str, tuple[Column, int]] | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ``order``, which should have no ties within a group.

    ``row_number_col`` names the 1-based row number. ``sums`` and ``maxima`` map output column names to
    values aggregated up to and including the current row. ``lags`` maps output column names to
    ``(value, offset)`` pairs, where a negative offset is a lead. With no keys, the window spans the
    whole table. For ``sizes``, see ``dispatch_by_group_size``.
    """
    running_window = _RunningWindow(
        keys, order, row_number_col, sums or {}, maxima or {}, lags or {}
    )
    return dispatch_by_group_size(
        df, keys, running_window.in_windows, running_window.in_slices, sizes=sizes
    )


def rank_descending(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_col: str,
    tie_tolerance: float = 0,
) -> DataFrame:
    """Add a rank: 1 plus the number of rows in the group whose non-null value is higher by more than ``tie_tolerance``."""
    # Add a marker row at each value minus the tolerance. In descending order, a row's rank then
    # follows from the running count of markers before it.
    is_marker = col("_marker")
    exploded_df = df.withColumn("_marker", explode(array(lit(False), lit(True))))
    sort_value = when(is_marker, col(value_col) - tie_tolerance).otherwise(
        col(value_col)
    )
    order = [sort_value.desc(), is_marker, xxhash64(*df.columns)]
    counted_df = add_running_columns(
        exploded_df, keys, order, "_step", sums={"_higher": is_marker.cast("long")}
    )
    return counted_df.filter(~is_marker).select(
        *df.columns, (col("_higher") + 1).alias(rank_col)
    )


@dataclass(frozen=True)
class _RunningWindow:
    keys: Sequence[str]
    order: Sequence[Column | str]
    number: str
    sums: Mapping[str, Column]
    maxima: Mapping[str, Column]
    lags: Mapping[str, tuple[Column, int]]

    def in_windows(self, df: DataFrame) -> DataFrame:
        """Compute the columns with one window partition per group."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        lags = {
            name: lag(value, offset).over(window)
            for name, (value, offset) in self.lags.items()
        }
        return df.withColumns(self._accumulated(self.keys) | lags)

    def in_slices(self, df: DataFrame) -> DataFrame:
        """Range-partition groups into slices, compute the columns per slice, then merge in preceding slices' totals.

        Range boundaries are sampled, so the slices are materialized to keep them identical across both uses.
        """
        slice_keys = ["_group", "_slice"]
        sliced_df = materialize(
            df.repartitionByRange(*self.keys, *self.order).withColumns(
                {
                    "_group": struct(*self.keys) if self.keys else lit(0),
                    "_slice": spark_partition_id(),
                }
            )
        )
        windowed_df = sliced_df.withColumns(self._accumulated(slice_keys)).join(
            self._carried(sliced_df), slice_keys
        )
        totals = {
            self.number: col(self.number) + coalesce(f"_carried.{self.number}", lit(0))
        }
        for name in self.sums:
            totals[name] = coalesce(
                col(name) + col(f"_carried.{name}"), name, f"_carried.{name}"
            )
        for name in self.maxima:
            totals[name] = greatest(name, f"_carried.{name}")
        return self._join_lags(
            windowed_df.withColumns(totals).drop("_slice", "_carried")
        ).drop("_group")

    def _accumulated(self, partition_cols: Sequence[str]) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            self.number: row_number().over(window).cast("long"),
            **{
                name: F.sum(value).over(cumulative_window)
                for name, value in self.sums.items()
            },
            **{
                name: F.max(value).over(cumulative_window)
                for name, value in self.maxima.items()
            },
        }

    def _carried(self, sliced_df: DataFrame) -> DataFrame:
        """Aggregate the slices preceding each slice. A group has at most one row per shuffle partition here."""
        slice_totals_df = sliced_df.groupBy("_group", "_slice").agg(
            count("*").alias(self.number),
            *(F.sum(value).alias(name) for name, value in self.sums.items()),
            *(F.max(value).alias(name) for name, value in self.maxima.items()),
        )
        preceding_window = (
            Window.partitionBy("_group")
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_totals = struct(
            *(
                F.sum(name).over(preceding_window).alias(name)
                for name in (self.number, *self.sums)
            ),
            *(F.max(name).over(preceding_window).alias(name) for name in self.maxima),
        )
        return slice_totals_df.select(
            "_group", "_slice", preceding_totals.alias("_carried")
        )

    def _join_lags(self, numbered_df: DataFrame) -> DataFrame:
        """Add lag columns by self-joining on the row number, which is unique per group and so cannot be a hot key."""
        if not self.lags:
            return numbered_df
        result_df = numbered_df = materialize(numbered_df)
        for name, (value, offset) in self.lags.items():
            shifted_df = numbered_df.select(
                "_group",
                (col(self.number) + offset).alias(self.number),
                value.alias(name),
            )
            result_df = result_df.join(shifted_df, ["_group", self.number], "left")
        return result_df
