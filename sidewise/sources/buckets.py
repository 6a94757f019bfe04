"""Bucket partitioning for stored tables, and the filters that enable partition pruning and predicate pushdown."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_distinct, expr, lit
from pyspark.sql.types import IntegralType

BUCKET = "_bucket"

EVENTS_PER_BUCKET = "spark.sidewise.eventsPerBucket"
DEFAULT_EVENTS_PER_BUCKET = 1_024
MAX_BUCKETS = "spark.sidewise.maxBuckets"
DEFAULT_MAX_BUCKETS = 4_096

# Each bucket adds a directory to list and a file to write, commit and open, so large tables use wider buckets.
LARGE_EVENTS_PER_BUCKET = 16_384
# Beyond FEW_BUCKETS, a large table widens its buckets instead of adding more, until each holds a few hundred MB.
FEW_BUCKETS, FULL_BUCKET_ROWS = 8, 4_000_000

# Approximate number of matches, teams or fetches per event. Scales the bucket span for those ids.
KEYS_PER_EVENT = 256
# Spans for non-sequential keys: one day in seconds, five hours of time-based response ids, 1/16 of the hash space.
SPANS_BY_COLUMN = {
    "hour_start": 86_400,
    "response_id": 1 << 44,
    "_response_id": 1 << 44,
    "request_id": 1 << 60,
}


@dataclass(frozen=True)
class Bucketing:
    """Assigns ranges of ``span`` consecutive ``column`` values to ``count`` buckets, round-robin.

    Ids increase over time, so a refresh only affects the last few ranges. Nulls and non-numeric values go to bucket 0.
    """

    column: str | None = None
    span: int = 1
    count: int = 1

    @classmethod
    def suiting(
        cls, df: DataFrame, keys: Sequence[str], large: bool = False
    ) -> Bucketing:
        """Bucket by ``event_id`` if present, since updates arrive per event, and otherwise by the first key."""
        column = next(
            (name for name in ("event_id", *keys) if keys and name in df.columns), None
        )
        conf = df.sparkSession.conf
        default_events = LARGE_EVENTS_PER_BUCKET if large else DEFAULT_EVENTS_PER_BUCKET
        event_span = int(conf.get(EVENTS_PER_BUCKET, str(default_events)))
        span = (
            event_span
            if column == "event_id"
            else SPANS_BY_COLUMN.get(column, event_span * KEYS_PER_EVENT)
        )
        return cls(column, span, int(conf.get(MAX_BUCKETS, str(DEFAULT_MAX_BUCKETS))))

    def sized_for(self, df: DataFrame) -> Bucketing:
        """Widen the span if ``df`` would produce many small buckets, unless the session config sets the span."""
        if df.sparkSession.conf.get(EVENTS_PER_BUCKET, None):
            return self
        row_count, bucket_count = df.agg(
            F.count("*"), count_distinct(self.of_row(df))
        ).first()
        target_buckets = max(math.ceil(row_count / FULL_BUCKET_ROWS), FEW_BUCKETS)
        return replace(
            self, span=self.span * max(math.ceil(bucket_count / target_buckets), 1)
        )

    def of_row(self, df: DataFrame) -> Column:
        """Return a column with the bucket id of each row in ``df``."""
        return (
            self.of_value(f"`{self.column}`") if self.column in df.columns else lit(0)
        )

    def of_value(self, sql_expr: str) -> Column:
        """Return the bucket id for a bucketing column value given as a SQL expression."""
        return expr(
            f"int(coalesce(pmod(try_cast({sql_expr} AS BIGINT) DIV {self.span}, {self.count}), 0))"
        )

    def near(self, lookup_df: DataFrame, stored_buckets: int) -> Column:
        """Build a pushdown filter that keeps at least the rows matching ``lookup_df``.

        If ``lookup_df`` has the bucketing column, the filter prunes partitions. Otherwise it is a range filter on
        the first key that uses Parquet min/max statistics, skipped if one wave of tasks covers all ``stored_buckets``.
        """
        key = lookup_df.schema[0]
        parallelism = lookup_df.sparkSession.sparkContext.defaultParallelism
        if self.column in lookup_df.columns and stored_buckets > 1:
            return col(BUCKET).isin(
                *lookup_df.agg(collect_set(self.of_row(lookup_df))).first()[0]
            )
        if isinstance(key.dataType, IntegralType) and stored_buckets > parallelism:
            return col(key.name).between(
                *lookup_df.agg(F.min(key.name), F.max(key.name)).first()
            )
        return lit(True)
