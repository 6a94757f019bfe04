"""Streaming jobs over raw API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from sidewise.functions.times import utc_hour
from sidewise.ingest.colors import STANDARD_SHAPE, MatchLayout
from sidewise.ingest.loading import merge_responses
from sidewise.ingest.pages import parse_pages, allow_duplicate_json_keys
from sidewise.operators.scratch import materialize
from sidewise.operators.skew import spread
from sidewise.sources.store import StagedWrite, Store, Table
from sidewise.streaming.runner import StreamConfig, apply_deltas

_THROTTLED_STATUS = 429


def merge_pages(
    responses: DataFrame,
    store: Store,
    config: StreamConfig,
    layout: MatchLayout = STANDARD_SHAPE,
) -> StreamingQuery:
    """Upsert records from valid pages into the four tables as they arrive, and quarantine the rest.

    A streamed match overwrites its entire row, so ``layout`` must cover any extra colours or slots in the table.
    """
    return config.start(
        responses, lambda batch_df: merge_responses(store, spread(batch_df), layout)
    )


def maintain_fetch_metrics(
    responses: DataFrame, table: Table, dedup_table: Table, config: StreamConfig
) -> StreamingQuery:
    """Maintain counts of records and of successful, throttled and failed responses, per resource and UTC hour.

    ``dedup_table`` stores one narrow row per response, used to detect redelivered responses.
    """
    keys = ["hour_start", "resource"]

    def stage_update(staged: StagedWrite) -> StagedWrite:
        hourly_counts = staged.batch.groupBy(*keys).agg(
            count("*").alias("responses"),
            count("records").alias("good_pages"),
            count_if("throttled").alias("throttled"),
            count_if(col("records").isNull() & ~col("throttled")).alias("failed"),
            coalesce(F.sum("records"), lit(0)).alias("records"),
        )
        return table.prepare_merge(apply_deltas(table, hourly_counts, keys), keys)

    def process_batch(batch_df: DataFrame) -> None:
        config.fold_once(
            dedup_table.prepare_append(
                _summarize_responses(batch_df), ["hour_start", "response_id"]
            ),
            table,
            stage_update,
        )

    return config.start(responses, process_batch)


def _summarize_responses(responses: DataFrame) -> DataFrame:
    with allow_duplicate_json_keys(responses):
        summaries = parse_pages(responses).select(
            "response_id",
            utc_hour(col("fetched_at")).alias("hour_start"),
            "resource",
            col("status").eqNullSafe(_THROTTLED_STATUS).alias("throttled"),
            array_size("data").alias("records"),
        )
        return materialize(summaries.distinct())
