"""Live standings from a stream of fetched rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from sidewise.operators.fields import union_batches
from sidewise.operators.versions import get_latest_n_records
from sidewise.sources.store import StagedWrite, Table
from sidewise.streaming.runner import StreamConfig

_KEYS = ["event_id", "division_id", "team_id"]
_STANDING_COLUMNS = ["rank", "wins", "losses", "ties", "wp", "fetched_at"]


def maintain_standings(
    feed: DataFrame, standings: Table, dedup_table: Table, config: StreamConfig
) -> StreamingQuery:
    """Maintain each team's latest standing per division, with its previous rank, best rank and fetch count.

    ``dedup_table`` stores one narrow row per fetch, range-partitioned by ``seq``, used to detect redelivered
    fetches. All other state lives in ``standings`` and has a fixed size per team.
    """
    fetches = feed.filter(col("team.id").isNotNull()).selectExpr(
        "seq",
        "req_event_id",
        "req_division_id",
        "team.id AS team_id",
        *_STANDING_COLUMNS,
    )

    def stage_update(staged: StagedWrite) -> StagedWrite:
        batch_df = staged.batch.toDF("_seq", *_KEYS, *_STANDING_COLUMNS)
        return standings.prepare_merge(
            _merge_standings(batch_df, standings.read_near(batch_df.select(*_KEYS))),
            _KEYS,
        )

    def process_batch(batch_df: DataFrame) -> None:
        config.fold_once(
            dedup_table.prepare_append(batch_df.distinct(), ["seq"]),
            standings,
            stage_update,
        )

    return config.start(fetches, process_batch)


def _merge_standings(batch_df: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Return updated rows for the teams in the batch. Each existing row represents its two latest fetches."""
    parts = [batch_df.withColumns({"best_rank": col("rank"), "fetches": lit(1)})]
    if existing is not None:
        affected = existing.join(batch_df.select(*_KEYS).distinct(), _KEYS, "left_semi")
        previous = affected.selectExpr(
            *_KEYS, "_previous_seq AS _seq", "previous_rank AS rank"
        ).dropna(subset="_seq")
        parts += [affected.select(*parts[0].columns), previous]
    combined = union_batches(parts)

    def get_value_at(position: int, column: str, alias: str) -> Column:
        return F.max(when(col("place") == position, col(column))).alias(alias)

    latest_two = (
        get_latest_n_records(combined, _KEYS, ["_seq"], 2, "place")
        .groupBy(*_KEYS)
        .agg(
            *(get_value_at(1, name, name) for name in (*_STANDING_COLUMNS, "_seq")),
            get_value_at(2, "rank", "previous_rank"),
            get_value_at(2, "_seq", "_previous_seq"),
        )
    )
    totals = combined.groupBy(*_KEYS).agg(
        F.min("best_rank").alias("best_rank"), F.sum("fetches").alias("fetches")
    )
    return latest_two.join(totals, _KEYS)
