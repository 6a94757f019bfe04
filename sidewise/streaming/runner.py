"""Run streaming queries that merge their micro-batches into tables.

State is kept in tables rather than Spark's state store. Because late rows must never be dropped, the
state store would retain one key per row indefinitely, and it could not deduplicate before its shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sidewise import files
from sidewise.operators.scratch import scratch_scope
from sidewise.sources.store import StagedWrite, Table


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream writes to a table that belongs to a different checkpoint."""


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger settings for a streaming query.

    Without an ``interval`` (e.g. '30 seconds'), the query processes all available data and stops. A later run
    with the same ``checkpoint`` resumes from there. A checkpoint is tied to the tables it was started with.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch. The last micro-batch may be replayed after a restart."""

        def on_batch(batch_df: DataFrame, _: int) -> None:
            with scratch_scope():
                process_batch(batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(on_batch).trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint).start()

    def fold_once(
        self,
        source: StagedWrite,
        target: Table,
        stage_update: Callable[[StagedWrite], StagedWrite],
    ) -> None:
        """Idempotently commit ``stage_update(source)`` to ``target``, then commit ``source`` to the state table.

        The target records the source generation it reflects, so a micro-batch replayed after a failure
        between the two commits is not double-counted. Only the same checkpoint replays the same
        micro-batch, so the target also records the checkpoint's query ID and rejects any other.
        """
        query_id = json.loads(
            files.read_text(target.spark, f"{self.checkpoint}/metadata")
        )["id"]
        metadata = target.state().notes
        if metadata.get("stream", query_id) != query_id:
            raise CheckpointMismatchError(
                f"{target.path} was started under another checkpoint than {self.checkpoint}"
            )
        if metadata.get("source_generation") != source.new.generation:
            stage_update(source).commit(
                stream=query_id, source_generation=source.new.generation
            )
        source.commit()


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def apply_deltas(table: Table, deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the updated totals for the keys present in ``deltas``."""
    existing = table.read_near(deltas.select(*keys))
    if existing is None:
        return deltas
    return sum_by_key(
        deltas.unionByName(existing.join(deltas, list(keys), "left_semi")), keys
    )
