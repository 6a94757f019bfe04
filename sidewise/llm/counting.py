"""Count integer keys across a corpus. Tasks pre-aggregate map-side and shuffle packed payloads of counts.

The top 16 bits of a 64-bit key identify its group, such as the language of an n-gram.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, shiftrightunsigned

from sidewise.llm.frames import attach, map_batches, get_shuffle_partitions
from sidewise.llm.kernels.arrays import mix64
from sidewise.llm.kernels.parcels import (
    PAYLOAD_SCHEMA,
    CountAccumulator,
    count_keys,
    payloads_to_batch,
    read_counts,
    pack_counts_by_address,
)
from sidewise.operators.scratch import scratch_scope

GROUP_SHIFT = 48
MAX_KEYS_IN_TASK = 1 << 20
FAN_OUT = 256
# Target number of occurrences per address (logical partition), which bounds its distinct keys.
OCCURRENCES_PER_ADDRESS = 1 << 23

Counts = tuple[np.ndarray, np.ndarray]
Partitioner = Callable[[np.ndarray], np.ndarray]
# Take a ``hop`` and either a task's rows (Sender) or a relay's incoming payloads (Forwarder); yield payloads.
Sender = Forwarder = Callable[..., Iterable[pa.RecordBatch]]
# Maps a task's rows to keys and their counts.
CountSource = Callable[[Iterable[pa.RecordBatch]], Iterable[Counts]]
# Maps a task's rows to arrays with one key per occurrence.
KeySource = Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]]
# Maps an address, its sorted keys and their total counts to result rows.
Finalizer = Callable[[int, np.ndarray, np.ndarray], pa.RecordBatch]


@dataclass(frozen=True)
class RoutingHop:
    """One stage of a multi-hop shuffle, routing payloads to a relay task for ``stride`` consecutive addresses."""

    stride: int

    def __call__(self, addresses: np.ndarray) -> np.ndarray:
        """Return the relay addresses. The offset depends only on the partition ID, so retries route identically."""
        return (
            addresses
            - addresses % self.stride
            + TaskContext.get().partitionId() % self.stride
        )


def route_payloads(
    rows: DataFrame, sender: Sender, forwarder: Forwarder, addresses: int
) -> DataFrame:
    """Route payloads to ``addresses`` destinations, with each task packing for at most ``FAN_OUT`` at a time.

    A larger fan-out would shrink payloads to single entries, so they are repacked by relay tasks instead.
    """
    strides = [1]
    while strides[-1] * FAN_OUT < addresses:
        strides.append(strides[-1] * FAN_OUT)

    def repack(
        batches: Iterable[pa.RecordBatch], hop: RoutingHop
    ) -> Iterator[pa.RecordBatch]:
        for _, address_rows in groupby(iter_rows(batches), itemgetter(0)):
            yield from forwarder(map(itemgetter(1), address_rows), hop=hop)

    payloads_df = map_batches(
        rows, partial(sender, hop=RoutingHop(strides.pop())), PAYLOAD_SCHEMA
    )
    for stride in reversed(strides):
        payloads_df = map_batches(
            _repartition_by_address(payloads_df),
            partial(repack, hop=RoutingHop(stride)),
            PAYLOAD_SCHEMA,
        )
    return payloads_df


def combine_and_pack_counts(
    key_counts: Iterable[Counts], partitioner: Partitioner, hop: RoutingHop
) -> Iterator[pa.RecordBatch]:
    """Combine counts by key map-side, so that a hot key is shuffled as one entry, and pack them by address."""

    def flush(acc: CountAccumulator) -> pa.RecordBatch:
        keys, counts = acc.totals()
        return (
            pack_counts_by_address(keys, counts, hop(partitioner(keys)))
            if len(counts)
            else payloads_to_batch([])
        )

    accumulator = CountAccumulator()
    for keys, counts in key_counts:
        accumulator.add(keys, counts)
        if accumulator.distinct > MAX_KEYS_IN_TASK:
            yield flush(accumulator)
            accumulator = CountAccumulator()
    yield flush(accumulator)


def partial_sums(
    rows: DataFrame,
    extract_counts: CountSource,
    partitioner: Partitioner,
    addresses: int,
) -> DataFrame:
    """Return payloads of per-task sums by key. ``partitioner`` maps each key to one of ``addresses`` destinations."""
    return route_payloads(
        rows,
        lambda batches, hop: combine_and_pack_counts(
            extract_counts(batches), partitioner, hop
        ),
        lambda payloads, hop: combine_and_pack_counts(
            map(read_counts, payloads), partitioner, hop
        ),
        addresses,
    )


def partial_counts(
    rows: DataFrame, extract_keys: KeySource, partitioner: Partitioner, addresses: int
) -> DataFrame:
    """Like ``partial_sums``, but count individual key occurrences."""
    return partial_sums(
        rows,
        lambda batches: map(count_keys, extract_keys(batches)),
        partitioner,
        addresses,
    )


def merge_partial_counts(
    payloads_df: DataFrame, finalizer: Finalizer, schema: str
) -> DataFrame:
    """Sum each address's payloads in a streaming pass and call ``finalizer`` on the totals."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for address, address_rows in groupby(iter_rows(batches), itemgetter(0)):
            accumulator = CountAccumulator()
            for _, payload in address_rows:
                accumulator.add(*read_counts(payload))
            yield finalizer(address, *accumulator.totals())

    return map_batches(_repartition_by_address(payloads_df), merge, schema)


def key_totals(
    rows: DataFrame, extract_keys: KeySource, max_occurrences: int, min_count: int = 1
) -> DataFrame:
    """Return each 64-bit ``key`` that occurs at least ``min_count`` times, with its ``total``.

    The upper bound ``max_occurrences`` sets the number of addresses, so that each one's keys fit in task memory.
    """

    def to_record_batch(_: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        is_frequent = counts >= min_count
        return pa.record_batch(
            {"key": keys[is_frequent].view(np.int64), "total": counts[is_frequent]}
        )

    num_addresses = max(
        get_shuffle_partitions(rows.sparkSession),
        max_occurrences // OCCURRENCES_PER_ADDRESS,
    )
    payloads_df = partial_counts(
        rows, extract_keys, lambda keys: mix64(keys) % num_addresses, num_addresses
    )
    return merge_partial_counts(payloads_df, to_record_batch, "key long, total long")


def fetch_sorted(pairs_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect a 64-bit key column and a value column to the driver, sorted by unsigned key."""
    keys, values = (column.to_numpy() for column in pairs_df.toArrow().columns)
    order = np.argsort(keys.view(np.uint64))
    return keys.view(np.uint64)[order], values[order]


def collect_top_keys(totals: DataFrame, per_group: int) -> Counts:
    """Collect each group's ``per_group`` most frequent keys from ``key_totals`` with their counts, sorted by key.

    Keys tied across the cutoff are all excluded, so the result does not depend on partitioning.
    """
    with scratch_scope():
        totals = totals.withColumn("group", shiftrightunsigned("key", GROUP_SHIFT))
        cutoffs_df = (
            totals.groupBy("group", "total")
            .count()
            .withColumn(
                "rank",
                F.sum("count").over(Window.partitionBy("group").orderBy(desc("total"))),
            )
            .filter(col("rank") <= per_group)
            .groupBy("group")
            .agg(F.min("total").alias("cut"))
        )
        return fetch_sorted(
            attach(totals, cutoffs_df, ["group"])
            .filter("total >= cut")
            .select("key", "total")
        )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the batches as a tuple. Intended for a few large rows, such as payloads."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _repartition_by_address(payloads_df: DataFrame) -> DataFrame:
    return payloads_df.repartition("address").sortWithinPartitions("address")
