"""Grouped map for applying a NumPy function to a large number of small groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Takes the rows of one group and returns equal-length result columns keyed by name.
Kernel = Callable[[pa.RecordBatch], dict[str, np.ndarray]]


def map_groups(
    rows: DataFrame, keys: Sequence[str], kernel: Kernel, output: str
) -> DataFrame:
    """Apply ``kernel`` to each group and return the keys plus the columns of the ``output`` DDL schema."""
    return map_colocated_groups(rows.repartition(*keys), keys, kernel, output)


def map_colocated_groups(
    rows: DataFrame, keys: Sequence[str], kernel: Kernel, output: str
) -> DataFrame:
    """Like ``map_groups``, but assume that each group is already in a single partition.

    Sorting lets groups share Arrow batches, whereas ``applyInArrow`` opens a stream per group. For
    groups of around a hundred rows, that overhead outweighs the computation.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            if pending and _continues_group(pending[0], batch, keys):
                pending.append(batch)
                continue
            batch = pa.concat_batches([*pending, batch])
            starts = _group_starts(batch, keys)
            if len(starts) > 1:
                yield _apply_kernel(kernel, batch, keys, starts)
            pending = [batch.slice(starts[-1])]
        if pending:
            batch = pa.concat_batches(pending)
            pending.clear()
            yield _apply_kernel(kernel, batch, keys, np.array([0, batch.num_rows]))

    schema = StructType(
        [*(rows.schema[key] for key in keys), *StructType.fromDDL(output)]
    )
    return rows.sortWithinPartitions(*keys).mapInArrow(process_partition, schema)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows. The columns must hold non-negative integers."""
    return np.flatnonzero(np.diff(columns, prepend=-1).any(axis=0))


def _group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    fields = pa.table(batch.select(keys)).flatten().columns
    codes = [
        field.combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        for field in fields
    ]
    return find_run_starts(*codes)


def _continues_group(
    group: pa.RecordBatch, batch: pa.RecordBatch, keys: Sequence[str]
) -> bool:
    """Return whether a sorted batch belongs entirely to the preceding group.

    Such batches are buffered and concatenated only once, when the group ends.
    """
    boundary_rows = pa.concat_batches(
        [group.slice(0, 1), batch.slice(max(batch.num_rows - 1, 0))]
    )
    return len(_group_starts(boundary_rows, keys)) == 1


def _apply_kernel(
    kernel: Kernel, batch: pa.RecordBatch, keys: Sequence[str], offsets: np.ndarray
) -> pa.RecordBatch:
    results = [
        kernel(batch.slice(start, stop - start))
        for start, stop in zip(offsets, offsets[1:])
    ]
    names = list(results[0])
    key_indices = np.repeat(offsets[:-1], [len(result[names[0]]) for result in results])
    columns = {key: batch[key].take(key_indices) for key in keys}
    return pa.record_batch(
        columns
        | {name: np.concatenate([result[name] for result in results]) for name in names}
    )
