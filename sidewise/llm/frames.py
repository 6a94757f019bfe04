"""DataFrame helpers shared by the operators, designed to avoid shuffling text and to free scratch data early."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce, wraps
from typing import Generic, ParamSpec, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from sidewise.operators.scratch import (
    Snapshot,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from sidewise.session import ARROW_BATCH_BYTES, SETTINGS, borrowed_setting

MAX_BROADCAST_BYTES_KEY = "spark.sidewise.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 16 << 20

# The Bloom filter is a table of indexed 64-bit words, and each key sets three bits in one word. The
# false positive rate is about 1 in 130 at the minimum load and 1 in 6 at the maximum.
BLOOM_ROW_BYTES = 16
BLOOM_BITS_PER_KEY = 3
MIN_KEYS_PER_WORD, MAX_KEYS_PER_WORD = 4, 16

SHUFFLE_FILE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Arguments = ParamSpec("Arguments")
Value = TypeVar("Value")
BatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]]


class PortableBroadcast(Generic[Value]):
    """A broadcast variable that serializes its value's classes too, so executors don't need the library installed."""

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        """The broadcast value, deserialized once per worker."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the size limit in bytes for broadcasting a result table or a model."""
    return int(
        spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES))
    )


@contextmanager
def frugal_jobs(spark: SparkSession) -> Iterator[None]:
    """Enable per-job shuffle file cleanup and small Arrow batches, for jobs that materialize their results.

    A batch size limit already set on the session takes precedence. The original settings are restored on exit.
    """
    batch_bytes = spark.conf.get(ARROW_BATCH_BYTES, SETTINGS[ARROW_BATCH_BYTES])
    with borrowed_setting(spark, ARROW_BATCH_BYTES, batch_bytes), borrowed_setting(
        spark, SHUFFLE_FILE_CLEANUP_KEY, "true"
    ):
        yield


def trigger_executor_gc(spark: SparkSession) -> None:
    """Trigger JVM garbage collection on the executors, using one task per executor.

    The JVM retains heap memory touched by earlier jobs. The next job's Python workers share the same
    memory limit, and only a garbage collection releases that memory to them.
    """
    num_executors = max(
        len(spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()) - 1, 1
    )
    spark.range(0, num_executors, 1, num_executors).selectExpr(
        "java_method('java.lang.System', 'gc')"
    ).collect()


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan only if it has fewer partitions than there are cores.

    Adaptive plans are left as is: AQE sizes their partitions, and getting the count would run their shuffles twice.
    """
    if rows._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan":
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if rows.rdd.getNumPartitions() < num_cores else rows
    )


def map_batches(rows: DataFrame, function: BatchFunction, schema: str) -> DataFrame:
    """Apply ``mapInArrow`` while keeping off-heap memory usage low and stable.

    Python workers are reused across tasks, so unused Arrow pool memory is released as batches are processed.
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in function(batches):
            yield result
            pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return rows.mapInArrow(process_batches, schema)


def attach(
    wide: DataFrame, narrow: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the ``narrow`` results to the ``wide`` text rows with an inner, left, left semi or left anti join.

    ``narrow`` is materialized and measured first. If it fits in ``spark.sidewise.maxBroadcastBytes``, it is
    broadcast to avoid shuffling text. Otherwise a Bloom filter of its keys is broadcast within the same
    limit, and only the rows that pass it are shuffled. If the filter doesn't fit either, all rows are shuffled.
    """
    keys = list(keys)
    row_bytes = octet_length(to_json(struct("*")))
    snapshot = Snapshot(
        narrow, F.sum(row_bytes).alias("bytes"), F.count("*").alias("rows")
    )
    max_bytes = get_max_broadcast_bytes(wide.sparkSession)
    if (snapshot.totals["bytes"] or 0) <= max_bytes:
        return wide.join(broadcast(snapshot.rows), keys, how)

    num_words = min(
        snapshot.totals["rows"] // MIN_KEYS_PER_WORD + 1, max_bytes // BLOOM_ROW_BYTES
    )
    key_types_match = wide.select(keys).dtypes == narrow.select(keys).dtypes
    if snapshot.totals["rows"] > num_words * MAX_KEYS_PER_WORD or not key_types_match:
        return wide.join(snapshot.rows, keys, how)
    candidates_df, unmatched_df = _split_by_bloom_filter(
        wide, snapshot.rows, keys, num_words
    )
    joined_df = candidates_df.join(snapshot.rows, keys, how)
    return (
        joined_df
        if how in ("inner", "left_semi")
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def _split_by_bloom_filter(
    wide: DataFrame, narrow: DataFrame, keys: Sequence[str], words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``wide`` into rows whose join keys may be in ``narrow`` and rows whose keys definitely are not."""
    key_hash = xxhash64(*keys)
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BLOOM_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), bit) for bit in bit_positions),
    )
    word_index = shiftrightunsigned(key_hash, 6 * BLOOM_BITS_PER_KEY) % words
    bloom_df = broadcast(
        materialize(
            narrow.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
        )
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return wide.join(bloom_df, might_contain, "left_semi"), wide.join(
        bloom_df, might_contain, "left_anti"
    )


def distilled(
    operator: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate an operator to eagerly materialize its narrow result and free its intermediate scratch tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession, "result")
        with scratch_scope(), frugal_jobs(rows.sparkSession):
            result_df = operator(rows, *args, **kwargs)
            result_df.write.mode("append").parquet(folder.path)
        return rows.sparkSession.read.schema(result_df.schema).parquet(folder.path)

    return wrapper


def run_in_waves(
    spark: SparkSession, count: int, wave: Callable[[int], DataFrame]
) -> DataFrame:
    """Compute ``wave(0)`` through ``wave(count - 1)`` sequentially and return the union of their rows.

    Each result is materialized, then its shuffle files and scratch tables are freed. Only one wave's
    intermediate data is on disk at a time, and losing an executor affects only the current wave.
    """
    folder = create_scratch_folder(spark, "waves")
    with frugal_jobs(spark):
        for wave_index in range(count):
            with scratch_scope():
                result_df = wave(wave_index)
                result_df.write.mode("append").parquet(folder.path)
    return spark.read.schema(result_df.schema).parquet(folder.path)


def collect_with_limit(rows: DataFrame, limit: int | None, description: str) -> list:
    """Collect an aggregated table to the driver. Raise instead of truncating if it has more than ``limit`` rows."""
    if limit is None:
        return rows.collect()
    head = rows.limit(limit + 1).collect()
    if len(head) > limit:
        raise ValueError(f"There are more than {limit} {description}")
    return head
