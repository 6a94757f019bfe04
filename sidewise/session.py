"""Create a SparkSession tuned for this library's jobs, and temporarily override settings on any session."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

ALLOW_DUPLICATE_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_FILE_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON allows duplicate keys in an object; the last value is used.
    ALLOW_DUPLICATE_JSON_KEYS: "true",
    # With wide rows, Spark's default Arrow batch of 10,000 rows is far more than a task processes at once.
    ARROW_BATCH_BYTES: "8m",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each micro-batch merges several tables, generating more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Jobs add no JARs of their own, so streaming queries can share the parent session's compiled classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

_lock = Lock()
_original_conf_values: dict[tuple[SparkSession, str], str | None] = {}
_override_counts: Counter = Counter()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("sidewise").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def borrowed_setting(spark: SparkSession, key: str, value: str) -> Iterator[str | None]:
    """Temporarily override a session config, yielding its original value.

    Overrides are reference-counted, so threads may set the same value concurrently. The last to exit restores the original.
    """
    override_key = (spark, key)
    with _lock:
        if not _override_counts[override_key]:
            _original_conf_values[override_key] = spark.conf.get(key, None)
            spark.conf.set(key, value)
        _override_counts[override_key] += 1
    try:
        yield _original_conf_values[override_key]
    finally:
        with _lock:
            _override_counts[override_key] -= 1
            if not _override_counts[override_key]:
                del _override_counts[override_key]
                if (original_value := _original_conf_values.pop(override_key)) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)
