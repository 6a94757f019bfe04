"""Materialize intermediate results to shared storage so that they survive executor loss.

Results are stored as Parquet rather than RDD checkpoints, which gives the optimizer accurate sizes
when it chooses a join strategy and lets readers prune columns.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sidewise.files import TempDirectory

_active_scope: ContextVar[list[TempDirectory]] = ContextVar("scratch_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. A local session without one gets a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(
        TempDirectory(spark, Path(tempfile.gettempdir()).as_uri(), "scratch").path
    )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> TempDirectory:
    """Create a folder under the scratch root that lasts until the application or enclosing ``scratch_scope`` ends."""
    folder = TempDirectory(spark, get_scratch_root(spark), purpose)
    _active_scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch folders on exit, so that they don't accumulate in a long-running application."""
    created_folders: list[TempDirectory] = []
    token = _active_scope.set(created_folders)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for folder in created_folders:
            folder.remove()


def _append_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.mode("append").parquet(folder)


class Snapshot:
    """A DataFrame computed once and materialized to scratch storage.

    ``rows`` reads the data back. ``totals`` holds the requested aggregates, observed during the write
    without an extra pass. ``reader`` overrides the session used for reading, and ``write`` overrides the
    default Parquet writer. ``discard`` deletes the files early, for loops that would otherwise fill up storage.
    """

    def __init__(
        self,
        frame: DataFrame,
        *totals: Column,
        reader: SparkSession | None = None,
        write: Callable[[DataFrame, str], None] = _append_parquet,
    ):
        spark = reader or frame.sparkSession
        self._folder = create_scratch_folder(spark, "snapshot")
        observation = Observation()
        observed_df = frame.observe(observation, *totals) if totals else frame
        write(observed_df, self._folder.path)
        self.totals: dict[str, Any] = observation.get if totals else {}
        self.rows: DataFrame = spark.read.schema(frame.schema).parquet(
            self._folder.path
        )

    def discard(self) -> None:
        self._folder.remove()


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once, to reuse it across consumers or truncate a long lineage."""
    return Snapshot(frame).rows
