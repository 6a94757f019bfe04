from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sidewise import files
from sidewise.operators.concurrency import map_concurrently
from sidewise.operators.scratch import (
    Snapshot,
    materialize,
    scratch_scope,
    get_scratch_root,
)


def make_fake_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_scratch_root_requires_shared_checkpoint_dir():
    assert (
        get_scratch_root(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_cluster_session({}))


def test_snapshot_is_written_under_scratch_root_and_exposes_totals(spark):
    snapshot = Snapshot(spark.range(5), F.sum("id").alias("total"))
    assert snapshot.totals == {"total": 10} and snapshot.rows.count() == 5
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in snapshot.rows.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files_including_from_worker_threads(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_paths = map_concurrently(
            spark, lambda size: materialize(spark.range(size)).inputFiles()[0], [1, 2]
        )
        assert all(files.exists(spark, path) for path in scoped_paths)
    assert not any(files.exists(spark, path) for path in scoped_paths)
    assert unscoped_df.count() == 1
