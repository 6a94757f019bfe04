"""Tests for physical plan properties that determine whether a job scales to a large cluster."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, when

from sidewise.ingest import loading
from sidewise.ingest.batches import get_latest_records
from sidewise.operators.in_task import blocks, graphs, groups, systems
from sidewise.operators.skew import lookup_join, spread
from sidewise.ratings.queries import event_ratings
from sidewise.registry import discover_queries
from sidewise.sources.dataset import Dataset
from sidewise.sources.service import HttpTransport, LiveService
from tests.support import get_executed_plan, session_settings, get_shuffled_columns


def test_event_ratings_push_down_filter_prune_columns_and_shuffle_once(
    spark, messy_dir
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = get_executed_plan(event_ratings(spark, messy_dir, event_id=0))
    assert "EqualTo(event_id,0)" in plan and plan.count("Exchange ") == 1
    assert re.findall(r"(\w+):bigint", re.search(r"ReadSchema: (.*)", plan)[1]) == [
        "event_id",
        "red_score",
        "red_0_id",
        "red_1_id",
        "blue_score",
        "blue_0_id",
        "blue_1_id",
    ]


def test_versions_are_partially_deduplicated_before_shuffle(spark, small_dir):
    plan = get_executed_plan(
        get_latest_records(Dataset(spark, small_dir).feed("matches"))
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "event_directory",
        "ranking_summary",
        "match_schedule",
        "team_pair_records",
        "scan_event_matches",
    ],
)
def test_reports_avoid_python_udfs_single_partitions_and_cross_joins(
    spark, small_dir, name
):
    plan = get_executed_plan(discover_queries()[name](spark, small_dir))
    assert not re.search("Python|InArrow|SinglePartition|Cartesian|NestedLoop", plan)
    assert plan.count("parseJson") <= 1


def test_page_bodies_are_shuffled_only_once(spark, store, small_dir, monkeypatch):
    dataset = Dataset(spark, small_dir)
    captured_dfs = []
    monkeypatch.setattr(
        loading,
        "merge_responses",
        lambda _, responses, shape: captured_dfs.append(responses),
    )
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        loading.load_pages(store, dataset.requests(), dataset.responses())
        for df in (
            *captured_dfs,
            discover_queries()["scan_event_matches"](spark, small_dir),
        ):
            assert sum("body" in columns for columns in get_shuffled_columns(df)) == 1


def test_flatten_matches_shuffles_once(spark, small_dir):
    assert (
        get_executed_plan(
            discover_queries()["flatten_matches"](spark, small_dir)
        ).count("Exchange ")
        == 1
    )


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1_000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1_000,
    }
    skewed_df = spark.range(0, 8_000, 1, 8).withColumn(
        "key", when(col("id") % 4 > 0, 0).otherwise(col("id"))
    )
    with session_settings(spark, settings):
        assert "skew=true" in get_executed_plan(
            lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        )


def test_spread_skips_repartition_when_input_has_enough_partitions(spark):
    df = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism)
    assert spread(df) is df


def test_executor_code_unpickles_without_package_installed(tmp_path):
    executor_code = (
        groups.map_groups,
        systems.minimum_norm,
        graphs.components,
        blocks.IterationStep,
        HttpTransport,
        LiveService,
    )
    unpickle_script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'sidewise' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(executor_code),
        cwd=tmp_path,
        check=True,
    )
