from collections import Counter

import pytest
from pyspark.sql.functions import assert_true, col

from sidewise.llm.frames import (
    MAX_BROADCAST_BYTES_KEY,
    _split_by_bloom_filter,
    attach,
    ensure_min_parallelism,
)
from tests.support import get_executed_plan, make_df, session_settings

JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]
# Each limit forces one join strategy: `findings` is about 8,000 bytes, and its Bloom filter needs about 300.
BROADCAST_LIMITS = {"broadcast": 1 << 20, "bloom filter": 1_000, "shuffle": 0}


def override_broadcast_limit(spark, size):
    return session_settings(
        spark,
        {MAX_BROADCAST_BYTES_KEY: size, "spark.sql.autoBroadcastJoinThreshold": -1},
    )


@pytest.fixture(scope="module")
def texts(spark):
    ids = [*range(-500, 1_500), None, None, 7, 7, 2**63 - 1, -(2**63)]
    return make_df(
        spark, "text string, id long", [(f"text {row_id}", row_id) for row_id in ids]
    )


@pytest.fixture(scope="module")
def findings(spark):
    return make_df(
        spark,
        "id long, finding string",
        [(row_id, "found") for row_id in [*range(-700, 1_400, 7), 7, None]],
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize("way", BROADCAST_LIMITS)
def test_attach_matches_plain_join_for_every_strategy(spark, texts, findings, way, how):
    expected_df = texts.join(findings, ["id"], how)
    with override_broadcast_limit(spark, BROADCAST_LIMITS[way]):
        joined_df = attach(texts, findings, ["id"], how)
        plan = get_executed_plan(joined_df)
        assert joined_df.columns == expected_df.columns and Counter(
            joined_df.collect()
        ) == Counter(expected_df.collect())
    assert ("BroadcastExchange" in plan, "_bits" in plan) == (
        way != "shuffle",
        way == "bloom filter",
    )


def test_bloom_filter_join_handles_mismatched_join_key_types(spark, texts, findings):
    with override_broadcast_limit(spark, BROADCAST_LIMITS["bloom filter"]):
        joined_df = attach(
            texts, findings.withColumn("id", col("id").cast("int")), ["id"]
        )
        assert joined_df.count() == texts.join(findings, "id").count()


def test_bloom_filter_has_few_false_positives_and_no_false_negatives(spark):
    candidates_df, unmatched_df = _split_by_bloom_filter(
        spark.range(100_000), spark.range(4_000), ["id"], words=1_000
    )
    assert 4_000 <= candidates_df.count() < 5_500
    assert (
        unmatched_df.filter("id < 4000").isEmpty()
        and candidates_df.count() + unmatched_df.count() == 100_000
    )


def test_ensure_min_parallelism_does_not_trigger_upstream_shuffle(spark):
    failing_df = (
        spark.range(10)
        .select(assert_true(col("id") < 0).cast("long").alias("id"))
        .repartition(2)
    )
    assert ensure_min_parallelism(failing_df) is failing_df
    repartitioned_df = ensure_min_parallelism(spark.range(10, numPartitions=1))
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )
