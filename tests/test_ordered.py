"""The window-based and slice-based implementations must both match a pure Python reference."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from sidewise.operators import skew
from sidewise.operators.ordered import rank_descending, add_running_columns
from tests.support import make_df, collect_sorted_rows


def generate_skewed_rows():
    rng = random.Random(3)
    keys = ["hot"] * 4 + [None] * 2 + list("abcdef")
    values = [None, *range(-5, 50)]
    return [
        (seq, rng.choice(keys), None if seq < 80 else rng.choice(values))
        for seq in range(300)
    ]


def reference_window_rows(rows, key_func):
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(key_func(row)), row[0])), key_func
    ):
        group = list(group)
        for index, row in enumerate(group):
            frame_values = [
                value for _, _, value in group[: index + 1] if value is not None
            ]
            lag_2 = group[index - 2][2] if index >= 2 else None
            lead_1 = group[index + 1][2] if index + 1 < len(group) else None
            yield *row, index + 1, sum(frame_values) if frame_values else None, max(
                frame_values, default=None
            ), lag_2, lead_1


def compute_window_rows(spark, keys):
    value = col("value")
    result_df = add_running_columns(
        make_df(spark, "turn long, grp string, value long", generate_skewed_rows()),
        keys,
        ["turn"],
        "number",
        sums={"total": value},
        maxima={"best": value},
        lags={"second_last": (value, 2), "following": (value, -1)},
    )
    return collect_sorted_rows(
        result_df.select(
            "turn",
            "grp",
            "value",
            "number",
            "total",
            "best",
            "second_last",
            "following",
        )
    )


@pytest.mark.parametrize("limit", [1_000, 40], ids=["windows", "windows and slices"])
def test_running_columns_by_group(spark, group_limit, limit):
    with group_limit(limit):
        assert compute_window_rows(spark, ["grp"]) == sorted(
            reference_window_rows(generate_skewed_rows(), lambda row: row[1])
        )


def test_running_columns_without_partition_keys(spark, group_limit):
    with group_limit(1_000):
        assert compute_window_rows(spark, []) == sorted(
            reference_window_rows(generate_skewed_rows(), lambda row: 0)
        )


def test_running_columns_when_skewed_keys_exceed_broadcast_limit(
    spark, group_limit, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 1)
    with group_limit(40):
        assert compute_window_rows(spark, ["grp"]) == sorted(
            reference_window_rows(generate_skewed_rows(), lambda row: row[1])
        )


@pytest.mark.parametrize("limit", [1_000, 10], ids=["windows", "slices"])
@pytest.mark.parametrize("tie", [0, 1.0])
def test_rank_counts_only_values_higher_by_more_than_tie_tolerance(
    spark, group_limit, limit, tie
):
    values = [5.0] * 30 + [5.5, 6.0, 6.5, 7.5, 9.0, 0.0, -1.0, -2.5]
    rows = [(row_id, 1, value) for row_id, value in enumerate(values)]
    with group_limit(limit):
        ranked_df = rank_descending(
            make_df(spark, "id long, grp int, value double", rows),
            ["grp"],
            "value",
            "rank",
            tie,
        )
        assert collect_sorted_rows(ranked_df) == [
            (*row, 1 + sum(other - row[2] > tie for other in values)) for row in rows
        ]
