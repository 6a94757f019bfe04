from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from sidewise.llm import counting
from sidewise.llm.kernels.parcels import (
    count_keys,
    gaps,
    pack_arrays,
    pack_counts,
    read_counts,
    unpack_arrays,
)


@given(st.lists(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300)), max_size=3))
def test_delta_encoded_arrays_round_trip_through_packing(columns):
    payload = pack_arrays(*(gaps(np.array(column, np.uint64)) for column in columns))
    assert [np.cumsum(column).tolist() for column in unpack_arrays(payload)] == columns


@given(
    st.lists(
        st.tuples(*[st.integers(0, 2**32 - 1) | st.sampled_from([0, 1, 2**32 - 1])] * 4)
    )
)
def test_wide_keys_are_counted_and_packed_losslessly(ngrams):
    keys, counts = read_counts(
        pack_counts(*count_keys(np.array(ngrams * 2, np.uint32).reshape(-1, 4).T))
    )
    assert list(zip(map(tuple, keys.T.tolist()), counts.tolist())) == sorted(
        Counter(ngrams * 2).items()
    )


def test_collects_top_keys_per_group_and_drops_ties_spanning_the_cutoff(
    spark, monkeypatch
):
    monkeypatch.setattr(counting, "MAX_KEYS_IN_TASK", 2)
    group_offset = 1 << counting.GROUP_SHIFT
    row_keys = list(
        Counter(
            {
                1: 5,
                2: 4,
                3: 3,
                4: 2,
                group_offset + 1: 3,
                group_offset + 2: 1,
                group_offset + 3: 1,
                group_offset + 4: 1,
            }
        ).elements()
    )

    def extract_keys(batches):
        return (
            np.array(row_keys, np.uint64)
            for batch in batches
            for _ in range(batch.num_rows)
        )

    keys, counts = counting.collect_top_keys(
        counting.key_totals(spark.range(10), extract_keys, 200), per_group=3
    )
    assert dict(zip(keys.tolist(), counts.tolist())) == {
        1: 50,
        2: 40,
        3: 30,
        group_offset + 1: 30,
    }


def test_fan_out_limits_payloads_per_task_regardless_of_bucket_count(
    spark, monkeypatch
):
    stage_dfs = []
    original_map_batches = counting.map_batches
    monkeypatch.setattr(counting, "FAN_OUT", 8)
    monkeypatch.setattr(
        counting,
        "map_batches",
        lambda *args: stage_dfs.append(original_map_batches(*args)) or stage_dfs[-1],
    )

    def extract_keys(batches):
        return (np.arange(5_000, dtype=np.uint64) for _ in batches)

    totals_df = counting.key_totals(
        spark.range(0, 3, 1, 3), extract_keys, 500 * counting.OCCURRENCES_PER_ADDRESS
    )
    assert dict(totals_df.collect()) == dict.fromkeys(range(5_000), 3)
    assert [stage_df.count() for stage_df in stage_dfs[:2]] == [3 * 8, 3 * 63]
