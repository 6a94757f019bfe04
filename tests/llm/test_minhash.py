import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from sidewise.llm import queries
from sidewise.llm.frames import MAX_BROADCAST_BYTES_KEY
from sidewise.llm.kernels.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64
from sidewise.llm.kernels.superminhash import FRACTION_BITS, UNSET, compute_signatures
from sidewise.llm.minhash import MinHashSettings, drop_near_duplicates, near_duplicates
from sidewise.llm.recipe import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    generate_unique_text,
    words,
)
from tests.support import collect_sorted_rows, session_settings


def brute_force_clusters(texts, size, threshold):
    def get_shingles(text):
        tokens = words(
            (text or "").translate(
                str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
            )
        )
        return {
            tuple(tokens[pos : pos + size])
            for pos in range(max(len(tokens) - size + 1, 1))
            if tokens
        }

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    min_jaccard = Fraction(str(threshold))
    pairs = combinations(shingle_sets.items(), 2)
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if set_a and len(set_a & set_b) >= min_jaccard * len(set_a | set_b)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in sorted(
            find_connected_components(shingle_sets, edges).items()
        )
    ]


def apply_random_edits(rng, text, num_edits):
    tokens = text.split()
    for pos in rng.sample(range(len(tokens)), num_edits):
        tokens[pos] = f"{rng.getrandbits(32):x}"
    return " ".join(tokens)


@pytest.mark.parametrize(
    "settings",
    [MinHashSettings(), MinHashSettings(3, 0.85, tile_docs=7)],
    ids=["standard", "many tiles"],
)
def test_clusters_match_brute_force(spark, settings):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "two words",
        "TWO\nWORDS",
        "Ä",
        "ä",
    ]
    for seed in range(6):
        texts += [
            apply_random_edits(
                rng, generate_unique_text(seed, 100), rng.choice([1, 1, 2, 2, 3, 6])
            )
            for _ in range(30)
        ]
    texts.append(generate_unique_text(9, 100))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [
        generate_unique_text(10, 60) + " " + generate_unique_text(100 + i, 15)
        for i in range(40)
    ]
    texts += [generate_unique_text(11, 30)] * 100
    rng.shuffle(texts)
    expected = brute_force_clusters(
        dict(enumerate(texts)), settings.shingle_words, settings.threshold
    )
    assert (
        collect_sorted_rows(near_duplicates(documents(spark, texts), settings))
        == expected
    )


def test_near_duplicate_documents_query_matches_brute_force(spark, small_dir):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    assert collect_sorted_rows(
        queries.near_duplicate_documents(spark, small_dir)
    ) == brute_force_clusters(texts, 3, 0.85)


def test_handles_threshold_ties_long_texts_duplicate_rows_and_null_ids_without_broadcast(
    spark,
):
    base_text = generate_unique_text(1, 17)
    long_text = generate_unique_text(2, 200_000)
    rows = [
        (1, base_text),
        (2, f"{base_text} x y z"),
        (3, f"{base_text} p q r s"),
        (4, long_text),
        (5, f"{long_text} end"),
        (None, base_text),
    ]
    docs_df = documents(spark, [*rows, (1, base_text), (6, None), (6, None)])
    with session_settings(
        spark, {MAX_BROADCAST_BYTES_KEY: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        deduplicated_df = drop_near_duplicates(docs_df, MinHashSettings(1, 0.85))
        assert deduplicated_df.columns == docs_df.columns
        assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
            (1,),
            (3,),
            (4,),
            (6,),
            (None,),
        ]


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_early_stopping_gives_same_signatures_as_full_permutations():
    num_slots, set_sizes = 16, [0, 1, 3, 200]
    elements = mix64(np.arange(sum(set_sizes)))
    offsets = lengths_to_offsets(set_sizes)
    expected = np.full((len(set_sizes), num_slots), UNSET)
    for set_index, element in zip(
        np.repeat(np.arange(len(set_sizes)), set_sizes), elements
    ):
        permutation = list(range(num_slots))
        random_values = mix64(
            (element ^ mix64(np.array([7])))
            + np.arange(1, num_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).tolist()
        for rank, random_value in enumerate(random_values):
            high_bits, fraction = divmod(random_value, 1 << FRACTION_BITS)
            swap_index = rank + (high_bits * (num_slots - rank) >> 64 - FRACTION_BITS)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            expected[set_index, permutation[rank]] = min(
                expected[set_index, permutation[rank]],
                (rank << FRACTION_BITS) + fraction,
            )
    np.testing.assert_array_equal(
        compute_signatures(elements, offsets, num_slots, seed=7), expected
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    num_slots, num_trials = 128, 2_000
    unions = mix64(np.arange(40 * num_trials)).reshape(num_trials, 40)
    offsets = 30 * np.arange(num_trials + 1)
    signatures_a, signatures_b = (
        compute_signatures(subsets.ravel(), offsets, num_slots, 0)
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (signatures_a == signatures_b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / num_slots
