import math

import numpy as np
import pytest

from sidewise.llm.embeddings import EmbeddingSettings, LshTables, near_duplicate_vectors
from tests.llm.corpus import find_connected_components, with_clashing_columns
from tests.support import make_df, collect_sorted_rows


def vectors(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<float>, label int", rows)
    )


def make_vector_at_cosine(rng, unit_vector, cosine):
    orthogonal = rng.normal(size=unit_vector.shape)
    orthogonal -= (orthogonal * unit_vector).sum(axis=-1, keepdims=True) * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=-1, keepdims=True)


def random_unit_vectors(rng, count):
    samples = rng.normal(size=(count, 24))
    return samples / np.linalg.norm(samples, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "tile_rows", [512, 40, 9], ids=["whole labels", "tiles", "coarse tables and tiles"]
)
def test_neighbour_counts_and_clusters_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(3)
    centres = random_unit_vectors(rng, 60)
    points = [
        *centres,
        *make_vector_at_cosine(rng, centres, 0.94),
        *(5 * make_vector_at_cosine(rng, centres, 0.92)),
    ]
    points += [make_vector_at_cosine(rng, centres[0], 0.965) for _ in range(80)] + [
        centres[1]
    ] * 40
    points, labels = np.array(points, np.float32), rng.integers(0, 2, len(points))

    unit_vectors = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(points), dtype=bool)
    )
    components = find_connected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    rows = list(zip(range(len(points)), points.tolist(), labels.tolist()))
    result_df = near_duplicate_vectors(
        vectors(spark, rows), EmbeddingSettings(recall=0.999_999, tile_rows=tile_rows)
    )
    assert collect_sorted_rows(result_df) == [
        (
            vec_id,
            adjacency[vec_id].sum(),
            components[vec_id],
            components[vec_id] == vec_id,
        )
        for vec_id in components
    ]


@pytest.mark.parametrize("rows", [100, 10**9])
def test_lsh_collision_rate_at_threshold_matches_target_recall(rows):
    rng = np.random.default_rng(4)
    tables = LshTables(EmbeddingSettings(recall=0.95), rows)
    unit_vectors = random_unit_vectors(rng, 2_000)
    base_keys, near_keys, far_keys = (
        tables.keys(batch, tables.count)
        for batch in (
            unit_vectors,
            make_vector_at_cosine(rng, unit_vectors, 0.93),
            unit_vectors[::-1],
        )
    )
    assert 0.93 < (base_keys == near_keys).any(axis=1).mean() < 0.97
    assert (base_keys == far_keys).any(axis=1).mean() < 0.01


def test_two_tier_lsh_meets_target_recall_at_threshold(spark):
    rng = np.random.default_rng(5)
    settings = EmbeddingSettings(recall=0.95, tile_rows=100)
    unit_vectors = random_unit_vectors(rng, 1_500)
    points = np.concatenate(
        [unit_vectors, make_vector_at_cosine(rng, unit_vectors, 0.930_1)]
    )
    assert LshTables(settings, len(points), coarse=True).count > 1
    result_df = near_duplicate_vectors(
        vectors(
            spark, [(vec_id, point, 0) for vec_id, point in enumerate(points.tolist())]
        ),
        settings,
    )
    matches = [
        (vec_id % len(unit_vectors), component)
        for vec_id, num_neighbours, component, _ in collect_sorted_rows(result_df)
        if num_neighbours
    ]
    assert 0.93 < len(matches) / len(points) < 0.99 and all(
        base_id == component for base_id, component in matches
    )


def test_coarse_tier_shuffles_small_labels_once_and_huge_labels_far_less_than_single_tier():
    assert LshTables(EmbeddingSettings(), 8_000, coarse=True).count == 1
    coarse_count, single_tier_count = (
        LshTables(EmbeddingSettings(), 10**9, coarse).count for coarse in (True, False)
    )
    assert coarse_count < single_tier_count / 10


def test_cosine_threshold_is_inclusive(spark):
    # The second vector has norm 100, so its cosine similarity to the axis is exactly 0.93.
    axis = [1.0, 0, 0, 0, 0]
    at_threshold = [93.0, 35, 10, 5, 1]
    below_threshold = [93.0, 35, 10, 5, 1.001]
    rows = [(0, axis, 1), (1, at_threshold, 1), (2, axis, 2), (3, below_threshold, 2)]
    assert [
        row[1]
        for row in collect_sorted_rows(near_duplicate_vectors(vectors(spark, rows)))
    ] == [1, 1, 0, 0]


def test_invalid_rows_match_nothing_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (23, [1.0, 0.0], 2),
    ]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1.0, 0.0], 1),
        (31, [3e38, 1e30], 1),
        (31, [3e38, 1e30], 1),
        (None, [1.0, 0.0], 1),
    ]
    expected_duplicates = [
        (30, 2, 30, True),
        (31, 2, 30, False),
        (31, 2, 30, False),
        (None, 0, None, True),
    ]
    assert (
        collect_sorted_rows(near_duplicate_vectors(vectors(spark, rows)))
        == expected_singletons + expected_duplicates
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_vectors(vectors(spark, [])).collect() == []
