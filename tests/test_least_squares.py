"""Every solver must match NumPy's pseudo-inverse solution for the dense matrix."""

import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sidewise.operators import least_squares
from sidewise.operators.conjugate_gradient import ConvergenceError
from sidewise.operators.in_task import systems
from tests.support import (
    assert_same_rows,
    build_design_matrix,
    make_df,
    session_settings,
)

SCHEMA = "grp string, teams array<long>, y double"


def make_edge_case_equations():
    """Build a well-connected core with a hub team, a chain, isolated pairs, triples, a singleton and an empty lineup."""
    rng = random.Random(1)
    lineups = (
        [rng.sample(range(12), 2) for _ in range(60)]
        + [[0, partner] for partner in range(1, 40)]
        + [[1, 2]] * 50
    )
    lineups += [[team, team + 1] for team in range(50, 54)] + [
        [team, -team] for team in range(60, 75)
    ]
    lineups += [[80, 81, 82], [81, 82, 83], [3, 84, 85], [2**60], []]
    return [(lineup, float(rng.randint(0, 150))) for lineup in lineups]


def make_single_group_batch(equations):
    rows = [
        {"members": list(teams), "weight": 1.0, "y": float(y)} for teams, y in equations
    ]
    return pa.RecordBatch.from_pylist(rows)


def solve_with_pseudo_inverse(equations, *group_key):
    members, matrix = build_design_matrix([lineup for lineup, _ in equations])
    solution = np.linalg.pinv(matrix, 1e-10) @ [target for _, target in equations]
    return [
        (*group_key, *row)
        for row in zip(members, matrix.sum(axis=0).astype(int), solution)
    ]


@pytest.mark.parametrize(
    "dense_limit", [systems.MAX_DENSE_UNKNOWNS, 0], ids=["dense", "sparse"]
)
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 14), min_size=1, max_size=4), st.integers(-50, 300)
        ),
        min_size=1,
    )
)
def test_in_task_solvers_match_pseudo_inverse(dense_limit, equations):
    batch = make_single_group_batch(equations)
    with mock.patch.object(systems, "MAX_DENSE_UNKNOWNS", dense_limit):
        result = systems.minimum_norm(batch, ["y"])
    np.testing.assert_allclose(
        np.transpose(list(result.values())),
        solve_with_pseudo_inverse(equations),
        atol=1e-7,
    )


@pytest.mark.parametrize("length", [900, 1_200], ids=["dense", "sparse"])
def test_in_task_solvers_match_pseudo_inverse_on_long_chain(length):
    rng = random.Random(2)
    equations = [
        ([team, team + 1], float(rng.randint(0, 150))) for team in range(length)
    ]
    batch = make_single_group_batch(equations)
    expected = [value for _, _, value in solve_with_pseudo_inverse(equations)]
    np.testing.assert_allclose(
        systems.minimum_norm(batch, ["y"])["y"], expected, rtol=1e-9, atol=1e-6
    )


@pytest.mark.parametrize(
    "limit", [1_000, 100, 2], ids=["in tasks", "reduced first", "across tasks"]
)
def test_grouped_systems_match_pseudo_inverse(spark, group_limit, limit):
    groups = {
        "large": make_edge_case_equations(),
        "small": [([1, 2], 30.0)],
        None: make_edge_case_equations()[:80],
    }
    equations_df = make_df(
        spark,
        SCHEMA,
        [(key, *equation) for key, group in groups.items() for equation in group],
    )
    with group_limit(limit):
        solution_df = least_squares.minimum_norm(
            equations_df, ["grp"], "teams", {"value": col("y")}
        )
    assert_same_rows(
        solution_df,
        [
            row
            for key, group in groups.items()
            for row in solve_with_pseudo_inverse(group, key)
        ],
    )


def test_groups_can_span_arrow_batches(spark):
    groups = {f"g{size:02}": make_edge_case_equations()[:size] for size in range(1, 30)}
    equations_df = make_df(
        spark,
        SCHEMA,
        [(key, *equation) for key, group in groups.items() for equation in group],
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        solution_df = least_squares.minimum_norm(
            equations_df, ["grp"], "teams", {"value": col("y")}
        )
        assert_same_rows(
            solution_df,
            [
                row
                for key, group in groups.items()
                for row in solve_with_pseudo_inverse(group, key)
            ],
        )


def test_ridge_matches_closed_form_solution(spark):
    equations = make_edge_case_equations()[:60]
    members, matrix = build_design_matrix([lineup for lineup, _ in equations])
    expected = np.linalg.solve(
        matrix.T @ matrix + 2 * np.eye(len(members)),
        matrix.T @ [y for _, y in equations],
    )
    equations_df = make_df(spark, "teams array<long>, y double", equations)
    solution_df = least_squares.solve_ridge(
        equations_df, "teams", {"value": col("y")}, penalty=2.0, tolerance=1e-8
    )
    assert_same_rows(
        solution_df.select("member", "value"), list(zip(members, expected))
    )


def test_raises_when_solver_does_not_converge(spark):
    equations_df = make_df(
        spark, "teams array<long>, y double", make_edge_case_equations()
    )
    with pytest.raises(ConvergenceError):
        least_squares.minimum_norm(
            equations_df, [], "teams", {"value": col("y")}, max_iterations=1
        )
