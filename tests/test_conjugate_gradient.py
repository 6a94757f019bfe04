"""Tests for the cost of the distributed conjugate gradient solver: iterations, writes and data sent per step."""

import random

import numpy as np
import pytest

from sidewise.operators import conjugate_gradient
from sidewise.operators.scratch import Snapshot
from tests.support import assert_same_rows, build_design_matrix, make_df


@pytest.fixture(scope="module")
def system(spark):
    """Return a system with a densely connected core and attached chains of varying length, and its unique solution."""
    rng = random.Random(3)
    lineups = {tuple(sorted(rng.sample(range(40), 2))) for _ in range(600)}
    for length in range(5, 35, 3):
        chain = [length, *range(100 * length, 101 * length)]
        lineups |= set(zip(chain, chain[1:]))
    rows = [
        (list(lineup), 1.0, float(rng.randint(0, 150))) for lineup in sorted(lineups)
    ]
    members, matrix = build_design_matrix([row[0] for row in rows])
    solution = np.linalg.lstsq(matrix, [row[2] for row in rows])[0]
    return make_df(spark, "members array<long>, weight double, y double", rows), list(
        zip(members, solution)
    )


def test_chains_converge_quickly_and_message_rounding_preserves_precision(
    system, monkeypatch
):
    snapshot_writes = []
    original_init = Snapshot.__init__
    monkeypatch.setattr(
        Snapshot,
        "__init__",
        lambda *args, **kwargs: snapshot_writes.append(1)
        or original_init(*args, **kwargs),
    )
    monkeypatch.setattr(conjugate_gradient, "_MIN_BLOCK_CELLS", 700)
    lineups_df, expected = system
    solution_df = conjugate_gradient.solve(
        lineups_df, [], ["y"], 1e-10, max_iterations=70
    )
    assert_same_rows(solution_df.select("member", "y"), expected)
    assert len(snapshot_writes) < 8


def test_solver_resumes_from_checkpoint_after_losing_all_cached_blocks(
    system, monkeypatch
):
    original_advance = conjugate_gradient._BlockPartitionedSystem.advance
    steps = []

    def advance_with_cache_loss(block_system, step):
        steps.append(step)
        if len(steps) == 12:
            block_system.matrix.unpersist(blocking=True)
            block_system.state.unpersist(blocking=True)
        return original_advance(block_system, step)

    monkeypatch.setattr(
        conjugate_gradient._BlockPartitionedSystem, "advance", advance_with_cache_loss
    )
    for name, value in {
        "_SAVE_INTERVAL": 9,
        "_ROUNDED_ITERATIONS": 5,
        "_MIN_BLOCK_CELLS": 1_000,
    }.items():
        monkeypatch.setattr(conjugate_gradient, name, value)
    lineups_df, expected = system
    assert_same_rows(
        conjugate_gradient.solve(lineups_df, [], ["y"], 1e-10).select("member", "y"),
        expected,
    )
    assert len(steps) > 12 and steps[0].rounded and not steps[-1].rounded
