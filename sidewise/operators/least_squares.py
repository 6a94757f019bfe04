"""Grouped least squares for equations of the form ``sum(member values) = target``.

The strategy depends on group size. Small groups are factorized locally, thousands per task.
Larger groups are first aggregated to their distinct lineups, and any that are still too large
go to a distributed iterative solver. All three strategies produce the same result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, sort_array, struct

from sidewise.operators import conjugate_gradient
from sidewise.operators.in_task import systems
from sidewise.operators.in_task.groups import map_groups
from sidewise.operators.scratch import materialize
from sidewise.operators.skew import dispatch_by_group_size, get_max_group_rows

DEFAULT_TOLERANCE = 1e-9


def minimum_norm(
    equations: DataFrame,
    keys: Sequence[str],
    members_col: str,
    targets: Mapping[str, Column],
    tolerance: float = DEFAULT_TOLERANCE,
    max_iterations: int = conjugate_gradient.MAX_ITERATIONS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Solve each group for every target, with no intercept, weights or regularization.

    ``members_col`` names an array column of distinct, non-null ids; equations without members are
    ignored. If the solution is not unique, the minimum-norm one is returned. The result contains
    ``keys``, ``member``, the number of ``equations`` the member appears in, and one column per target.

    The distributed solver stops when no member's mean residual exceeds ``tolerance``, and raises
    ``ConvergenceError`` if that takes more than ``max_iterations``. For ``sizes``, see ``dispatch_by_group_size``.
    """
    target_names = list(targets)

    def solve_small_groups(small_df: DataFrame) -> DataFrame:
        return _solve_local(
            _to_weighted_equations(small_df, keys, members_col, targets),
            keys,
            target_names,
        )

    def solve_large_groups(large_df: DataFrame) -> DataFrame:
        lineups = _aggregate_lineups(
            _to_weighted_equations(large_df, keys, members_col, targets),
            keys,
            target_names,
        )
        return solve_lineups(lineups, keys, target_names, tolerance, max_iterations)

    return dispatch_by_group_size(
        equations, keys, solve_small_groups, solve_large_groups, sizes=sizes
    )


def solve_lineups(
    lineups: DataFrame,
    keys: Sequence[str],
    targets: Sequence[str],
    tolerance: float = DEFAULT_TOLERANCE,
    max_iterations: int = conjugate_gradient.MAX_ITERATIONS,
) -> DataFrame:
    """Like ``minimum_norm``, for equations already aggregated into ``members``, ``weight`` and target totals."""
    system_keys = ["_system"]
    solver_options = {"tolerance": tolerance, "max_iterations": max_iterations}
    # A task solves its targets sequentially, so each lineup counts as one row per target.
    max_lineups = math.ceil(get_max_group_rows(lineups.sparkSession) / len(targets))

    def solve_free_variables(free_df: DataFrame) -> DataFrame:
        solve_unpreconditioned = partial(
            conjugate_gradient.solve,
            keys=system_keys,
            targets=targets,
            precondition=False,
            **solver_options,
        )
        return dispatch_by_group_size(
            free_df,
            system_keys,
            partial(_solve_local, keys=system_keys, targets=targets),
            solve_unpreconditioned,
            max_lineups,
        )

    def solve_distributed(large_df: DataFrame) -> DataFrame:
        # Pack the keys into a struct for null-safe joins: structs compare equal even when their fields are null.
        keyed_df = large_df.withColumn(
            "_system", struct(*keys) if keys else lit(0)
        ).drop(*keys)
        solution_df = conjugate_gradient.solve_minimum_norm(
            keyed_df,
            system_keys,
            targets,
            solve_free=solve_free_variables,
            **solver_options,
        )
        return solution_df.select(
            *(f"_system.{key}" for key in keys), "member", "equations", *targets
        )

    return dispatch_by_group_size(
        lineups,
        keys,
        partial(_solve_local, keys=keys, targets=targets),
        solve_distributed,
        max_lineups,
    )


def solve_ridge(
    equations: DataFrame,
    members_col: str,
    targets: Mapping[str, Column],
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Solve all equations as a single ridge regression with L2 regularization strength ``penalty``."""
    lineups = _aggregate_lineups(
        _to_weighted_equations(equations, [], members_col, targets), [], list(targets)
    )
    return conjugate_gradient.solve(
        lineups, [], list(targets), tolerance, ridge=penalty
    )


def _to_weighted_equations(
    equations: DataFrame,
    keys: Sequence[str],
    members_col: str,
    targets: Mapping[str, Column],
) -> DataFrame:
    return equations.filter(size(members_col) > 0).select(
        *keys,
        col(members_col).cast("array<bigint>").alias("members"),
        lit(1.0).alias("weight"),
        *(value.cast("double").alias(name) for name, value in targets.items()),
    )


def _aggregate_lineups(
    weighted: DataFrame, keys: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Sum equations that have the same members, which leaves the normal equations unchanged."""
    totals = (F.sum(name).alias(name) for name in ("weight", *targets))
    return materialize(
        weighted.groupBy(*keys, sort_array("members").alias("members")).agg(*totals)
    )


def _solve_local(
    weighted: DataFrame, keys: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    output_schema = ", ".join(
        ["member long", "equations long", *(f"{name} double" for name in targets)]
    )
    return map_groups(
        weighted, keys, partial(systems.minimum_norm, targets=targets), output_schema
    )
