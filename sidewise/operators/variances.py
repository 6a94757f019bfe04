"""Variance factors: how much noise in a least-squares system's targets propagates to each member's value.

A member's factor is its diagonal entry in the pseudo-inverse of A'A. The 'exact' method factorizes each
system and fails if one is too large. The 'sampled' method scales to any size. It solves for pure-noise
targets until every factor's square root is accurate to within 10%, using the variance-reduced estimator
of Sidén, Lindgren, Bolin and Villani (2018): most of each entry is known in closed form, and only the
contribution of the member's partners is sampled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    signum,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from sidewise.operators import least_squares
from sidewise.operators.components import connected_components
from sidewise.operators.conjugate_gradient import ConvergenceError
from sidewise.operators.in_task import systems
from sidewise.operators.in_task.groups import map_groups
from sidewise.operators.scratch import Snapshot, materialize
from sidewise.operators.skew import (
    dispatch_by_group_size,
    lookup_join,
    get_max_group_rows,
)

MAX_SAMPLES = 2_048
MAX_LINEUPS_IN_TASK = 50_000
_NOISE_TOLERANCE = 1e-4


def compute_variance_factors(
    equations: DataFrame,
    keys: Sequence[str],
    members: str,
    method: str = "sampled",
    max_samples: int = MAX_SAMPLES,
) -> DataFrame:
    """Return ``keys``, ``member``, its ``variance_factor`` and the exact ``matrix_rank`` of its group.

    ``members`` names an array column of one or two distinct ids in ascending order. Keys must not be null.
    The same ``method`` is used for all groups. Sampling fails if it does not converge within ``max_samples``.
    """
    if method not in ("exact", "sampled"):
        raise ValueError("The method must be 'exact' or 'sampled'")
    lineups = materialize(
        equations.groupBy(*keys, col(members).alias("members")).agg(
            count("*").cast("double").alias("weight")
        )
    )
    output_schema = "member long, variance_factor double, matrix_rank long"
    if method == "sampled":
        kernel = partial(systems.sampled_variances, max_samples=max_samples)
        sample_local = partial(
            map_groups, keys=keys, kernel=kernel, output=output_schema
        )
        sample_distributed = partial(
            _sample_variances_distributed, keys=keys, max_samples=max_samples
        )
        limit = min(MAX_LINEUPS_IN_TASK, get_max_group_rows(equations.sparkSession))
        return dispatch_by_group_size(
            lineups, keys, sample_local, sample_distributed, limit
        )

    member_counts_df = (
        lineups.select(*keys, explode("members")).distinct().groupBy(*keys).count()
    )
    if oversized_group := member_counts_df.filter(
        col("count") > systems.MAX_DENSE_UNKNOWNS
    ).first():
        raise ValueError(
            f"{oversized_group} has too many members for the method 'exact'; use 'sampled'"
        )
    return map_groups(lineups, keys, systems.exact_variances, output_schema)


def find_partner_components(
    lineups: DataFrame, keys: Sequence[str], members: str
) -> DataFrame:
    """Find the connected components of the partner graph, where a single-member equation is a self-loop.

    A component with no odd cycle is bipartite. Adding a constant to one side and subtracting it from
    the other leaves every sum unchanged, so each such component reduces the matrix rank by one.
    """
    edges_df = lineups.select(
        *keys,
        array_min(members).alias("a"),
        array_max(members).alias("b"),
        lit(True).alias("odd"),
    )
    return connected_components(edges_df, keys)


def _sample_variances_distributed(
    lineups: DataFrame, keys: Sequence[str], max_samples: int
) -> DataFrame:
    components_df = materialize(
        find_partner_components(lineups, keys, "members").withColumnRenamed(
            "node", "member"
        )
    )
    is_bipartite_root = ~col("odd_cycle") & (col("member") == col("component"))
    ranks_df = components_df.groupBy(*keys).agg(
        count_if(~is_bipartite_root).alias("matrix_rank")
    )

    member_keys = [*keys, "member"]
    determined_fraction = when(col("odd_cycle"), 1.0).otherwise(1 - 1 / col("nodes"))
    running_totals_df = components_df.select(
        *member_keys, determined_fraction.alias("share"), lit(0.0).alias("squares")
    )
    for num_samples in range(systems.MIN_SAMPLES, max_samples + 1, systems.MIN_SAMPLES):
        sampled_term = col("squares") / num_samples
        factor = (2 * col("share") - 1) / col("equations") + sampled_term
        snapshot = Snapshot(
            running_totals_df.join(
                _sample_squared_errors(lineups, keys, seed=num_samples), member_keys
            ).selectExpr(
                *member_keys, "share", "equations", "squares + new_squares AS squares"
            ),
            F.max(try_divide(sampled_term, factor)).alias("sampled_share"),
        )
        if num_samples >= systems.required_sample_count(
            snapshot.totals["sampled_share"] or 0.0
        ):
            return lookup_join(
                snapshot.rows.select(*member_keys, factor.alias("variance_factor")),
                ranks_df,
                keys,
            )
        running_totals_df = snapshot.rows.drop("equations")
    raise ConvergenceError(f"Variances have not settled within {max_samples} samples")


def _sample_squared_errors(
    lineups: DataFrame, keys: Sequence[str], seed: int
) -> DataFrame:
    """Solve for unit-variance noise and sum the squared differences between each member's value and mean target."""
    noise_cols = [f"noise{sample}" for sample in range(systems.MIN_SAMPLES)]

    def generate_noise(name: str) -> Column:
        return signum(xxhash64(lit(f"{seed} {name}"), "members")) * sqrt("weight")

    noise_df = materialize(
        lineups.select(
            *keys,
            "members",
            "weight",
            *(generate_noise(name).alias(name) for name in noise_cols),
        )
    )
    member_means_df = (
        noise_df.withColumn("member", explode("members"))
        .groupBy(*keys, "member")
        .agg(*(expr(f"sum({name}) / sum(weight) AS own_{name}") for name in noise_cols))
    )
    solution_df = least_squares.solve_lineups(
        noise_df, keys, noise_cols, _NOISE_TOLERANCE
    )
    sum_squares_expr = " + ".join(f"pow({name} - own_{name}, 2)" for name in noise_cols)
    joined_df = solution_df.join(member_means_df, [*keys, "member"])
    return joined_df.selectExpr(
        *keys, "member", "equations", f"{sum_squares_expr} AS new_squares"
    )
