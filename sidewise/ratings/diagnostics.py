"""Rating diagnostics: goodness of fit, standard errors and identifiability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    least,
    lit,
    size,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from sidewise.functions.alliances import match_team_ids
from sidewise.operators.colocation import run_colocated
from sidewise.operators.components import connected_components
from sidewise.operators.concurrency import run_concurrently
from sidewise.operators.scratch import materialize
from sidewise.operators.skew import lookup_join
from sidewise.operators.variances import (
    find_partner_components,
    compute_variance_factors,
)
from sidewise.ratings.power import rate_events
from sidewise.ratings.sides import (
    SLOT_ID_COLUMNS,
    filter_event_matches,
    sides,
    sum_over_teams,
    filter_scored_matches,
)


def compute_fit_quality(matches: DataFrame) -> DataFrame:
    """Compute ``rmse``, ``mae`` and ``r_squared`` for the fit of each event's offensive ratings to its scores."""
    ratings = materialize(rate_events(matches))
    mse = avg(col("residual") ** 2)
    fit_metrics = _aggregate_residuals(
        matches,
        ratings,
        count("*").alias("sides"),
        sqrt(mse).alias("rmse"),
        avg(F.abs("residual")).alias("mae"),
        when(
            F.max("score") > F.min("score"), 1 - try_divide(mse, var_pop("score"))
        ).alias("r_squared"),
    )
    team_counts = ratings.groupBy("event_id").agg(count("*").alias("teams"))
    return fit_metrics.join(team_counts, "event_id").select(
        "event_id", "sides", "teams", "rmse", "mae", "r_squared"
    )


def compute_standard_errors(matches: DataFrame, method: str = "sampled") -> DataFrame:
    """Compute each event rating's ``std_error``, which is null if the event has no residual degrees of freedom.

    The same ``method`` (see ``variances``) is used for every event.
    """
    ratings, variance_factors = run_concurrently(
        matches.sparkSession,
        lambda: materialize(rate_events(matches)),
        lambda: compute_variance_factors(
            _build_equations(matches), ["event_id"], "teams", method
        ),
    )
    variance_factors = variance_factors.withColumnRenamed("member", "team_id")
    residual_stats = _aggregate_residuals(
        matches,
        ratings,
        count("*").alias("sides"),
        F.sum(col("residual") ** 2).alias("squares"),
    )
    degrees_of_freedom = col("sides") - col("matrix_rank")
    return lookup_join(
        ratings.join(variance_factors, ["event_id", "team_id"]),
        residual_stats,
        ["event_id"],
    ).select(
        "event_id",
        "team_id",
        degrees_of_freedom.alias("degrees_of_freedom"),
        "opr",
        sqrt(try_divide("squares", degrees_of_freedom) * col("variance_factor")).alias(
            "std_error"
        ),
    )


def check_identifiability(matches: DataFrame) -> DataFrame:
    """Return each team's component in its event's partner graph and whether its rating is uniquely ``determined``."""
    return find_partner_components(
        _build_equations(matches), ["event_id"], "teams"
    ).selectExpr(
        "event_id",
        "node AS team_id",
        "component AS group_id",
        "nodes AS group_teams",
        "odd_cycle AS determined",
    )


def find_comparable_groups(matches: DataFrame) -> DataFrame:
    """Find the connected components of teams linked by matches. Pooled ratings are comparable only within a component."""
    edges = filter_scored_matches(matches).select(
        least(*SLOT_ID_COLUMNS).alias("a"),
        explode(match_team_ids()).alias("b"),
        lit(False).alias("odd"),
    )
    return connected_components(edges).selectExpr(
        "node AS team_id", "component AS component_id", "nodes AS component_teams"
    )


def _build_equations(matches: DataFrame) -> DataFrame:
    return sides(filter_event_matches(matches), "event_id").filter(size("teams") > 0)


def _aggregate_residuals(
    matches: DataFrame, ratings: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Evaluate ``agg_exprs`` over the ``score`` and ``residual`` of each event's sides."""

    def aggregate(
        match_subset: DataFrame, rating_subset: DataFrame, group_keys: list[str]
    ) -> DataFrame:
        equations = sides(match_subset, *group_keys).filter(size("teams") > 0)
        fitted = sum_over_teams(
            equations, col("teams"), rating_subset, group_keys, {"opr": None}
        )
        return (
            fitted.withColumn("residual", col("score") - col("opr"))
            .groupBy(*group_keys)
            .agg(*agg_exprs)
        )

    return run_colocated(
        aggregate, filter_event_matches(matches), ratings, ["event_id"]
    )
