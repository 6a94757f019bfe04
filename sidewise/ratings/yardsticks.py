"""Season-wide figures to hold a score or a rating against.

They come from mergeable sketches: a season is a huge group, but only its sketches are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    element_at,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    size,
    when,
    xxhash64,
)

from sidewise.defaults import COLORS
from sidewise.functions.alliances import side_team_ids
from sidewise.functions.times import month_text
from sidewise.operators.scratch import materialize
from sidewise.ratings.power import join_season_id
from sidewise.ratings.sides import SCORE_COLUMNS, SLOT_ID_COLUMNS

# Quantiles are off by at most one part in this many of the rows.
_QUANTILE_ACCURACY = 2_000

# 2**14 registers give a standard error of about 0.8 percent.
_DISTINCT_PRECISION = 14

_PERCENTILE_BANDS = 256


def compute_score_quantiles(
    matches: DataFrame, events: DataFrame, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """The count, the extremes and approximate quantiles of entered scores, per season and match round."""
    entered = join_season_id(
        matches.filter(col("scored") & col("round").isNotNull()), events
    )
    scores = entered.select(
        "season_id", "round", explode(array(*SCORE_COLUMNS)).alias("score")
    ).dropna()
    quantiles = percentile_approx(
        "score", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return scores.groupBy("season_id", "round").agg(
        count("*").alias("score_count"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        *(
            quantiles[index].alias(f"p{percent}")
            for index, percent in enumerate(percents)
        ),
    )


def estimate_activity(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Started matches and estimated distinct teams and partnerships, per month and for 'all' of a season."""

    def partnership(color: str) -> Column:
        teams = side_team_ids(color)
        return when(size(teams) > 1, xxhash64(teams))

    def sketch(columns: Iterable[Column | str]) -> Column:
        return reduce(
            hll_union,
            (hll_sketch_agg(column, _DISTINCT_PRECISION) for column in columns),
        )

    started = join_season_id(matches.filter(col("started").isNotNull()), events)
    monthly = started.groupBy(
        "season_id", month_text(col("started")).alias("month")
    ).agg(
        count("*").alias("match_count"),
        sketch(SLOT_ID_COLUMNS).alias("teams"),
        sketch(map(partnership, COLORS)).alias("partnerships"),
    )
    return (
        monthly.withColumn("period", explode(array("month", lit("all"))))
        .groupBy("season_id", "period")
        .agg(
            F.sum("match_count").alias("match_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("teams", "partnerships")
            ),
        )
    )


def compute_rating_percentiles(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """The approximate ``percentile`` of each event rating among its season's. ``ratings`` is read twice.

    A sketch cuts the season into equally full bands, and each rating finds its band by bisection.
    """
    rated = join_season_id(ratings, events).select(
        "event_id", "team_id", "season_id", "opr"
    )
    shares = expr(
        f"array({', '.join(f'{cut / _PERCENTILE_BANDS}D' for cut in range(1, _PERCENTILE_BANDS))})"
    )
    cuts = rated.groupBy("season_id").agg(
        percentile_approx("opr", shares, _QUANTILE_ACCURACY).alias("cuts")
    )

    # Written down, the cuts are known to be small before the ratings would be shuffled by season.
    placed = rated.join(materialize(cuts), "season_id").withColumn("band", lit(0))
    band = col("band")
    step = _PERCENTILE_BANDS
    while step := step // 2:
        is_above = col("opr") > element_at("cuts", band + step)
        placed = placed.withColumn("band", band + is_above.cast("int") * step)
    return placed.select(
        *rated.columns, (band * 100 / _PERCENTILE_BANDS).alias("percentile")
    )
