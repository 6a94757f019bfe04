"""Tests that approximate queries stay within their error bounds of the exact results."""

import random

import numpy as np
import pytest

from sidewise.operators import variances
from sidewise.operators.variances import compute_variance_factors
from sidewise.ratings import queries
from sidewise.statements import load_statement
from tests.support import (
    assert_same_rows,
    build_design_matrix,
    make_df,
    collect_sorted_rows,
    run_sql,
)

SEASON_MATCHES_SQL = (
    "stored_matches m JOIN stored_events e ON e.id = event_id AND season_id IS NOT NULL"
)


@pytest.fixture(params=["medium_dir", "messy_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_score_quantiles(spark, folder):
    sql = f"""
        SELECT season_id, round, list(score ORDER BY score)
        FROM (SELECT season_id, round, unnest([red_score, blue_score]) AS score FROM {SEASON_MATCHES_SQL} WHERE scored)
        WHERE round IS NOT NULL AND score IS NOT NULL GROUP BY ALL"""
    result = collect_sorted_rows(queries.approx_score_quantiles(spark, folder))
    for row, (*group_key, scores) in zip(
        result, collect_sorted_rows(run_sql(folder, sql)), strict=True
    ):
        assert row[:5] == (*group_key, len(scores), scores[0], scores[-1]) and sorted(
            row[5:]
        ) == list(row[5:])
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), row[5:], strict=True):
            assert value in scores
            assert np.less(scores, value).mean() <= quantile + 0.005
            assert np.less_equal(scores, value).mean() >= quantile - 0.005


def test_active_teams(spark, folder):
    sql = f"""
        WITH periods AS (
          SELECT season_id, unnest([strftime(make_timestamp(epoch_us(started)), '%Y-%m'), 'all']) AS period, m.*
          FROM {SEASON_MATCHES_SQL} WHERE started IS NOT NULL),
        seated AS (
          SELECT *, unnest([red_0_id, red_1_id, blue_0_id, blue_1_id]) AS team,
            unnest([red_1_id, red_0_id, blue_1_id, blue_0_id]) AS partner FROM periods)
        SELECT season_id, period, count(DISTINCT id), count(DISTINCT team),
          count(DISTINCT (team, partner)) FILTER (team < partner)
        FROM seated GROUP BY ALL"""
    result = collect_sorted_rows(queries.approx_active_teams(spark, folder))
    for row, exact_row in zip(
        result, collect_sorted_rows(run_sql(folder, sql)), strict=True
    ):
        assert row[:3] == exact_row[:3] and row[3:] == pytest.approx(
            exact_row[3:], rel=0.05, abs=2
        )


def test_rating_percentiles(spark, folder):
    result = queries.approx_rating_percentiles(spark, folder).toArrow()
    sql = f"""
        SELECT event_id, team_id, season_id, opr FROM ({load_statement("event_ratings")})
        JOIN stored_events ON id = event_id WHERE season_id IS NOT NULL"""
    assert_same_rows(result.drop_columns("percentile"), run_sql(folder, sql))
    for _, season in result.to_pandas().sort_values("opr").groupby("season_id"):
        lower_bound, upper_bound = (
            100 * season.opr.searchsorted(season.opr + offset) / len(season)
            for offset in (-1e-6, 1e-6)
        )
        assert (
            season.percentile.between(lower_bound - 1, upper_bound + 1).all()
            and season.percentile.is_monotonic_increasing
        )


def test_standard_errors(spark, folder):
    sql = f"""
        SELECT event_id, teams, score FROM ({load_statement("stored_sides")})
        WHERE len(teams) > 0 AND event_id IS NOT NULL"""
    expected = []
    for event_id, sides in run_sql(folder, sql).to_pandas().groupby("event_id"):
        team_ids, matrix = build_design_matrix(sides.teams)
        opr, _, rank, _ = np.linalg.lstsq(matrix, sides.score, rcond=1e-10)
        degrees_of_freedom = len(sides) - rank
        residual_sum_of_squares = ((sides.score - matrix @ opr) ** 2).sum()
        variance_factors = np.linalg.pinv(matrix.T @ matrix, 1e-10).diagonal()
        std_errors = (
            np.sqrt(residual_sum_of_squares / degrees_of_freedom * variance_factors)
            if degrees_of_freedom
            else [None] * len(team_ids)
        )
        expected += [
            (event_id, team_id, degrees_of_freedom, *metrics)
            for team_id, *metrics in zip(team_ids, opr, std_errors)
        ]
    assert_same_rows(
        queries.rating_standard_errors(spark, folder, method="exact"), expected
    )

    sampled = queries.rating_standard_errors(spark, folder).toArrow()
    assert_same_rows(sampled.drop_columns("std_error"), [row[:-1] for row in expected])
    std_errors = [
        np.array([row[-1] for row in rows], float)
        for rows in (collect_sorted_rows(sampled), expected)
    ]
    np.testing.assert_allclose(*std_errors, rtol=0.1, atol=1e-6)


@pytest.mark.parametrize("limit", [500_000, 4_000], ids=["in a task", "across tasks"])
def test_large_system_has_sampled_variances_within_tolerance_and_exact_rank(
    spark, monkeypatch, limit
):
    rng = random.Random(5)
    lineups = [sorted(rng.sample(range(400), 2)) for _ in range(2_400)]
    lineups += [[0, leaf_team] for leaf_team in range(400, 420)]
    lineups += [
        [rng.randrange(500, 700), rng.randrange(700, 900)] for _ in range(2_400)
    ]
    lineups += [[team, team + 1] for team in range(1_000, 1_020)] + [
        [team] for team in range(2_000, 2_200)
    ]
    members, matrix = build_design_matrix(lineups)
    normal_matrix = matrix.T @ matrix
    equations_df = make_df(
        spark, "grp int, teams array<long>", [(1, lineup) for lineup in lineups]
    )
    monkeypatch.setattr(variances, "MAX_LINEUPS_IN_TASK", limit)
    result = (
        compute_variance_factors(equations_df, ["grp"], "teams")
        .toPandas()
        .sort_values("member")
    )
    assert list(result.member) == members and set(result.matrix_rank) == {
        np.linalg.matrix_rank(normal_matrix)
    }
    np.testing.assert_allclose(
        result.variance_factor**0.5,
        np.linalg.pinv(normal_matrix, 1e-10).diagonal() ** 0.5,
        rtol=0.1,
    )
    assert len(members) > 1_000
    with pytest.raises(Exception, match="not settled within 32 samples"):
        compute_variance_factors(
            equations_df, ["grp"], "teams", max_samples=32
        ).collect()
    with pytest.raises(ValueError, match="too many members"):
        compute_variance_factors(equations_df, ["grp"], "teams", method="exact")
