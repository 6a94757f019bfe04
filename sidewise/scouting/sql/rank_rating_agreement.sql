WITH figures AS (
  SELECT event_id, division_id, count(*) AS ranking_count,
    count(*) >= 3 AND max(average_points) - min(average_points) > 1e-6 AS points_vary,
    count(*) >= 3 AND max(rank) > min(rank) AS ranks_vary,
    count(*) >= 3 AND max(opr) - min(opr) > 1e-6 AS ratings_vary,
    corr(average_points, rank) AS points_rank, corr(average_points, opr) AS points_opr, corr(rank, opr) AS rank_opr
  FROM stored_rankings JOIN {{event_ratings}} USING (event_id, team_id)
  WHERE division_id IS NOT NULL AND rank IS NOT NULL AND average_points IS NOT NULL GROUP BY ALL)
SELECT event_id, division_id, ranking_count,
  CASE WHEN points_vary AND ranks_vary THEN points_rank END AS points_vs_rank,
  CASE WHEN points_vary AND ratings_vary THEN points_opr END AS points_vs_opr,
  CASE WHEN ranks_vary AND ratings_vary THEN rank_opr END AS rank_vs_opr
FROM figures
