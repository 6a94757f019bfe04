SELECT * REPLACE (CASE WHEN size < 0 THEN 0 ELSE size END AS size)
FROM (
  SELECT ranking_id, unnest(['points_vs_rank', 'points_vs_opr', 'rank_vs_opr']) AS series, event_id, team_id,
    team_name AS label, unnest([average_points, average_points, rank]) AS x, unnest([rank, opr, opr]) AS y,
    unnest([average_points, opr, opr]) AS size
  FROM {{event_summary}})
