WITH equations AS (
  SELECT [event_id, division_id] AS grp, teams,
    [score, opponent_score, score - opponent_score,
     CASE WHEN score > opponent_score THEN 1 WHEN score = opponent_score THEN 0.5 ELSE 0 END] AS targets
  FROM {{stored_sides}} WHERE round = 2 AND scored AND event_id IS NOT NULL AND division_id IS NOT NULL)
SELECT grp[1] AS event_id, grp[2] AS division_id, team_id, sides, x[1] AS opr, x[2] AS dpr, x[3] AS ccwm,
  x[4] AS win_share
FROM {{minimum_norm}}
