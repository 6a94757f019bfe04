-- The event ratings of the relation matches.
WITH equations AS (
  SELECT event_id AS grp, teams, [score, opponent_score, score - opponent_score] AS targets
  FROM {{match_sides}} WHERE event_id IS NOT NULL)
SELECT grp AS event_id, team_id, x[1] AS opr, x[2] AS dpr, x[3] AS ccwm FROM {{minimum_norm}}
