WITH numbered AS (
  SELECT *, count(*) OVER (PARTITION BY event_id) // 2 AS length,
    dense_rank() OVER (PARTITION BY event_id ORDER BY round NULLS FIRST, matchnum NULLS FIRST, id) AS turn
  FROM {{stored_sides}} WHERE event_id IS NOT NULL),
equations AS (
  SELECT [event_id, quarter, ceil(length * quarter / 4)::BIGINT] AS grp, teams,
    [score, score - opponent_score] AS targets
  FROM (SELECT *, unnest([1, 2, 3, 4]) AS quarter FROM numbered) WHERE turn <= grp[3])
SELECT grp[1] AS event_id, grp[2] AS quarter, team_id, grp[3] AS matches_used, x[1] AS opr, x[2] AS ccwm
FROM {{minimum_norm}}
