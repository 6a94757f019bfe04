SELECT team_id, id AS match_id, color, event_id, started, nullif(other, team_id) AS partner_id, score, opponent_score,
  CASE sign(score - opponent_score) WHEN 1 THEN 'win' WHEN -1 THEN 'loss' ELSE 'tie' END AS result,
  row_number() OVER career AS game_no, count(*) FILTER (score > opponent_score) OVER career AS wins_so_far
FROM (SELECT *, unnest(teams) AS team_id, unnest(list_reverse(teams)) AS other FROM {{stored_sides}} WHERE scored)
WINDOW career AS (PARTITION BY team_id ORDER BY started NULLS LAST, id, color)
