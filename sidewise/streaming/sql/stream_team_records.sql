WITH matches AS (SELECT * FROM {{current_matches}} WHERE scored)
SELECT team_id, count(*) FILTER (score > opponent_score) AS wins, count(*) FILTER (score < opponent_score) AS losses,
  count(*) FILTER (score = opponent_score) AS ties,
  sum(score)::BIGINT AS points_for, sum(opponent_score)::BIGINT AS points_against
FROM (SELECT *, unnest(teams) AS team_id FROM {{match_sides}}) GROUP BY team_id
