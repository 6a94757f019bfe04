WITH seated AS (SELECT id, color, score, opponent_score, unnest(teams) AS team_id FROM {{stored_sides}} WHERE scored)
SELECT a.team_id AS team_a, b.team_id AS team_b,
  count(*) FILTER (a.color = b.color) AS together,
  count(*) FILTER (a.color = b.color AND a.score > a.opponent_score) AS together_wins,
  count(*) FILTER (a.color <> b.color) AS against,
  count(*) FILTER (a.score > b.score) AS a_wins,
  count(*) FILTER (a.score < b.score) AS b_wins,
  count(*) FILTER (a.color <> b.color AND a.score = b.score) AS ties,
  sum(a.score - b.score)::BIGINT AS a_margin
FROM seated a JOIN seated b ON a.id = b.id AND a.team_id < b.team_id
GROUP BY ALL
