WITH matches AS (
  SELECT event_id, red_score, blue_score, coalesce(COLUMNS('(red|blue)_._id')::VARCHAR, 'vacancy') FROM stored_matches)
SELECT * REPLACE (try_cast(team_id AS BIGINT) AS team_id)
FROM (
  SELECT *, max(opr) FILTER (team_id = 'vacancy') OVER (PARTITION BY event_id) AS vacancy_opr FROM {{ratings_by_event}})
WHERE team_id <> 'vacancy'
