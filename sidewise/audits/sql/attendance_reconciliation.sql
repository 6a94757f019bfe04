WITH signed AS (SELECT DISTINCT event_id, team_id, true AS s FROM attendance),
seated AS (
  SELECT DISTINCT event_id, unnest([red_0_id, red_1_id, blue_0_id, blue_1_id]) AS team_id, true AS p
  FROM stored_matches WHERE scored),
placed AS (SELECT DISTINCT event_id, team_id, true AS r FROM stored_rankings)
SELECT event_id, count(s) AS signed_up, count(p) AS played, count(r) AS ranked,
  count(s) FILTER (p IS NULL) AS no_shows, count(p) FILTER (s IS NULL) AS walk_ins,
    count(p) FILTER (r IS NULL) AS unranked
FROM signed FULL JOIN seated USING (event_id, team_id) FULL JOIN placed USING (event_id, team_id)
WHERE event_id IS NOT NULL AND team_id IS NOT NULL
GROUP BY event_id
