WITH ratings AS (WITH matches AS (SELECT * FROM stored_matches WHERE scored) SELECT * FROM {{ratings_by_event}}),
unplayed AS (SELECT * FROM stored_matches WHERE event_id IS NOT NULL AND scored IS NOT TRUE),
seated AS (
  SELECT DISTINCT id, event_id, unnest(['red', 'red', 'blue', 'blue']) AS color,
    unnest([red_0_id, red_1_id, blue_0_id, blue_1_id]) AS team_id
  FROM unplayed),
sums AS (
  SELECT id, color, sum(opr) AS forecast FROM seated LEFT JOIN ratings USING (event_id, team_id)
  GROUP BY ALL HAVING count(opr) = count(team_id))
SELECT u.id AS match_id, event_id, r.forecast AS red_forecast, b.forecast AS blue_forecast,
  CASE WHEN r.forecast - b.forecast > 0.001 THEN 'red' WHEN b.forecast - r.forecast > 0.001 THEN 'blue'
       WHEN r.forecast + b.forecast IS NOT NULL THEN 'even' END AS favorite
FROM unplayed u
LEFT JOIN sums r ON r.id = u.id AND r.color = 'red'
LEFT JOIN sums b ON b.id = u.id AND b.color = 'blue'
