WITH ratings AS MATERIALIZED {{qualifier_ratings_by_division}},
records AS (
  SELECT event_id, division_id, round, instance,
    list_min(teams) AS team_a, nullif(list_max(teams), list_min(teams)) AS team_b,
    count(*) FILTER (score > opponent_score) AS wins, count(*) FILTER (score < opponent_score) AS losses,
    count(*) FILTER (score = opponent_score) AS ties, avg(score) AS mean_score
  FROM {{stored_sides}}
  WHERE scored AND round > 2 AND len(teams) > 0
    AND event_id IS NOT NULL AND division_id IS NOT NULL AND instance IS NOT NULL
  GROUP BY ALL)
SELECT k.*, a.opr + CASE WHEN team_b IS NULL THEN 0 ELSE b.opr END AS expected_score
FROM records k
LEFT JOIN ratings a ON a.event_id = k.event_id AND a.division_id = k.division_id AND a.team_id = team_a
LEFT JOIN ratings b ON b.event_id = k.event_id AND b.division_id = k.division_id AND b.team_id = team_b
