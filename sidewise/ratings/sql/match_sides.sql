-- Two rows for each row of the relation matches that has both scores.
WITH teamed AS (
  SELECT *, list_distinct([red_0_id, red_1_id]) AS red, list_distinct([blue_0_id, blue_1_id]) AS blue
  FROM matches WHERE red_score IS NOT NULL AND blue_score IS NOT NULL)
SELECT *, 'red' AS color, red AS teams, blue AS opponents, red_score AS score, blue_score AS opponent_score FROM teamed
UNION ALL
SELECT *, 'blue', blue, red, blue_score, red_score FROM teamed
