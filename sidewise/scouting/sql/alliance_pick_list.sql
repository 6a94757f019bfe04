WITH candidates AS MATERIALIZED (
  SELECT * FROM stored_rankings JOIN {{event_ratings}} USING (event_id, team_id)
  WHERE division_id IS NOT NULL
  QUALIFY id = max(id) OVER (PARTITION BY event_id, division_id, team_id) AND rank >= 9)
SELECT * FROM (
  SELECT event_id, division_id, team_id,
    1 + (SELECT count(*) FROM candidates o
         WHERE o.event_id = c.event_id AND o.division_id = c.division_id AND o.ccwm - c.ccwm > 1e-6) AS pick,
    rank, team_name, opr, dpr, ccwm
  FROM candidates c)
WHERE pick <= 5
