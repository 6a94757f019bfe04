SELECT id AS event_id,
  date_diff('day', "end"::DATE, DATE '2024-01-15') AS age_days,
  CASE WHEN age_days > 2 THEN 'finished' WHEN age_days < -2 THEN 'future'
       WHEN age_days IS NULL THEN 'unknown' ELSE 'current' END AS phase,
  has_matches,
  has_rankings,
  phase = 'future' OR (phase = 'finished' AND has_matches) AS skip_matches,
  phase = 'future' OR (phase = 'finished' AND has_rankings) AS skip_rankings
FROM (
  SELECT *,
    EXISTS (SELECT 1 FROM stored_matches m WHERE m.event_id = e.id) AS has_matches,
    EXISTS (SELECT 1 FROM stored_rankings r WHERE r.event_id = e.id) AS has_rankings
  FROM {{events_table}} e)
