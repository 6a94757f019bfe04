WITH judged AS (
  SELECT l.id AS event_id, skip_matches, skip_rankings,
    CASE WHEN s.event_id IS NULL THEN 'not_stored' WHEN age_days IS NULL THEN 'no_end'
         WHEN age_days BETWEEN -2 AND 2 THEN 'current' ELSE 'no_rows' END AS reason
  FROM {{listed_events}} l LEFT JOIN {{skip_lists}} s ON s.event_id = l.id)
SELECT 'matches' AS resource, event_id, reason FROM judged WHERE skip_matches IS NOT TRUE
UNION ALL
SELECT 'rankings', event_id, reason FROM judged WHERE skip_rankings IS NOT TRUE
