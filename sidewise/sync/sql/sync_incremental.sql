WITH stored AS (
  SELECT 'events' AS table_name, id FROM stored_events
  UNION ALL SELECT 'teams', id FROM stored_teams
  UNION ALL SELECT 'matches', id FROM stored_matches
  UNION ALL SELECT 'rankings', id FROM stored_rankings)
SELECT table_name, id,
  CASE WHEN seq IS NULL THEN 'kept' WHEN stored.id IS NULL THEN 'inserted' ELSE 'replaced' END AS action, seq
FROM stored FULL JOIN {{incremental_winners}} USING (table_name, id)
