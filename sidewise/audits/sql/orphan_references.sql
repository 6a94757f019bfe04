WITH mentions AS (
  SELECT 'event' AS kind, event_id AS missing_id, id AS match_id, NULL AS ranking_id FROM stored_matches
  UNION ALL SELECT 'event', event_id, NULL, id FROM stored_rankings
  UNION ALL SELECT 'team', unnest([red_0_id, red_1_id, blue_0_id, blue_1_id]), id, NULL FROM stored_matches
  UNION ALL SELECT 'team', team_id, NULL, id FROM stored_rankings),
known AS (SELECT 'event' AS kind, id AS missing_id FROM stored_events UNION ALL SELECT 'team', id FROM stored_teams)
SELECT kind, missing_id, count(DISTINCT match_id) AS match_rows, count(ranking_id) AS ranking_rows
FROM mentions ANTI JOIN known USING (kind, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
