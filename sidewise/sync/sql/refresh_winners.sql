-- The feed record that a refresh loads for each table and id, given the relation wanted (resource, event_id).
SELECT 'events' AS table_name, id, seq FROM {{current_events}}
WHERE id IN (SELECT event_id FROM wanted WHERE resource = 'events')
UNION ALL
SELECT 'teams', id, seq FROM {{current_teams}}
WHERE grade = 'High School'
  AND id IN (SELECT team_id FROM attendance JOIN wanted USING (event_id) WHERE resource = 'events')
UNION ALL
SELECT resource, id, max(seq)
FROM (
  SELECT 'matches' AS resource, id, seq, req_event_id AS event_id, req_division_id FROM match_feed
  UNION ALL
  SELECT 'rankings', id, seq, req_event_id, req_division_id FROM ranking_feed)
JOIN wanted USING (resource, event_id)
WHERE req_division_id = 1 AND id IS NOT NULL
GROUP BY resource, id
