WITH wanted AS (SELECT unnest(['events', 'matches', 'rankings']) AS resource, id AS event_id FROM {{listed_events}}),
details AS (
  SELECT 'events' AS table_name, seq, NULL::BIGINT AS event_id, name FROM event_feed
  UNION SELECT 'teams', seq, NULL, team_name FROM team_feed
  UNION SELECT 'matches', seq, event.id, name FROM match_feed
  UNION SELECT 'rankings', seq, event.id, team.name FROM ranking_feed)
SELECT table_name, id, seq, event_id, name FROM {{refresh_winners}} JOIN details USING (table_name, seq)
