-- The feed records that a refresh of the stored tables loads.
WITH wanted AS (
  SELECT resource, event_id FROM {{pending_events}}
  UNION ALL
  SELECT 'events', id FROM {{listed_events}} QUALIFY count(*) OVER () <> (SELECT count(*) FROM stored_events))
SELECT * FROM {{refresh_winners}}
