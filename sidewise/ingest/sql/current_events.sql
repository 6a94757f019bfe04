-- The last fetched version of each event, flat.
SELECT * FROM {{flatten_events}} WHERE seq IN (SELECT max(seq) FROM event_feed WHERE id IS NOT NULL GROUP BY id)
