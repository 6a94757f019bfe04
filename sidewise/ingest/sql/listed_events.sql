-- The home region's current events since the standard date.
SELECT * FROM {{current_events}}
WHERE start >= TIMESTAMP '2023-01-01' AND seq IN (SELECT seq FROM event_feed WHERE location.region = 'South Carolina')
