SELECT * EXCLUDE (seq), strftime(start, '%m/%d/%Y') || ' ' || name AS label
FROM {{current_events}}
WHERE id IN (SELECT event_id FROM api_requests)
