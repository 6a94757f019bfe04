SELECT m.id IS NOT NULL AS has_data, count(m.id) OVER (PARTITION BY e.id) AS match_count, m.* REPLACE (e.id AS event_id)
FROM stored_events e LEFT JOIN {{matches_table}} m ON m.event_id = e.id
WHERE e.id IN (SELECT event_id FROM api_requests)
