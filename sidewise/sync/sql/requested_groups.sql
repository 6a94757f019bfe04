-- The requested events, in the groups that share a request.
SELECT event_id // 250 AS request_id, list_sort(list(DISTINCT event_id)) AS ids
FROM api_requests WHERE event_id IS NOT NULL GROUP BY event_id // 250
