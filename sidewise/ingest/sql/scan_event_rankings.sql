SELECT response_id, position,
  unnest(from_json(record, '{
    "id": "BIGINT", "rank": "BIGINT", "wins": "BIGINT", "losses": "BIGINT", "ties": "BIGINT", "wp": "BIGINT",
    "ap": "BIGINT", "sp": "BIGINT", "high_score": "BIGINT", "average_points": "DOUBLE", "total_points": "BIGINT"
  }')),
  (record ->> '$.event.id')::BIGINT AS event_id, record ->> '$.event.name' AS event_name,
  record ->> '$.event.code' AS event_code, (record ->> '$.division.id')::BIGINT AS division_id,
  (record ->> '$.team.id')::BIGINT AS team_id, record ->> '$.team.name' AS team_name,
    record ->> '$.team.code' AS team_code
FROM {{page_elements}}
WHERE response_id IN (
  SELECT max(response_id) FROM api_pages p JOIN api_requests r USING (request_id)
  WHERE r.resource = 'rankings' AND division_id = 1 GROUP BY request_id, p.url)
