WITH accepted AS (
  SELECT response_id, resource AS table_name
  FROM {{scan_paginated}} JOIN api_requests USING (request_id)
  WHERE resource IN ('events', 'teams', 'matches', 'rankings')
  QUALIFY NOT bool_or(outcome = 'failed') OVER (PARTITION BY request_id))
SELECT table_name, (record ->> 'id')::BIGINT AS id, response_id, position,
  CASE WHEN table_name IN ('matches', 'rankings') THEN (record ->> '$.event.id')::BIGINT END AS event_id,
  record ->> CASE table_name WHEN 'teams' THEN '$.team_name' WHEN 'rankings' THEN '$.team.name'
    ELSE '$.name' END AS name
FROM {{page_elements}} JOIN accepted USING (response_id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY response_id DESC, position DESC) = 1
