WITH records AS (
  SELECT response_id, position, unnest(from_json(record, '{
    "id": "BIGINT", "event": {"id": "BIGINT"},
    "alliances": [{"color": "VARCHAR", "score": "BIGINT", "teams": [{"team": {"id": "BIGINT", "name": "VARCHAR"} }]}]
  }'))
  FROM {{page_elements}} WHERE resource = 'matches'),
loaded AS (
  SELECT id, event.id AS event_id, alliances FROM records WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id DESC, position DESC) = 1)
FROM {{seats_after_load}}
