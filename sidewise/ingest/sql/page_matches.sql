-- The flat form of the page elements in the relation elements, read as matches.
WITH records AS (
  SELECT {'response_id': response_id, 'position': position} AS origin, unnest(from_json(record, '{
    "id": "BIGINT", "round": "BIGINT", "instance": "BIGINT", "matchnum": "BIGINT", "scheduled": "VARCHAR",
    "started": "VARCHAR", "field": "VARCHAR", "scored": "BOOLEAN", "name": "VARCHAR", "updated_at": "VARCHAR",
    "event": {"id": "BIGINT", "code": "VARCHAR"}, "division": {"id": "BIGINT"},
    "alliances": [{"color": "VARCHAR", "score": "BIGINT", "teams": [{"team": {"id": "BIGINT", "name": "VARCHAR"} }]}]
  }'))
  FROM elements)
SELECT origin.response_id, origin.position, * EXCLUDE (origin) FROM {{flat_match_records}}
