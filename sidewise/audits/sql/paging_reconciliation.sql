WITH walked AS (
  SELECT request_id, response_id, records FROM (
    WITH answers AS {{last_answers}}, requests AS (FROM api_requests) FROM {{whole_chains}})
  QUALIFY bool_or(outcome = 'complete') OVER (PARTITION BY request_id)),
tallies AS (
  SELECT request_id, max((page ->> '$.meta.total')::BIGINT) AS announced, sum(records)::BIGINT AS received,
    flatten(list(page ->> '$.data[*].id')) AS ids
  FROM walked JOIN {{opened_pages}} USING (request_id, response_id)
  GROUP BY request_id)
SELECT request_id, announced, received, (list_count(ids) - list_unique(ids))::BIGINT AS repeated,
  announced - received + repeated AS shortfall
FROM tallies
