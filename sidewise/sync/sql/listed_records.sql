-- The records with an id on the pages of those rows of the relation requests that the recorded service completes.
WITH answers AS {{settled_answers}},
elements AS (
  SELECT request_id, page_no, unnest(page -> '$.data[*]') AS record, unnest(range(records)) AS position
  FROM (FROM {{whole_chains}} QUALIFY bool_or(outcome = 'complete') OVER (PARTITION BY request_id)))
SELECT *, (record ->> 'id')::BIGINT AS id FROM elements WHERE id IS NOT NULL
