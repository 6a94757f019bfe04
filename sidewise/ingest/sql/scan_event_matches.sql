WITH elements AS (
  SELECT * FROM {{page_elements}}
  WHERE response_id IN (
    SELECT max(response_id) FROM api_pages p JOIN api_requests r USING (request_id)
    WHERE r.resource = 'matches' AND division_id = 1 GROUP BY request_id, p.url))
SELECT * FROM {{page_matches}}
