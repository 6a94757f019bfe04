WITH RECURSIVE answers AS {{last_answers}},
walk AS (
  SELECT request_id, 1::BIGINT AS page_no, url FROM api_requests
  UNION ALL
  SELECT request_id, page_no + 1, link FROM walk JOIN answers USING (request_id, url)
  WHERE link IS NOT NULL AND page_no < 100)
SELECT request_id, page_no, url, response_id, records,
  CASE WHEN records IS NULL THEN 'failed' WHEN link IS NULL THEN 'complete'
       WHEN page_no = 100 THEN 'truncated' ELSE 'more' END AS outcome
FROM walk LEFT JOIN answers USING (request_id, url)
