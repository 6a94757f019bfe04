-- The steps of the relation requests through the relation answers, to the end or to a link back.
WITH RECURSIVE walk AS (
  SELECT request_id, 1::BIGINT AS page_no, url, [url] AS passed FROM requests
  UNION ALL
  SELECT request_id, page_no + 1, link, list_append(passed, link) FROM walk NATURAL JOIN answers
  WHERE NOT list_contains(passed, link))
SELECT * EXCLUDE (passed, link),
  CASE WHEN records IS NULL THEN 'failed' WHEN link IS NULL THEN 'complete'
       WHEN list_contains(passed, link) THEN 'looped' ELSE 'more' END AS outcome
FROM walk NATURAL LEFT JOIN answers
