-- For each url, the try after which a fetcher stops: a good page, a refusal or the third. A timeout may have no row.
SELECT DISTINCT ON (url) url, status, page, json_array_length(page, '$.data')::BIGINT AS records,
  page ->> '$.meta.next_page_url' AS link
FROM (
  SELECT *, CASE WHEN status = 200 THEN try_cast(body AS JSON) END AS parsed,
    CASE WHEN json_type(parsed, '$.data') = 'ARRAY' THEN parsed END AS page
  FROM service_answers WHERE attempt BETWEEN 1 AND 3
  QUALIFY answer_id = max(answer_id) OVER (PARTITION BY url, attempt))
WHERE page IS NOT NULL OR attempt = 3 OR NOT (status IN (200, 429) OR status BETWEEN 500 AND 599)
ORDER BY url, attempt
