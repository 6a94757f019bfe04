-- Each response once, with its JSON as page if it is a good one.
SELECT * EXCLUDE (body, parsed) REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
  CASE WHEN json_type(parsed, '$.data') = 'ARRAY' THEN parsed END AS page
FROM (SELECT DISTINCT *, CASE WHEN status = 200 THEN try_cast(body AS JSON) END AS parsed FROM api_pages)
