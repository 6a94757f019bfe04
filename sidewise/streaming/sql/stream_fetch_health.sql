SELECT date_trunc('hour', fetched_at) AS hour_start, resource, count(*) AS responses, count(page) AS good_pages,
  count(*) FILTER (status = 429) AS throttled, responses - good_pages - throttled AS failed,
  coalesce(sum(json_array_length(page, '$.data')), 0)::BIGINT AS records
FROM {{opened_pages}} GROUP BY hour_start, resource
