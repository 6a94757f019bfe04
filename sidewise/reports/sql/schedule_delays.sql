SELECT event_id, field, count(*) AS timed_matches, count(*) FILTER (delay > 10) AS late_matches,
  avg(delay) AS mean_delay, max(delay) AS worst_delay
FROM (SELECT *, epoch(started - scheduled) / 60 AS delay FROM {{matches_table}})
WHERE event_id IS NOT NULL AND delay IS NOT NULL
GROUP BY ALL
