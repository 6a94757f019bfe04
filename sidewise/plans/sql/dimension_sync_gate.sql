WITH listing AS (SELECT count(*) AS upstream_count FROM {{listed_events}})
SELECT *, stored_count IS DISTINCT FROM upstream_count AS needs_sync
FROM (
  SELECT unnest(['missing', 'current', 'fresh']) AS store_state,
    unnest([NULL, (SELECT count(*) FROM stored_events), upstream_count]) AS stored_count, upstream_count
  FROM listing)
