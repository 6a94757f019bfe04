SELECT 'events' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
  count(*) FILTER (awards_finalized) AS control_total
FROM {{sync_events}}
UNION ALL
SELECT 'teams', count(*), count(DISTINCT id), count(*) FILTER (registered) FROM {{sync_teams}}
UNION ALL
SELECT 'matches', count(*), count(DISTINCT id), (coalesce(sum(red_score), 0) + coalesce(sum(blue_score), 0))::BIGINT
FROM {{sync_matches}}
UNION ALL
SELECT 'rankings', count(*), count(DISTINCT id), coalesce(sum(wp), 0)::BIGINT FROM {{sync_rankings}}
