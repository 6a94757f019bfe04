WITH counts AS (
  SELECT 'events' AS name, count(*) AS row_count FROM stored_events
  UNION ALL SELECT 'teams', count(*) FROM stored_teams
  UNION ALL SELECT 'matches', count(*) FROM stored_matches
  UNION ALL SELECT 'rankings', count(*) FROM stored_rankings
  UNION ALL SELECT 'awards', NULL)
SELECT name AS table_name, coalesce(ordinal_position, 0)::BIGINT AS ordinal, column_name,
  replace(lower(split_part(data_type, ' ', 1)), 'varchar', 'string') AS column_type,
  column_name IS NOT NULL AS table_exists, row_count
FROM counts LEFT JOIN information_schema.columns c ON c.table_name = 'stored_' || name
