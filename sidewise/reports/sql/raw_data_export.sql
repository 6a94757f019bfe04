WITH exported AS (
  SELECT 'events' AS table_name, id, start, "end" FROM {{events_table}}
  UNION ALL BY NAME SELECT 'matches' AS table_name, id, event_id, started, updated_at FROM {{matches_table}}
  UNION ALL BY NAME SELECT 'rankings' AS table_name, id, event_id FROM stored_rankings)
SELECT table_name, id::VARCHAR AS id_text, event_id::VARCHAR AS event_id_text,
  replace(replace(strftime(COLUMNS('^(start|end|started|updated_at)$'), '%-d %b %Y, %-I:%M %p'),
    'AM', 'am'), 'PM', 'pm')
    AS "\1_text",
  count(*) OVER (PARTITION BY table_name) AS table_rows
FROM exported
