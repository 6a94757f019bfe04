WITH batch AS (
  SELECT * EXCLUDE (seq) FROM {{flatten_events}}
  WHERE seq IN (SELECT seq FROM {{incremental_winners}} WHERE table_name = 'events'))
SELECT * FROM batch UNION ALL SELECT * FROM {{events_table}} ANTI JOIN batch USING (id)
