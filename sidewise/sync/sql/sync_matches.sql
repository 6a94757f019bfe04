WITH batch AS (
  SELECT * EXCLUDE (seq) FROM {{flatten_matches}}
  WHERE seq IN (SELECT seq FROM {{incremental_winners}} WHERE table_name = 'matches'))
SELECT * FROM batch UNION ALL SELECT * FROM {{matches_table}} ANTI JOIN batch USING (id)
