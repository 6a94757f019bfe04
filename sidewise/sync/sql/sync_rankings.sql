WITH batch AS (
  SELECT * EXCLUDE (seq) FROM {{flatten_rankings}}
  WHERE seq IN (SELECT seq FROM {{incremental_winners}} WHERE table_name = 'rankings'))
SELECT * FROM batch UNION ALL SELECT * FROM stored_rankings ANTI JOIN batch USING (id)
