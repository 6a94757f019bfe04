WITH batch AS (
  SELECT * EXCLUDE (seq) FROM {{flatten_teams}}
  WHERE seq IN (SELECT seq FROM {{incremental_winners}} WHERE table_name = 'teams'))
SELECT * FROM batch UNION ALL SELECT * FROM stored_teams ANTI JOIN batch USING (id)
