WITH elements AS (SELECT * FROM {{page_elements}} WHERE resource = 'matches'),
batch AS (
  SELECT * EXCLUDE (response_id, position) FROM {{page_matches}} WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id DESC, position DESC) = 1)
SELECT * FROM batch UNION ALL SELECT * FROM {{matches_table}} ANTI JOIN batch USING (id)
