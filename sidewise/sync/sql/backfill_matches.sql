WITH batch AS {{current_matches}},
stored AS {{matches_table}},
unchanged AS (SELECT * FROM batch INTERSECT SELECT * FROM stored)
SELECT *, CASE WHEN id IN (SELECT id FROM unchanged) THEN 'same'
               WHEN id IN (SELECT id FROM stored) THEN 'updated' ELSE 'inserted' END AS change
FROM batch
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN batch USING (id)
