WITH winners AS (
  SELECT max(seq) AS seq, arg_max(req_event_id, seq) AS req_event_id FROM match_feed
  WHERE id IS NOT NULL AND req_event_id IN (SELECT event_id FROM {{skip_lists}} WHERE age_days > 2 AND has_matches)
  GROUP BY id)
SELECT f.id AS match_id, req_event_id AS event_id, CASE WHEN s.id IS NULL THEN 'missing' ELSE 'changed' END AS kind,
  s.red_score AS stored_red_score, s.blue_score AS stored_blue_score, f.red_score, f.blue_score
FROM {{flatten_matches}} f JOIN winners USING (seq) LEFT JOIN stored_matches s ON s.id = f.id
WHERE s.id IS NULL
  OR [f.red_score, f.blue_score, f.red_0_id, f.red_1_id, f.blue_0_id, f.blue_1_id]
    IS DISTINCT FROM [s.red_score, s.blue_score, s.red_0_id, s.red_1_id, s.blue_0_id, s.blue_1_id]
