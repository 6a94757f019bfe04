SELECT id AS match_id, event_id,
  row_number() OVER (PARTITION BY event_id ORDER BY round NULLS FIRST, matchnum NULLS FIRST, id) AS position,
  name, field, red_0_name, red_1_name, red_score, blue_0_name, blue_1_name, blue_score
FROM stored_matches WHERE event_id IS NOT NULL
