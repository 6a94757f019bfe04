WITH batch AS {{current_matches}},
touched AS (SELECT event_id FROM batch UNION SELECT event_id FROM stored_matches SEMI JOIN batch USING (id)),
new AS (
  WITH matches AS (SELECT * FROM batch UNION ALL SELECT * FROM {{matches_table}} ANTI JOIN batch USING (id))
  SELECT * FROM {{ratings_by_event}})
SELECT event_id, team_id, old.opr AS opr_before, new.opr, new.dpr, new.ccwm
FROM {{event_ratings}} old FULL JOIN new USING (event_id, team_id)
WHERE event_id IN (SELECT event_id FROM touched)
