WITH thirds AS (
  SELECT match_id AS id, color, team_id, team_name FROM {{alliance_slots}}
  WHERE slot = 2
  QUALIFY alliance_pos = max(alliance_pos) OVER (PARTITION BY match_id, color)),
batch AS (
  SELECT m.*, r.team_id AS red_2_id, r.team_name AS red_2_name, b.team_id AS blue_2_id, b.team_name AS blue_2_name
  FROM {{current_matches}} m
  LEFT JOIN thirds r ON r.id = m.id AND r.color = 'red'
  LEFT JOIN thirds b ON b.id = m.id AND b.color = 'blue')
SELECT * FROM batch UNION ALL BY NAME SELECT * FROM {{matches_table}} ANTI JOIN batch USING (id)
