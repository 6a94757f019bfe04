WITH new_events AS {{sync_events}},
new_teams AS {{sync_teams}},
new_matches AS (SELECT * EXCLUDE (change) FROM {{backfill_matches}}),
new_rankings AS {{sync_rankings}}
FROM (
  WITH stored_events AS (FROM new_events), stored_teams AS (FROM new_teams),
  stored_matches AS (FROM new_matches), stored_rankings AS (FROM new_rankings)
  SELECT ranking_id, event_id, label AS event_label, d.position AS event_position, match_count, s.team_id, number,
    s.team_name, rank, opr, dpr, ccwm, total_wp, t.position AS summary_position
  FROM {{event_summary}} s
  JOIN (SELECT event_id, count(*) AS match_count FROM stored_matches GROUP BY event_id) USING (event_id)
  LEFT JOIN {{event_directory}} d ON d.id = event_id
  JOIN {{ranking_summary}} t ON t.team_id = s.team_id AND t.team_name IS NOT DISTINCT FROM team_name_right)
