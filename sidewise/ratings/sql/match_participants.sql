SELECT event_id, team_id, count(DISTINCT id) AS match_count
FROM (SELECT id, event_id, unnest([red_0_id, red_1_id, blue_0_id, blue_1_id]) AS team_id FROM stored_matches)
WHERE event_id IS NOT NULL AND team_id IS NOT NULL
GROUP BY ALL
