WITH totals AS (
  SELECT season_id, lower(trim(t.organization, ' ')) AS organization,
    count(DISTINCT team_id) AS team_count, count(DISTINCT event_id) AS event_count,
    sum(coalesce(wins, 0))::BIGINT AS total_wins, sum(coalesce(wp, 0))::BIGINT AS total_wp
  FROM stored_rankings JOIN stored_events e ON e.id = event_id JOIN stored_teams t ON t.id = team_id
  WHERE season_id IS NOT NULL GROUP BY ALL)
SELECT season_id, organization, rank() OVER (PARTITION BY season_id ORDER BY total_wp DESC) AS position,
  team_count, event_count, total_wins, total_wp
FROM totals WHERE organization <> ''
