SELECT r.id AS ranking_id, event_id, division_id, team_id,
  count(*) FILTER (score > opponent_score) AS counted_wins,
  count(*) FILTER (score < opponent_score) AS counted_losses,
  count(*) FILTER (score = opponent_score) AS counted_ties,
  coalesce(sum(score), 0)::BIGINT AS counted_points,
  (counted_wins = max(wins) AND counted_losses = max(losses) AND counted_ties = max(ties)
    AND counted_points = max(total_points)) IS TRUE AS agrees
FROM stored_rankings r
LEFT JOIN (SELECT *, unnest(teams) AS team_id FROM {{stored_sides}} WHERE round = 2 AND scored)
  USING (event_id, division_id, team_id)
WHERE event_id IS NOT NULL AND division_id IS NOT NULL AND team_id IS NOT NULL
GROUP BY r.id, event_id, division_id, team_id
