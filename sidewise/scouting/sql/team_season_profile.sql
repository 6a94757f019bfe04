WITH ranked AS (
  SELECT * FROM stored_rankings WHERE team_id IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY event_id, team_id))
SELECT season_id, team_id, number, count(opr) AS rated_events, count(ranked.id) AS ranked_events,
  avg(opr) AS avg_opr, max(opr) AS best_opr, avg(ccwm) AS avg_ccwm, min(rank) AS best_rank,
  sum(wins)::BIGINT AS wins, sum(losses)::BIGINT AS losses, sum(ties)::BIGINT AS ties
FROM {{event_ratings}} FULL JOIN ranked USING (event_id, team_id)
JOIN stored_events e ON e.id = event_id
LEFT JOIN stored_teams t ON t.id = team_id
WHERE season_id IS NOT NULL
GROUP BY season_id, team_id, number
