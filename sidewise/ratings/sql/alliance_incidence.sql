SELECT id AS match_id, color, unnest(teams) AS team_id, event_id, score, opponent_score,
  score - opponent_score AS margin
FROM {{stored_sides}}
