SELECT e.id AS event_id,
  count(m.id) AS match_count,
  count(red_score + blue_score) AS matches_with_scores,
  true AS event_complete,
  ongoing IS TRUE OR count(started) > 0 AS teams_complete,
  match_count > 0 AND match_count = matches_with_scores AS matches_complete,
  awards_finalized IS TRUE AS rankings_complete
FROM stored_events e LEFT JOIN stored_matches m ON m.event_id = e.id
GROUP BY e.id, ongoing, awards_finalized
