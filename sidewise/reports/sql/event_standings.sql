SELECT id AS ranking_id, event_id, row_number() OVER (PARTITION BY event_id ORDER BY rank NULLS FIRST, id) AS position,
  team_name, rank, wins, losses, ties, wp, ap, sp, high_score, average_points, total_points
FROM stored_rankings WHERE event_id IS NOT NULL
