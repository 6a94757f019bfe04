SELECT id AS ranking_id, event_id, division_id, team_id, number, n.team_name, opr, dpr, ccwm,
  r.team_name AS team_name_right, rank, wins, losses, ties, wp, ap, sp, high_score, average_points, total_points
FROM stored_rankings r JOIN {{named_ratings}} n USING (event_id, team_id)
