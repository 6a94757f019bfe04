SELECT req_event_id AS event_id, req_division_id AS division_id, team.id AS team_id, rank, wins, losses, ties, wp,
  make_timestamp(epoch_us(fetched_at)) AS fetched_at, lag(rank) OVER (standing ORDER BY seq) AS previous_rank,
  min(rank) OVER standing AS best_rank, count(*) OVER standing AS fetches
FROM (SELECT DISTINCT * FROM ranking_feed) WHERE team.id IS NOT NULL
WINDOW standing AS (PARTITION BY req_event_id, req_division_id, team.id)
QUALIFY seq = max(seq) OVER standing
