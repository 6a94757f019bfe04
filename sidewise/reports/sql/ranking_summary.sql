SELECT row_number() OVER (ORDER BY sum(wp) DESC NULLS LAST, team_id NULLS LAST, team_name NULLS LAST) AS position,
  team_id, team_name,
  sum(COLUMNS('^(wins|losses|wp|ap|sp)$'))::BIGINT AS "total_\1",
  avg(COLUMNS('^(wins|losses|wp|ap|sp)$')) AS "avg_\1"
FROM stored_rankings GROUP BY team_id, team_name
