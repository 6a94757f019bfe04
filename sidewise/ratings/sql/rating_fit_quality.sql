WITH ratings AS {{event_ratings}},
residuals AS (
  SELECT event_id, score, score - sum(opr) AS residual
  FROM {{alliance_incidence}} JOIN ratings USING (event_id, team_id) GROUP BY event_id, match_id, color, score)
SELECT event_id, count(*) AS sides, teams, sqrt(avg(residual ** 2)) AS rmse, avg(abs(residual)) AS mae,
  CASE WHEN count(DISTINCT score) > 1 THEN 1 - sum(residual ** 2) / (var_pop(score) * count(*)) END AS r_squared
FROM residuals JOIN (SELECT event_id, count(*) AS teams FROM ratings GROUP BY ALL) USING (event_id)
GROUP BY event_id, teams
