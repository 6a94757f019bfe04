WITH equations AS (SELECT 0 AS grp, teams, [score, opponent_score] AS targets FROM {{stored_sides}})
SELECT team_id, sides, x[1] AS opr, x[2] AS dpr, x[1] - x[2] AS ccwm FROM {{minimum_norm}}
