-- Solves the relation equations (grp, teams, targets) by conjugate gradients from zero, which end at the
-- least-squares solution of minimum norm. Gives grp, team_id, sides and a list x with a value per target.
WITH RECURSIVE seats AS (SELECT *, unnest(teams) AS team_id FROM equations),
shared AS MATERIALIZED (
  SELECT grp, team_id, other, count(*) AS times
  FROM (SELECT grp, team_id, unnest(teams) AS other FROM seats) GROUP BY ALL),
totals AS (
  SELECT grp, k, team_id, sum(target)::DOUBLE AS total
  FROM (SELECT grp, team_id, unnest(targets) AS target, generate_subscripts(targets, 1) AS k FROM seats) GROUP BY ALL),
steps AS (
  SELECT grp, k, team_id, 0 AS step, 0::DOUBLE AS x, total AS r, total AS p FROM totals
  UNION ALL (
    WITH unsettled AS (SELECT * FROM steps WHERE step < 5000 QUALIFY sum(r * r) OVER (PARTITION BY grp, k) > 1e-19),
    multiplied AS (
      SELECT u.grp, k, s.team_id, step, sum(times * p) AS q, max(x) FILTER (s.team_id = other) AS own_x,
        max(r) FILTER (s.team_id = other) AS own_r, max(p) FILTER (s.team_id = other) AS own_p
      FROM unsettled u JOIN shared s ON s.grp = u.grp AND s.other = u.team_id GROUP BY ALL),
    moved AS (
      SELECT *, sum(own_r * own_r) OVER system AS old_norm, sum(own_p * q) OVER system AS curvature
      FROM multiplied WINDOW system AS (PARTITION BY grp, k))
    SELECT grp, k, team_id, step + 1, own_x + old_norm / curvature * own_p, new_r,
      new_r + sum(new_r * new_r) OVER (PARTITION BY grp, k) / old_norm * own_p
    FROM (SELECT *, own_r - old_norm / curvature * q AS new_r FROM moved)))
SELECT grp, team_id, times AS sides, list(x ORDER BY k) AS x
FROM (SELECT grp, k, team_id, arg_max(x, step) AS x FROM steps GROUP BY ALL)
JOIN (SELECT * FROM shared WHERE team_id = other) USING (grp, team_id)
GROUP BY ALL
