WITH marked AS (
  SELECT id, seq, fetched_at, scored, red_score, blue_score,
    [scored::INT, red_score, blue_score] IS DISTINCT FROM
      lag([scored::INT, red_score, blue_score]) OVER (PARTITION BY id ORDER BY seq) AS is_new
  FROM {{flatten_matches}}
  JOIN (SELECT DISTINCT seq, make_timestamp(epoch_us(fetched_at)) AS fetched_at FROM match_feed) USING (seq)
  WHERE id IS NOT NULL),
versions AS (
  SELECT id AS match_id, version, scored, red_score, blue_score, count(*) AS fetches,
    arg_min(fetched_at, seq) AS valid_from
  FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY id ORDER BY seq) AS version FROM marked) GROUP BY ALL)
SELECT *, lead(valid_from) OVER (PARTITION BY match_id ORDER BY version) AS valid_to FROM versions
