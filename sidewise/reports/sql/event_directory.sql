SELECT id, row_number() OVER (ORDER BY start DESC NULLS FIRST, id) AS position, name, start,
  strftime(start, '%m/%d/%Y') || ' ' || name AS label
FROM {{events_table}}
