WITH objects AS (
  SELECT *, count(*) OVER (PARTITION BY resource) AS records FROM {{page_elements}} WHERE json_type(record) = 'OBJECT'),
cells AS (
  SELECT resource, records, fetched_at, field, json_extract(record, '$."' || field || '"') AS value,
    json_type(value) AS json_kind
  FROM (SELECT *, unnest(json_keys(record)) AS field FROM objects)),
kinds AS (
  SELECT *, CASE WHEN json_kind = 'VARCHAR' THEN 'string'
                 WHEN json_kind IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(json_kind)
                 WHEN try_cast(value AS DOUBLE) % 1 = 0 THEN 'integer'
                 WHEN json_kind = 'DOUBLE' THEN 'fraction' END AS kind
  FROM cells)
SELECT resource, field, count(*) AS present, count(*) - count(kind) AS null_values, max(records) - count(*) AS absent,
  coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS value_types, min(fetched_at) AS first_seen
FROM kinds GROUP BY ALL
