WITH metas AS (
  SELECT response_id, (page ->> '$.meta.current_page')::BIGINT AS current_page,
    (page ->> '$.meta.total')::BIGINT AS total
  FROM {{opened_pages}})
SELECT response_id, position, request_id, resource, current_page, total, (record ->> 'id')::BIGINT AS record_id
FROM {{page_elements}} JOIN metas USING (response_id)
