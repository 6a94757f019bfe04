-- Each element of the data of each good page.
SELECT * EXCLUDE (page), unnest(page -> '$.data[*]') AS record,
  unnest(range(json_array_length(page, '$.data')::BIGINT)) AS position
FROM {{opened_pages}}
