-- Each request's last response for each url, with its number of records and its link if it is a good page.
SELECT request_id, url, response_id, json_array_length(page, '$.data')::BIGINT AS records,
  page ->> '$.meta.next_page_url' AS link
FROM {{opened_pages}}
QUALIFY response_id = max(response_id) OVER (PARTITION BY request_id, url)
