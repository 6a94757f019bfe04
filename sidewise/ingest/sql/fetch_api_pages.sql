WITH answers AS {{settled_answers}},
requests AS (
  SELECT request_id,
    CASE WHEN regexp_matches(url, '[?&]per_page=') THEN regexp_replace(url, '([?&])per_page=[^&]*', '\1per_page=250', 'g')
         ELSE url || if(contains(url, '?'), '&', '?') || 'per_page=250' END AS url
  FROM api_requests)
SELECT request_id, page_no, url, records, outcome,
  CASE WHEN status IS NULL THEN 'timeout' WHEN status <> 200 THEN 'bad_status'
       WHEN records IS NULL THEN 'bad_body' END AS fault
FROM {{whole_chains}}
