WITH requests AS (
  SELECT request_id, 'https://results.league.example/v1/teams?event[]=' || array_to_string(ids, '&event[]=')
    || '&grade[]=High+School&per_page=250&page=1' AS url
  FROM {{requested_groups}})
SELECT id, record ->> 'number' AS number, record ->> 'team_name' AS team_name, record ->> 'robot_name' AS robot_name,
  record ->> 'organization' AS organization, (record ->> 'registered')::BOOLEAN AS registered,
  record ->> 'grade' AS grade, record ->> '$.location.region' AS region, record ->> '$.location.postcode' AS postcode,
  record ->> '$.location.city' AS city, (record ->> '$.program.id')::BIGINT AS program_id,
  count(DISTINCT request_id) OVER (PARTITION BY id) AS listings
FROM {{listed_records}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY request_id DESC, page_no DESC, position DESC) = 1
