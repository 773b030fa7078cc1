-- One row per record of each good list page, with page and position.
WITH pg AS (
  SELECT page_id, resource, fetched_at, http_status, CASE WHEN json_valid(body) THEN body END AS b FROM charge_pages
), ok AS (
  SELECT * FROM pg WHERE http_status = 200 AND b IS NOT NULL AND json_type(b) = 'OBJECT' AND coalesce(json_type(b, '$.data'), '') = 'ARRAY'
), el AS (
  SELECT page_id, resource, fetched_at, i AS position, json_extract(b, '$.has_more') AS hm, json_extract(b, '$.data[' || i || ']') AS e
  FROM ok, unnest(range(CAST(json_array_length(b, '$.data') AS BIGINT))) AS u(i)
)
SELECT page_id, CAST(position AS INTEGER) AS position, resource, CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') END AS record_id, CASE WHEN json_type(e, '$.object') = 'VARCHAR' THEN json_extract_string(e, '$.object') WHEN json_type(e, '$.object') IS NULL OR json_type(e, '$.object') = 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.object') AS VARCHAR) END AS object,
  CASE WHEN json_type(e, '$.created') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.created') AS BIGINT) WHEN json_type(e, '$.created') = 'VARCHAR' AND regexp_matches(json_extract_string(e, '$.created'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(e, '$.created')) AS BIGINT) END AS created, CAST(hm AS BOOLEAN) AS has_more
FROM el
