-- Current customers per id from good list pages: latest page fetch, then page id, then last position.
WITH pg AS (
  SELECT page_id, resource, fetched_at, http_status, CASE WHEN json_valid(body) THEN body END AS b FROM charge_pages
), ok AS (
  SELECT * FROM pg WHERE http_status = 200 AND b IS NOT NULL AND json_type(b) = 'OBJECT' AND coalesce(json_type(b, '$.data'), '') = 'ARRAY'
), el AS (
  SELECT page_id, resource, fetched_at, i AS position, json_extract(b, '$.has_more') AS hm, json_extract(b, '$.data[' || i || ']') AS e
  FROM ok, unnest(range(CAST(json_array_length(b, '$.data') AS BIGINT))) AS u(i)
)
, c AS (
  SELECT CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') END AS id, to_timestamp(CASE WHEN json_type(e, '$.created') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.created') AS BIGINT) WHEN json_type(e, '$.created') = 'VARCHAR' AND regexp_matches(json_extract_string(e, '$.created'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(e, '$.created')) AS BIGINT) END) AS created, CASE WHEN json_type(e, '$.email') = 'VARCHAR' THEN json_extract_string(e, '$.email') WHEN json_type(e, '$.email') IS NULL OR json_type(e, '$.email') = 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.email') AS VARCHAR) END AS email, CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') WHEN json_type(e, '$.name') IS NULL OR json_type(e, '$.name') = 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.name') AS VARCHAR) END AS name,
    CASE WHEN json_type(e, '$.balance') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.balance') AS BIGINT) WHEN json_type(e, '$.balance') = 'VARCHAR' AND regexp_matches(json_extract_string(e, '$.balance'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(e, '$.balance')) AS BIGINT) END AS balance, CASE WHEN json_type(e, '$.currency') = 'VARCHAR' THEN json_extract_string(e, '$.currency') WHEN json_type(e, '$.currency') IS NULL OR json_type(e, '$.currency') = 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.currency') AS VARCHAR) END AS currency, CASE WHEN json_type(e, '$.delinquent') = 'BOOLEAN' THEN CAST(json_extract(e, '$.delinquent') AS BOOLEAN) END AS delinquent,
    CASE WHEN json_type(e, '$.metadata') IS NULL OR json_type(e, '$.metadata') = 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.metadata') AS VARCHAR) END AS metadata, fetched_at, page_id, position
  FROM el WHERE resource = 'customers'
)
SELECT id, created, email, name, balance, currency, delinquent, metadata
FROM c WHERE id IS NOT NULL AND id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
