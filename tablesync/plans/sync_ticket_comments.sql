-- Current ticket comments from audit Comment children (latest audit time, then landing row).
WITH a AS (
  SELECT row_id, CASE WHEN json_valid(payload) THEN payload END AS p FROM desk_records WHERE endpoint = 'ticket_events'
), k AS (
  SELECT row_id, CASE WHEN json_type(p, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(p, '$.id') AS BIGINT) WHEN json_type(p, '$.id') = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$.id'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(p, '$.id')) AS BIGINT) END AS audit_id, CASE WHEN json_type(p, '$.ticket_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(p, '$.ticket_id') AS BIGINT) WHEN json_type(p, '$.ticket_id') = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$.ticket_id'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(p, '$.ticket_id')) AS BIGINT) END AS ticket_id, make_timestamp(CAST(CASE WHEN json_type(p, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(p, '$.timestamp') AS DECIMAL(38, 6)) WHEN json_type(p, '$.timestamp') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(p, '$.timestamp')) AS DECIMAL(38, 6)) END * 1000000 AS BIGINT)) AS parent_time,
    CASE WHEN json_type(p, '$.created_at') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(p, '$.created_at')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$') THEN CAST(TRY_CAST(trim(json_extract_string(p, '$.created_at')) AS TIMESTAMPTZ) AS TIMESTAMP) END AS parent_created_at, unnest(CAST(json_extract(p, '$.child_events') AS JSON[])) AS c
  FROM a WHERE p IS NOT NULL AND json_type(p) = 'OBJECT' AND json_type(p, '$.child_events') = 'ARRAY'
)
SELECT CASE WHEN json_type(c, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(c, '$.id') AS BIGINT) WHEN json_type(c, '$.id') = 'VARCHAR' AND regexp_matches(json_extract_string(c, '$.id'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(c, '$.id')) AS BIGINT) END AS id, ticket_id, audit_id, coalesce(CASE WHEN json_type(c, '$.created_at') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(c, '$.created_at')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$') THEN CAST(TRY_CAST(trim(json_extract_string(c, '$.created_at')) AS TIMESTAMPTZ) AS TIMESTAMP) END, parent_created_at) AS created_at,
  CASE WHEN json_type(c, '$.body') = 'VARCHAR' THEN json_extract_string(c, '$.body')
       WHEN json_type(c, '$.body') IS NULL OR json_type(c, '$.body') = 'NULL' THEN NULL ELSE CAST(json_extract(c, '$.body') AS VARCHAR) END AS body,
  CASE WHEN json_type(c, '$.author_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(c, '$.author_id') AS BIGINT) WHEN json_type(c, '$.author_id') = 'VARCHAR' AND regexp_matches(json_extract_string(c, '$.author_id'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(c, '$.author_id')) AS BIGINT) END AS author_id,
  CASE WHEN json_type(c, '$.public') = 'BOOLEAN' THEN CAST(json_extract(c, '$.public') AS BOOLEAN) END AS public
FROM k WHERE json_type(c, '$.event_type') = 'VARCHAR' AND json_extract_string(c, '$.event_type') = 'Comment' AND CASE WHEN json_type(c, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(c, '$.id') AS BIGINT) WHEN json_type(c, '$.id') = 'VARCHAR' AND regexp_matches(json_extract_string(c, '$.id'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(c, '$.id')) AS BIGINT) END IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CASE WHEN json_type(c, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(c, '$.id') AS BIGINT) WHEN json_type(c, '$.id') = 'VARCHAR' AND regexp_matches(json_extract_string(c, '$.id'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(c, '$.id')) AS BIGINT) END ORDER BY parent_time DESC NULLS LAST, row_id DESC) = 1
