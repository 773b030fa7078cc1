-- Current tickets per id: latest updated_at, then fetched_at, then landing row.
WITH p AS (
  SELECT row_id, fetched_at, CASE WHEN json_valid(payload) THEN payload END AS j FROM desk_records WHERE endpoint = 'tickets'
), t AS (
  SELECT row_id, fetched_at, CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.id') AS BIGINT) WHEN json_type(j, '$.id') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.id'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(j, '$.id')) AS BIGINT) END AS id, CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(j, '$.created_at')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$') THEN CAST(TRY_CAST(trim(json_extract_string(j, '$.created_at')) AS TIMESTAMPTZ) AS TIMESTAMP) END AS created_at, CASE WHEN json_type(j, '$.updated_at') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(j, '$.updated_at')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$') THEN CAST(TRY_CAST(trim(json_extract_string(j, '$.updated_at')) AS TIMESTAMPTZ) AS TIMESTAMP) END AS updated_at,
    CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') WHEN json_type(j, '$.status') IS NULL OR json_type(j, '$.status') = 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.status') AS VARCHAR) END AS status, CASE WHEN json_type(j, '$.priority') = 'VARCHAR' THEN json_extract_string(j, '$.priority') WHEN json_type(j, '$.priority') IS NULL OR json_type(j, '$.priority') = 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.priority') AS VARCHAR) END AS priority, CASE WHEN json_type(j, '$.subject') = 'VARCHAR' THEN json_extract_string(j, '$.subject') WHEN json_type(j, '$.subject') IS NULL OR json_type(j, '$.subject') = 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.subject') AS VARCHAR) END AS subject,
    CASE WHEN json_type(j, '$.requester_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.requester_id') AS BIGINT) WHEN json_type(j, '$.requester_id') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.requester_id'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(j, '$.requester_id')) AS BIGINT) END AS requester_id, CASE WHEN json_type(j, '$.assignee_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.assignee_id') AS BIGINT) WHEN json_type(j, '$.assignee_id') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.assignee_id'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(j, '$.assignee_id')) AS BIGINT) END AS assignee_id,
    CASE WHEN json_type(j, '$.organization_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.organization_id') AS BIGINT) WHEN json_type(j, '$.organization_id') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.organization_id'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(j, '$.organization_id')) AS BIGINT) END AS organization_id, CASE WHEN json_type(j, '$.group_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.group_id') AS BIGINT) WHEN json_type(j, '$.group_id') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.group_id'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(j, '$.group_id')) AS BIGINT) END AS group_id, j
  FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
)
SELECT id, created_at, updated_at, status, priority, subject, requester_id, assignee_id, organization_id, group_id,
  CASE WHEN json_type(j, '$.tags') = 'ARRAY' THEN list_transform(CAST(json_extract(j, '$.tags') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') WHEN json_type(x) = 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) WHEN json_type(j, '$.tags') = 'VARCHAR' THEN [json_extract_string(j, '$.tags')] END AS tags, CASE WHEN json_type(j, '$.custom_fields') = 'ARRAY' THEN map_from_entries(list_transform(list_filter(CAST(json_extract(j, '$.custom_fields') AS JSON[]), lambda x: json_type(x, '$.id') IS NOT NULL AND json_type(x, '$.id') <> 'NULL'), lambda x: {'key': CASE WHEN json_type(x, '$.id') = 'VARCHAR' THEN json_extract_string(x, '$.id') ELSE CAST(json_extract(x, '$.id') AS VARCHAR) END, 'value': CASE WHEN json_type(x, '$.value') = 'VARCHAR' THEN json_extract_string(x, '$.value') WHEN json_type(x, '$.value') IS NULL OR json_type(x, '$.value') = 'NULL' THEN NULL ELSE CAST(json_extract(x, '$.value') AS VARCHAR) END})) END AS custom_field_values
FROM t WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, fetched_at DESC, row_id DESC) = 1
