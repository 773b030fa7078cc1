-- Hours from creation to the first solved or closed status per ticket, and whether another status followed.
WITH p AS (
  SELECT row_id, fetched_at, CASE WHEN json_valid(payload) THEN payload END AS j FROM desk_records WHERE endpoint = 'tickets'
), t AS (
  SELECT row_id, fetched_at, CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.id') AS BIGINT) WHEN json_type(j, '$.id') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.id'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(j, '$.id')) AS BIGINT) END AS id, CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(j, '$.created_at')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$') THEN CAST(TRY_CAST(trim(json_extract_string(j, '$.created_at')) AS TIMESTAMPTZ) AS TIMESTAMP) END AS created_at, CASE WHEN json_type(j, '$.updated_at') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(j, '$.updated_at')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$') THEN CAST(TRY_CAST(trim(json_extract_string(j, '$.updated_at')) AS TIMESTAMPTZ) AS TIMESTAMP) END AS updated_at,
    CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') WHEN json_type(j, '$.status') IS NULL OR json_type(j, '$.status') = 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.status') AS VARCHAR) END AS status, CASE WHEN json_type(j, '$.priority') = 'VARCHAR' THEN json_extract_string(j, '$.priority') WHEN json_type(j, '$.priority') IS NULL OR json_type(j, '$.priority') = 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.priority') AS VARCHAR) END AS priority, CASE WHEN json_type(j, '$.subject') = 'VARCHAR' THEN json_extract_string(j, '$.subject') WHEN json_type(j, '$.subject') IS NULL OR json_type(j, '$.subject') = 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.subject') AS VARCHAR) END AS subject,
    CASE WHEN json_type(j, '$.requester_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.requester_id') AS BIGINT) WHEN json_type(j, '$.requester_id') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.requester_id'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(j, '$.requester_id')) AS BIGINT) END AS requester_id, CASE WHEN json_type(j, '$.assignee_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.assignee_id') AS BIGINT) WHEN json_type(j, '$.assignee_id') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.assignee_id'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(j, '$.assignee_id')) AS BIGINT) END AS assignee_id,
    CASE WHEN json_type(j, '$.organization_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.organization_id') AS BIGINT) WHEN json_type(j, '$.organization_id') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.organization_id'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(j, '$.organization_id')) AS BIGINT) END AS organization_id, CASE WHEN json_type(j, '$.group_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.group_id') AS BIGINT) WHEN json_type(j, '$.group_id') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.group_id'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(j, '$.group_id')) AS BIGINT) END AS group_id, j
  FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
)
, v AS (
  SELECT id, updated_at, status, priority, assignee_id, group_id FROM t WHERE id IS NOT NULL AND updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY fetched_at DESC, row_id DESC) = 1
), l AS (
  SELECT *, lag(status) OVER w AS ps, lag(priority) OVER w AS pp, lag(assignee_id) OVER w AS pa, lag(group_id) OVER w AS pg,
    row_number() OVER w AS rn
  FROM v WINDOW w AS (PARTITION BY id ORDER BY updated_at)
), k AS (
  SELECT * FROM l WHERE rn = 1 OR status IS DISTINCT FROM ps OR priority IS DISTINCT FROM pp
    OR assignee_id IS DISTINCT FROM pa OR group_id IS DISTINCT FROM pg
),
h AS (
SELECT id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
  lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) IS NULL AS is_current, status, priority, assignee_id, group_id
FROM k

), cur AS (
  SELECT id, created_at FROM t WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, fetched_at DESC, row_id DESC) = 1
), s AS (
  SELECT id, min(valid_from) AS solved_at FROM h WHERE status IN ('solved', 'closed') GROUP BY id
)
SELECT cur.id, cur.created_at, s.solved_at,
  (epoch_us(s.solved_at) - epoch_us(cur.created_at)) / 3600000000.0 AS hours_to_solve,
  coalesce((SELECT bool_or(true) FROM h WHERE h.id = cur.id AND h.status NOT IN ('solved', 'closed') AND h.valid_from > s.solved_at), false) AS reopened
FROM cur LEFT JOIN s USING (id)
