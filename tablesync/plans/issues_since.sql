-- Issue and pull versions updated at or after 2025-03-01 with state open.
WITH p AS (
  SELECT row_id, owner, repo, CASE WHEN json_valid(payload) THEN payload END AS j FROM code_records WHERE endpoint IN ('issues', 'pulls')
), t AS (
  SELECT row_id, owner, repo, CAST(json_extract(j, '$.id') AS BIGINT) AS id, json_extract_string(j, '$.state') AS state,
    TRY_CAST(json_extract_string(j, '$.updated_at') AS TIMESTAMPTZ) AS updated_at
  FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
)
SELECT row_id, owner, repo, id, state, updated_at FROM t
WHERE updated_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND state = 'open'
