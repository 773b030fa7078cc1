-- The first capped batch (5000 rows) of issue versions per repository, with all boundary ties.
WITH p AS (
  SELECT row_id, owner, repo, CASE WHEN json_valid(payload) THEN payload END AS j FROM code_records WHERE endpoint IN ('issues', 'pulls')
), t AS (
  SELECT row_id, owner, repo, CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.id') AS BIGINT) END AS id,
    TRY_CAST(json_extract_string(j, '$.updated_at') AS TIMESTAMPTZ) AS updated_at
  FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
)
SELECT row_id, owner, repo, id, updated_at FROM (
  SELECT *, rank() OVER (PARTITION BY owner, repo ORDER BY updated_at) AS r FROM t WHERE updated_at IS NOT NULL
) WHERE r <= 5000
