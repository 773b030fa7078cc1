-- Current issue comments per id: latest updated_at, then fetched_at, then landing row.
WITH p AS (
  SELECT row_id, owner, repo, fetched_at, CASE WHEN json_valid(payload) THEN payload END AS j FROM code_records WHERE endpoint = 'comments'
), t AS (
  SELECT row_id, owner, repo, fetched_at, CAST(json_extract(j, '$.id') AS BIGINT) AS id,
    TRY_CAST(json_extract(j, '$.issue_number') AS BIGINT) AS issue_number, json_extract_string(j, '$.user.login') AS user_login,
    json_extract_string(j, '$.body') AS body, TRY_CAST(json_extract_string(j, '$.created_at') AS TIMESTAMPTZ) AS created_at,
    TRY_CAST(json_extract_string(j, '$.updated_at') AS TIMESTAMPTZ) AS updated_at
  FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
)
SELECT id, owner, repo, issue_number, user_login, body, created_at, updated_at
FROM t QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, fetched_at DESC, row_id DESC) = 1
