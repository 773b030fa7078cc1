-- Comments whose parent issue is open, tagged with the parent issue id.
WITH issues AS (
WITH p AS (
  SELECT row_id, owner, repo, fetched_at, CASE WHEN json_valid(payload) THEN payload END AS j FROM code_records WHERE endpoint IN ('issues', 'pulls')
), t AS (
  SELECT row_id, owner, repo, fetched_at, CAST(json_extract(j, '$.id') AS BIGINT) AS id,
    TRY_CAST(json_extract(j, '$.number') AS BIGINT) AS number, json_extract_string(j, '$.title') AS title,
    json_extract_string(j, '$.state') AS state, json_extract_string(j, '$.user.login') AS user_login,
    CASE WHEN json_type(j, '$.labels') = 'ARRAY'
         THEN list_transform(CAST(json_extract(j, '$.labels') AS JSON[]), lambda l: json_extract_string(l, '$.name')) ELSE [] END AS label_names,
    json_extract_string(j, '$.milestone.title') AS milestone_title, TRY_CAST(json_extract(j, '$.comments') AS BIGINT) AS comments,
    TRY_CAST(json_extract_string(j, '$.created_at') AS TIMESTAMPTZ) AS created_at,
    TRY_CAST(json_extract_string(j, '$.updated_at') AS TIMESTAMPTZ) AS updated_at,
    TRY_CAST(json_extract_string(j, '$.closed_at') AS TIMESTAMPTZ) AS closed_at,
    coalesce(json_type(j, '$.pull_request') = 'OBJECT', false) AS is_pull_request
  FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
)
SELECT id, owner, repo, number, title, state, user_login, label_names, milestone_title, comments, created_at, updated_at, closed_at, is_pull_request
FROM t QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, fetched_at DESC, row_id DESC) = 1

),
comments AS (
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

)
SELECT c.id AS comment_id, i.id AS issue_id, c.owner, c.repo, c.issue_number, c.user_login, c.updated_at
FROM comments c JOIN issues i ON i.owner = c.owner AND i.repo = c.repo AND i.number = c.issue_number
WHERE i.state = 'open'
