-- Commits de-duplicated by (owner, repo, sha): the latest fetch, then the greatest landing row.
WITH p AS (
  SELECT row_id, owner, repo, fetched_at, CASE WHEN json_valid(payload) THEN payload END AS j FROM code_records WHERE endpoint = 'commits'
)
SELECT owner, repo, json_extract_string(j, '$.sha') AS sha, json_extract_string(j, '$.commit.message') AS message,
  json_extract_string(j, '$.commit.author.name') AS author_name, json_extract_string(j, '$.commit.author.email') AS author_email,
  TRY_CAST(json_extract_string(j, '$.commit.author.date') AS TIMESTAMPTZ) AS author_date,
  json_extract_string(j, '$.commit.committer.name') AS committer_name, json_extract_string(j, '$.commit.committer.email') AS committer_email,
  TRY_CAST(json_extract_string(j, '$.commit.committer.date') AS TIMESTAMPTZ) AS committer_date,
  json_extract_string(j, '$.author.login') AS author_login
FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.sha') = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY owner, repo, json_extract_string(j, '$.sha') ORDER BY fetched_at DESC, row_id DESC) = 1
