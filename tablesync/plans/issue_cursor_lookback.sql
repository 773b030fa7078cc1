-- Next cursor per repository: latest issue update minus 300 seconds.
WITH p AS (
  SELECT owner, repo, payload FROM code_records
  WHERE endpoint IN ('issues', 'pulls') AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), t AS (
  SELECT owner, repo,
    CASE WHEN json_type(payload, '$.updated_at') = 'VARCHAR'
          AND regexp_matches(json_extract_string(payload, '$.updated_at'), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$')
         THEN TRY_CAST(json_extract_string(payload, '$.updated_at') AS TIMESTAMPTZ) END AS u
  FROM p
)
SELECT owner, repo, CAST(max(u) AS TIMESTAMP) AS max_updated_at, CAST(max(u) - INTERVAL 300 SECOND AS TIMESTAMP) AS next_cursor
FROM t GROUP BY owner, repo
