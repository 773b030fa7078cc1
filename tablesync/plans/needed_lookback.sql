-- How late records arrive behind the cursor of their feed, per table and endpoint.
WITH r AS (
  SELECT 'crm_records' AS table_name, object_type AS endpoint, '' AS feed, fetched_at, record AS j, '$.updatedAt' AS field FROM crm_records
  UNION ALL SELECT 'desk_records', endpoint, '', fetched_at, payload, '$.updated_at' FROM desk_records
  UNION ALL SELECT 'code_records', endpoint, CAST([owner, repo] AS VARCHAR), fetched_at, payload, '$.updated_at' FROM code_records
), p AS (
  SELECT * REPLACE (CASE WHEN json_valid(j) THEN j END AS j) FROM r
), t AS (
  SELECT *, CASE WHEN json_type(j, field) = 'VARCHAR' AND regexp_matches(trim(json_extract_string(j, field)), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$')
    THEN TRY_CAST(trim(json_extract_string(j, field)) AS TIMESTAMPTZ) END AS updated
  FROM p WHERE json_type(j) = 'OBJECT'
), d AS (
  SELECT * FROM t WHERE updated IS NOT NULL QUALIFY row_number() OVER (PARTITION BY table_name, endpoint, j ORDER BY fetched_at, feed) = 1
), c AS (
  SELECT *, max(updated) OVER (PARTITION BY table_name, endpoint, feed ORDER BY fetched_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS met FROM d
), l AS (
  SELECT *, greatest(coalesce((epoch_us(met) - epoch_us(updated)) / 1e6, 0), 0) AS delay FROM c
)
SELECT table_name, endpoint, count(*), count(*) FILTER (WHERE delay > 0), count(*) FILTER (WHERE delay > 300), CAST(max(delay) AS DOUBLE)
FROM l GROUP BY table_name, endpoint
