-- Failure counts per landing table and endpoint.
WITH pg AS (
  SELECT resource, http_status, CASE WHEN json_valid(body) THEN body END AS b FROM charge_pages
), pg_ok AS (
  SELECT resource, http_status, b,
    coalesce(http_status = 200 AND b IS NOT NULL AND json_type(b) = 'OBJECT' AND coalesce(json_type(b, '$.data'), '') = 'ARRAY', false) AS ok
  FROM pg
), recs AS (
  SELECT 'export_lines' AS table_name, 'events' AS endpoint, regexp_replace(line, '^\s+|\s+$', '', 'g') AS r,
         '$.properties."$insert_id"' AS kp, '$.properties.time' AS cp FROM export_lines
  UNION ALL SELECT 'crm_records', object_type, record, '$.id', '$.updatedAt' FROM crm_records
  UNION ALL SELECT 'desk_records', endpoint, payload, '$.id', CASE WHEN endpoint = 'ticket_events' THEN '$.created_at' ELSE '$.updated_at' END FROM desk_records
  UNION ALL SELECT 'code_records', endpoint, payload, CASE WHEN endpoint = 'commits' THEN '$.sha' ELSE '$.id' END,
                   CASE WHEN endpoint = 'commits' THEN '$.commit.author.date' ELSE '$.updated_at' END FROM code_records
  UNION ALL SELECT 'charge_pages', resource, CAST(unnest(json_extract(CASE WHEN ok THEN b END, '$.data[*]')) AS VARCHAR), '$.id', '$.created' FROM pg_ok WHERE ok
  UNION ALL SELECT 'charge_pages', resource, NULL, '$.id', '$.created' FROM pg_ok WHERE NOT ok
), v AS (
  SELECT table_name, endpoint, kp, cp,
    CASE WHEN json_valid(r) THEN CASE WHEN json_type(r) = 'OBJECT' THEN r END END AS r
  FROM recs
), c AS (
  SELECT table_name, endpoint,
    r IS NOT NULL AS parsed,
    CASE WHEN r IS NOT NULL THEN
      CASE WHEN json_type(r, kp) = 'VARCHAR' THEN json_extract_string(r, kp)
           WHEN json_type(r, kp) IS NULL OR json_type(r, kp) = 'NULL' THEN NULL
           ELSE CAST(json_extract(r, kp) AS VARCHAR) END END AS k,
    coalesce(json_type(r, cp) IS NOT NULL AND json_type(r, cp) <> 'NULL', false) AS has_cursor
  FROM v
), d AS (
  SELECT table_name, endpoint, count(*) FILTER (WHERE n > 1) AS duplicate_keys FROM (
    SELECT table_name, endpoint, k, count(*) AS n FROM c WHERE parsed AND k IS NOT NULL AND k <> '' GROUP BY ALL
  ) GROUP BY ALL
)
SELECT c.table_name, c.endpoint, count(*) AS records, count(*) FILTER (WHERE NOT parsed) AS unparseable,
  count(*) FILTER (WHERE parsed AND (k IS NULL OR k = '')) AS null_keys,
  CAST(coalesce(max(d.duplicate_keys), 0) AS BIGINT) AS duplicate_keys,
  count(*) FILTER (WHERE parsed AND NOT has_cursor) AS null_cursors
FROM c LEFT JOIN d USING (table_name, endpoint) GROUP BY c.table_name, c.endpoint
