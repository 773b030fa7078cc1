-- Archived records after the saved offset, with the archive time as their cursor.
WITH r AS (
  SELECT object_type, CASE WHEN json_valid(record) THEN record END AS rec FROM crm_records WHERE from_archive
), p AS (
  SELECT object_type, json_extract_string(rec, '$.id') AS id,
    CASE WHEN regexp_matches(trim(json_extract_string(rec, '$.archivedAt')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$')
         THEN CAST(TRY_CAST(trim(json_extract_string(rec, '$.archivedAt')) AS TIMESTAMPTZ) AS TIMESTAMP) END AS archived_at
  FROM r WHERE rec IS NOT NULL AND json_type(rec) = 'OBJECT' AND json_type(rec, '$.id') = 'VARCHAR'
)
SELECT DISTINCT object_type, id, archived_at, archived_at AS cursor FROM p
WHERE id <> '' AND archived_at > TIMESTAMP '2025-02-01 00:00:00'
