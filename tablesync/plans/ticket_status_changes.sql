-- Status changes from audit Change children, once per child id (latest audit time, then landing row).
WITH a AS (
  SELECT row_id, CASE WHEN json_valid(payload) THEN payload END AS p FROM desk_records WHERE endpoint = 'ticket_events'
), k AS (
  SELECT row_id, CAST(json_extract(p, '$.id') AS BIGINT) AS audit_id, CAST(json_extract(p, '$.ticket_id') AS BIGINT) AS ticket_id,
    make_timestamp(CAST(CAST(json_extract_string(p, '$.timestamp') AS DECIMAL(38, 6)) * 1000000 AS BIGINT)) AS changed_at,
    unnest(CAST(json_extract(p, '$.child_events') AS JSON[])) AS c
  FROM a WHERE p IS NOT NULL AND json_type(p) = 'OBJECT' AND json_type(p, '$.child_events') = 'ARRAY'
)
SELECT CAST(json_extract(c, '$.id') AS BIGINT) AS change_id, audit_id, ticket_id, changed_at,
  json_extract_string(c, '$.previous_value') AS from_status, json_extract_string(c, '$.value') AS to_status
FROM k WHERE json_extract_string(c, '$.event_type') = 'Change' AND json_extract_string(c, '$.field_name') = 'status'
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY changed_at DESC NULLS LAST, row_id DESC) = 1
