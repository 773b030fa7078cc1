-- Next helpdesk offset per endpoint in whole epoch seconds; unreadable cursors count as 0.
WITH p AS (
  SELECT endpoint, payload FROM desk_records WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), c AS (
  SELECT endpoint,
    CASE WHEN endpoint = 'ticket_events' THEN json_extract_string(payload, '$.created_at')
         ELSE json_extract_string(payload, '$.updated_at') END AS t
  FROM p
)
SELECT endpoint, max(coalesce(CAST(epoch(TRY_CAST(CASE WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$') THEN t END AS TIMESTAMPTZ)) AS BIGINT), 0)) AS next_offset
FROM c GROUP BY endpoint
