-- Latest change per user by (ts, delete first, event_id); users whose latest change is an error are gone.
SELECT user_id, event_id, event_type, value FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, (event_type = 'error') DESC NULLS LAST, event_id DESC) AS rn
  FROM events WHERE user_id IS NOT NULL
) WHERE rn = 1 AND coalesce(event_type <> 'error', true)
