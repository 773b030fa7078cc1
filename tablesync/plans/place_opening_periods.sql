-- One row per regular opening period of each current place; none gives one NULL row.
WITH cur AS (
  SELECT * FROM places QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, search_id DESC) = 1
), x AS (
  SELECT id, coalesce(regularOpeningHours.periods, []) AS ps FROM cur
)
SELECT id AS place_id, CAST(i - 1 AS INTEGER) AS period_index, ps[i].open.day AS open_day, ps[i].open.hour AS open_hour,
  ps[i].open.minute AS open_minute, ps[i].close.day AS close_day, ps[i].close.hour AS close_hour, ps[i].close.minute AS close_minute
FROM x, unnest(range(1, len(ps) + 1)) AS u(i)
UNION ALL
SELECT id, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM x WHERE len(ps) = 0
