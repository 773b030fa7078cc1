-- One row per current place and listed type; a place without types keeps one NULL row.
WITH cur AS (
  SELECT * FROM places QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, search_id DESC) = 1
)
SELECT id AS place_id, t AS place_type FROM cur, unnest(CASE WHEN len(coalesce(types, [])) = 0 THEN [NULL] ELSE types END) AS u(t)
