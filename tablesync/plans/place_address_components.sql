-- One row per address component of each current place; none gives one NULL row.
WITH cur AS (
  SELECT * FROM places QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, search_id DESC) = 1
), x AS (SELECT id, coalesce(addressComponents, []) AS cs FROM cur)
SELECT id AS place_id, CAST(i - 1 AS INTEGER) AS position, cs[i].longText AS long_text, cs[i].shortText AS short_text,
  cs[i].types AS types, cs[i].languageCode AS language_code
FROM x, unnest(range(1, len(cs) + 1)) AS u(i)
UNION ALL
SELECT id, NULL, NULL, NULL, NULL, NULL FROM x WHERE len(cs) = 0
