-- One row per address component of each OK result; none gives one NULL row.
WITH g AS (SELECT request_id, result_index, place_id, coalesce(address_components, []) AS cs FROM geocodes WHERE status = 'OK')
SELECT request_id, result_index, place_id, CAST(i - 1 AS INTEGER) AS position, cs[i].long_name AS long_name,
  cs[i].short_name AS short_name, cs[i].types AS types
FROM g, unnest(range(1, len(cs) + 1)) AS u(i)
UNION ALL
SELECT request_id, result_index, place_id, NULL, NULL, NULL, NULL FROM g WHERE len(cs) = 0
