-- Great-circle distances from lodging to museums within each search, indexed by place id.
WITH cur AS (
  SELECT * FROM places QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, search_id DESC) = 1
), pts AS (
  SELECT search_id, id, primaryType AS t, location.latitude AS lat, location.longitude AS lon FROM cur
  WHERE location.latitude IS NOT NULL AND location.longitude IS NOT NULL
), o AS (
  SELECT search_id, id, lat, lon, row_number() OVER (PARTITION BY search_id ORDER BY id) - 1 AS origin_index FROM pts WHERE t = 'lodging'
), d AS (
  SELECT search_id, id, lat, lon, row_number() OVER (PARTITION BY search_id ORDER BY id) - 1 AS destination_index FROM pts WHERE t = 'museum'
), pairs AS (
  SELECT o.search_id, o.origin_index, d.destination_index, o.id AS origin_id, d.id AS destination_id,
    pow(sin(radians(d.lat - o.lat) / 2), 2) + cos(radians(o.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - o.lon) / 2), 2) AS a
  FROM o JOIN d ON o.search_id = d.search_id
)
SELECT search_id, CAST(origin_index AS BIGINT) AS origin_index, CAST(destination_index AS BIGINT) AS destination_index,
  origin_id, destination_id, 6371.0 * 2 * atan2(sqrt(least(greatest(a, 0.0), 1.0)), sqrt(1 - least(greatest(a, 0.0), 1.0))) AS distance_km
FROM pairs
