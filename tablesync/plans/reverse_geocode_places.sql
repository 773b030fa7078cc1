-- Brute force: every current place against every geocoder result within 250 m.
WITH cur AS (
  SELECT * FROM places QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, search_id DESC) = 1
), pts AS (
  SELECT id AS place_id, location.latitude AS clat, location.longitude AS clon FROM cur
  WHERE location.latitude IS NOT NULL AND location.longitude IS NOT NULL
), gz AS (
  SELECT request_id, result_index, formatted_address, geometry.location.lat AS plat, geometry.location.lng AS plon FROM geocodes
  WHERE status = 'OK' AND geometry.location.lat IS NOT NULL AND geometry.location.lng IS NOT NULL
), pairs AS (
  SELECT place_id, request_id, result_index, formatted_address,
    6371.0 * 2 * atan2(sqrt(least(greatest(a, 0.0), 1.0)), sqrt(1 - least(greatest(a, 0.0), 1.0))) * 1000.0 AS distance_m
  FROM (
    SELECT place_id, request_id, result_index, formatted_address,
      pow(sin(radians(plat - clat) / 2), 2) + cos(radians(clat)) * cos(radians(plat)) * pow(sin(radians(plon - clon) / 2), 2) AS a
    FROM pts, gz
  )
)
SELECT place_id, request_id, result_index, formatted_address, distance_m FROM pairs WHERE distance_m <= 250.0
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY distance_m, request_id, result_index) = 1
