-- Route elements with km, minutes and traffic delay added, unrounded.
WITH r AS (
  SELECT request_id, mode, o, d, origin_addresses[o + 1] AS origin_address, destination_addresses[d + 1] AS destination_address, els[d + 1] AS e
  FROM (
    SELECT request_id, mode, origin_addresses, destination_addresses, o, rows[o + 1].elements AS els, unnest(range(len(rows[o + 1].elements))) AS d
    FROM (SELECT *, unnest(range(len(rows))) AS o FROM matrix_responses WHERE status = 'OK')
  )
)
SELECT CAST(request_id AS BIGINT) AS request_id, CAST(o AS BIGINT) AS origin_index, CAST(d AS BIGINT) AS destination_index,
  origin_address, destination_address, mode, e.status AS element_status, e.distance.value AS distance_m, e.duration.value AS duration_s,
  e.duration_in_traffic.value AS traffic_s, e.fare.value AS fare_value, e.distance.value / 1000.0 AS distance_km,
  e.duration.value / 60.0 AS duration_minutes, e.duration_in_traffic.value / 60.0 AS traffic_minutes,
  (e.duration_in_traffic.value - e.duration.value) / 60.0 AS traffic_delay_minutes
FROM r
