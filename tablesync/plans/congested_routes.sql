-- Routes whose traffic delay exceeds twenty percent of the free-flow duration.
WITH r AS (
  SELECT request_id, o, d, origin_addresses[o + 1] AS origin_address, destination_addresses[d + 1] AS destination_address,
    els[d + 1].distance.value AS distance_m, els[d + 1].duration.value AS duration_s, els[d + 1].duration_in_traffic.value AS traffic_s
  FROM (
    SELECT request_id, origin_addresses, destination_addresses, o, rows[o + 1].elements AS els, unnest(range(len(rows[o + 1].elements))) AS d
    FROM (SELECT *, unnest(range(len(rows))) AS o FROM matrix_responses WHERE status = 'OK')
  )
), t AS (
  SELECT *, CASE WHEN traffic_s IS NOT NULL AND duration_s > 0
                 THEN CAST(round(CAST(CAST((traffic_s - duration_s) / duration_s * 100 AS VARCHAR) AS DECIMAL(38, 17)), 1) AS DOUBLE) END AS pct
  FROM r
)
SELECT CAST(request_id AS BIGINT) AS request_id, CAST(o AS BIGINT) AS origin_index, CAST(d AS BIGINT) AS destination_index,
  origin_address, destination_address, (traffic_s - duration_s) / 60.0 AS traffic_delay_minutes, pct AS traffic_delay_percent,
  distance_m / 1000.0 AS distance_km
FROM t WHERE pct > 20
