-- One row per origin and destination element of every OK distance-matrix answer.
WITH r AS (
  SELECT request_id, mode, origin_addresses, destination_addresses, unnest(range(len(rows))) AS o, rows FROM matrix_responses WHERE status = 'OK'
), e AS (
  SELECT request_id, mode, origin_addresses, destination_addresses, o, rows[o + 1].elements AS els,
         unnest(range(len(rows[o + 1].elements))) AS d FROM r
)
SELECT request_id, CAST(o AS BIGINT) AS origin_index, CAST(d AS BIGINT) AS destination_index,
  origin_addresses[o + 1] AS origin_address, destination_addresses[d + 1] AS destination_address, mode,
  els[d + 1].status AS element_status, els[d + 1].distance.value AS distance_m, els[d + 1].distance.text AS distance_text,
  els[d + 1].duration.value AS duration_s, els[d + 1].duration.text AS duration_text,
  els[d + 1].duration_in_traffic.value AS traffic_s, els[d + 1].duration_in_traffic.text AS traffic_text,
  els[d + 1].fare.currency AS fare_currency, els[d + 1].fare.value AS fare_value, els[d + 1].fare.text AS fare_text
FROM e
