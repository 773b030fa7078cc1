-- One row per OK geocoder result with geometry, viewport, bounds and plus code as columns.
SELECT request_id, result_index, place_id, formatted_address, geometry.location.lat AS lat, geometry.location.lng AS lng,
  geometry.location_type AS location_type, geometry.viewport.northeast.lat AS viewport_ne_lat, geometry.viewport.northeast.lng AS viewport_ne_lng,
  geometry.viewport.southwest.lat AS viewport_sw_lat, geometry.viewport.southwest.lng AS viewport_sw_lng,
  geometry.bounds.northeast.lat AS bounds_ne_lat, geometry.bounds.northeast.lng AS bounds_ne_lng,
  geometry.bounds.southwest.lat AS bounds_sw_lat, geometry.bounds.southwest.lng AS bounds_sw_lng,
  plus_code.global_code AS plus_global_code, plus_code.compound_code AS plus_compound_code, partial_match, types, postcode_localities
FROM geocodes WHERE status = 'OK'
