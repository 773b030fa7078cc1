-- Nine address component types pivoted into long and short name columns (first match in array order).
WITH g AS (SELECT * FROM geocodes WHERE status = 'OK'),
p AS (
  SELECT request_id, result_index, place_id,
    list_filter(coalesce(address_components, []), lambda c: list_contains(c.types, 'street_number'))[1] AS sn,
    list_filter(coalesce(address_components, []), lambda c: list_contains(c.types, 'route'))[1] AS rt,
    list_filter(coalesce(address_components, []), lambda c: list_contains(c.types, 'locality'))[1] AS lc,
    list_filter(coalesce(address_components, []), lambda c: list_contains(c.types, 'administrative_area_level_1'))[1] AS a1,
    list_filter(coalesce(address_components, []), lambda c: list_contains(c.types, 'administrative_area_level_2'))[1] AS a2,
    list_filter(coalesce(address_components, []), lambda c: list_contains(c.types, 'country'))[1] AS co,
    list_filter(coalesce(address_components, []), lambda c: list_contains(c.types, 'postal_code'))[1] AS pc,
    list_filter(coalesce(address_components, []), lambda c: list_contains(c.types, 'sublocality'))[1] AS sl,
    list_filter(coalesce(address_components, []), lambda c: list_contains(c.types, 'neighborhood'))[1] AS nb
  FROM g
)
SELECT request_id, result_index, place_id, sn.long_name AS street_number_long, sn.short_name AS street_number_short,
  rt.long_name AS street_name_long, rt.short_name AS street_name_short, lc.long_name AS city_long, lc.short_name AS city_short,
  a1.long_name AS state_province_long, a1.short_name AS state_province_short, a2.long_name AS county_long, a2.short_name AS county_short,
  co.long_name AS country_long, co.short_name AS country_short, pc.long_name AS postal_code_long, pc.short_name AS postal_code_short,
  sl.long_name AS sublocality_long, sl.short_name AS sublocality_short, nb.long_name AS neighborhood_long, nb.short_name AS neighborhood_short
FROM p
