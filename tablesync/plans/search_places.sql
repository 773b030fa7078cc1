-- Text search answered by brute force: a place matches when it has every query token.
WITH cur AS (
  SELECT * FROM places QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, search_id DESC) = 1
), q AS (
  SELECT param_id, list_distinct(list_filter(regexp_split_to_array(lower(options['text_query']), '[^\p{L}\p{N}]+'), lambda t: length(t) >= 3)) AS qt
  FROM sync_params WHERE options['text_query'] IS NOT NULL
), p AS (
  SELECT id AS place_id, userRatingCount AS n,
    list_filter(
      regexp_split_to_array(lower(coalesce(displayName.text, '')), '[^\p{L}\p{N}]+')
      || regexp_split_to_array(lower(coalesce(formattedAddress, '')), '[^\p{L}\p{N}]+')
      || flatten(list_transform(coalesce(types, []), lambda t: regexp_split_to_array(lower(t), '[^\p{L}\p{N}]+'))),
      lambda t: length(t) >= 3) AS pt
  FROM cur
), m AS (
  SELECT param_id, place_id, n FROM q, p WHERE len(qt) > 0 AND list_has_all(pt, qt)
)
SELECT param_id, CAST(position AS INTEGER) AS position, place_id FROM (
  SELECT *, row_number() OVER (PARTITION BY param_id ORDER BY n DESC NULLS LAST, place_id) AS position FROM m
) WHERE position <= 60
