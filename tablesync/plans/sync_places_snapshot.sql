-- The latest fetch of each place id (ties: greater search id) with its key fields.
SELECT id, search_id, fetched_at, displayName.text AS display_name, location.latitude AS latitude, location.longitude AS longitude,
  rating, userRatingCount AS user_rating_count, primaryType AS primary_type, businessStatus AS business_status
FROM places QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, search_id DESC) = 1
