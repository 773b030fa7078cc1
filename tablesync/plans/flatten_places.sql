-- One wide row of scalar columns per current place.
WITH cur AS (
  SELECT * FROM places QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, search_id DESC) = 1
)
SELECT id AS place_id, displayName.text AS name, displayName.languageCode AS name_language, formattedAddress AS formatted_address,
  shortFormattedAddress AS short_address, location.latitude AS latitude, location.longitude AS longitude,
  viewport.low.latitude AS viewport_low_lat, viewport.low.longitude AS viewport_low_lng,
  viewport.high.latitude AS viewport_high_lat, viewport.high.longitude AS viewport_high_lng,
  mapsUri AS maps_url, websiteUri AS website, internationalPhoneNumber AS phone, types, primaryType AS primary_type,
  businessStatus AS business_status, priceLevel AS price_level, rating, userRatingCount AS user_rating_count,
  regularOpeningHours.openNow AS open_now, utcOffsetMinutes AS utc_offset_minutes, editorialSummary.text AS editorial_summary,
  takeout, delivery, dineIn AS dine_in, reservable, outdoorSeating AS outdoor_seating, servesBreakfast AS serves_breakfast,
  servesVegetarianFood AS serves_vegetarian_food, goodForChildren AS good_for_children, allowsDogs AS allows_dogs,
  accessibilityOptions.wheelchairAccessibleParking AS wheelchair_parking, accessibilityOptions.wheelchairAccessibleEntrance AS wheelchair_entrance,
  accessibilityOptions.wheelchairAccessibleRestroom AS wheelchair_restroom, accessibilityOptions.wheelchairAccessibleSeating AS wheelchair_seating,
  parkingOptions.freeParking AS free_parking, parkingOptions.paidParking AS paid_parking,
  parkingOptions.freeStreetParking AS free_street_parking, parkingOptions.valetParking AS valet_parking,
  paymentOptions.acceptsCreditCards AS accepts_credit_cards, paymentOptions.acceptsDebitCards AS accepts_debit_cards,
  paymentOptions.acceptsCashOnly AS accepts_cash_only, paymentOptions.acceptsNfc AS accepts_nfc,
  plusCode.globalCode AS plus_global_code, plusCode.compoundCode AS plus_compound_code, fetched_at
FROM cur
