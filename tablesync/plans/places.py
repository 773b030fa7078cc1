"""Place search results: current places, flattened tables, scores and searches.

Place records land once per search that returned them, so one place may
appear in several searches and fetches.  The current record of a place is
its latest fetch (ties: the greater search id).  From it these jobs build
the flattened place tables, a scored table against a reference point with
summaries and top-k lists, and answers to nearby and text searches computed
from the places table itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions import geo, scoring
from tablesync.operators import changes
from tablesync.sources import landing

# Default reference point of the scored table.
REFERENCE_LAT = 48.137
REFERENCE_LON = 11.575
REFERENCE_NAME = "Veltmar"


def current_places(places: DataFrame, *columns: str) -> DataFrame:
    """One row per place id: greatest ``fetched_at``, then greater ``search_id``.

    Rows equal in both are copies; a content hash makes the pick
    deterministic anyway.  With ``columns``, only the id and these are kept, so
    that the wide records aren't sorted.
    """
    content = F.xxhash64(*[F.col(c) for c in places.columns])
    kept = ["id", "fetched_at", "search_id", *columns] if columns else places.columns
    latest = changes.latest_per_key(places.select(*kept, content.alias("_h")), ["id"], ["fetched_at", "search_id", "_h"])
    return latest.select("id", *columns) if columns else latest.drop("_h")


def snapshot(places: DataFrame) -> DataFrame:
    """The bronze snapshot: key fields of each current place."""
    cur = current_places(places)
    return cur.select(
        "id", "search_id", "fetched_at", F.col("displayName.text").alias("display_name"),
        F.col("location.latitude").alias("latitude"), F.col("location.longitude").alias("longitude"),
        "rating", F.col("userRatingCount").alias("user_rating_count"),
        F.col("primaryType").alias("primary_type"), F.col("businessStatus").alias("business_status"))


def flatten(current: DataFrame, *more: str) -> DataFrame:
    """One wide row of scalar columns per current place, and the columns ``more`` as landed."""
    c = F.col
    return current.select(
        c("id").alias("place_id"), c("displayName.text").alias("name"), c("displayName.languageCode").alias("name_language"),
        c("formattedAddress").alias("formatted_address"), c("shortFormattedAddress").alias("short_address"),
        c("location.latitude").alias("latitude"), c("location.longitude").alias("longitude"),
        c("viewport.low.latitude").alias("viewport_low_lat"), c("viewport.low.longitude").alias("viewport_low_lng"),
        c("viewport.high.latitude").alias("viewport_high_lat"), c("viewport.high.longitude").alias("viewport_high_lng"),
        c("mapsUri").alias("maps_url"), c("websiteUri").alias("website"), c("internationalPhoneNumber").alias("phone"),
        "types", c("primaryType").alias("primary_type"), c("businessStatus").alias("business_status"),
        c("priceLevel").alias("price_level"), "rating", c("userRatingCount").alias("user_rating_count"),
        c("regularOpeningHours.openNow").alias("open_now"), c("utcOffsetMinutes").alias("utc_offset_minutes"),
        c("editorialSummary.text").alias("editorial_summary"),
        "takeout", "delivery", c("dineIn").alias("dine_in"), "reservable", c("outdoorSeating").alias("outdoor_seating"),
        c("servesBreakfast").alias("serves_breakfast"), c("servesVegetarianFood").alias("serves_vegetarian_food"),
        c("goodForChildren").alias("good_for_children"), c("allowsDogs").alias("allows_dogs"),
        c("accessibilityOptions.wheelchairAccessibleParking").alias("wheelchair_parking"),
        c("accessibilityOptions.wheelchairAccessibleEntrance").alias("wheelchair_entrance"),
        c("accessibilityOptions.wheelchairAccessibleRestroom").alias("wheelchair_restroom"),
        c("accessibilityOptions.wheelchairAccessibleSeating").alias("wheelchair_seating"),
        c("parkingOptions.freeParking").alias("free_parking"), c("parkingOptions.paidParking").alias("paid_parking"),
        c("parkingOptions.freeStreetParking").alias("free_street_parking"), c("parkingOptions.valetParking").alias("valet_parking"),
        c("paymentOptions.acceptsCreditCards").alias("accepts_credit_cards"),
        c("paymentOptions.acceptsDebitCards").alias("accepts_debit_cards"),
        c("paymentOptions.acceptsCashOnly").alias("accepts_cash_only"), c("paymentOptions.acceptsNfc").alias("accepts_nfc"),
        c("plusCode.globalCode").alias("plus_global_code"), c("plusCode.compoundCode").alias("plus_compound_code"),
        "fetched_at", *more,
    )


def address_components(current: DataFrame) -> DataFrame:
    """One row per address component; a place without any keeps one NULL row."""
    x = current.select(F.col("id").alias("place_id"), F.posexplode_outer("addressComponents").alias("position", "_c"))
    return x.select("place_id", F.col("position").cast("int"), F.col("_c.longText").alias("long_text"),
                    F.col("_c.shortText").alias("short_text"), F.col("_c.types").alias("types"),
                    F.col("_c.languageCode").alias("language_code"))


def place_types(current: DataFrame) -> DataFrame:
    """One row per place and listed type; a place without types keeps one NULL row."""
    return current.select(F.col("id").alias("place_id"), F.explode_outer("types").alias("place_type"))


def opening_periods(current: DataFrame) -> DataFrame:
    """One row per regular opening period; a period without close is open around the clock."""
    x = current.select(F.col("id").alias("place_id"),
                       F.posexplode_outer("regularOpeningHours.periods").alias("period_index", "_p"))
    return x.select(
        "place_id", F.col("period_index").cast("int"),
        F.col("_p.open.day").alias("open_day"), F.col("_p.open.hour").alias("open_hour"), F.col("_p.open.minute").alias("open_minute"),
        F.col("_p.close.day").alias("close_day"), F.col("_p.close.hour").alias("close_hour"), F.col("_p.close.minute").alias("close_minute"))


def expand_details(places: DataFrame, details: DataFrame) -> DataFrame:
    """Swap each search's result summaries for the current detail record.

    Summaries are the distinct ``(search_id, id)`` pairs with a non-empty id.
    A summary without a detail row is an error.
    """
    summaries = places.select("search_id", F.col("id").alias("place_id")).filter(
        F.col("place_id").isNotNull() & (F.col("place_id") != "")).distinct()
    d = details.select("place_id", "name", "formatted_address", "primary_type", "rating", "user_rating_count")
    missing = summaries.join(d, "place_id", "left_anti")
    if not missing.isEmpty():
        raise ValueError("place summaries without a detail record: " + ", ".join(r.place_id for r in missing.limit(5).collect()))
    return summaries.join(d, "place_id").select("search_id", "place_id", "name", "formatted_address",
                                                "primary_type", "rating", "user_rating_count")


def score(flat: DataFrame, ref_lat: float = REFERENCE_LAT, ref_lon: float = REFERENCE_LON,
          ref_name: str = REFERENCE_NAME) -> DataFrame:
    """Every place scored against a reference point: distance (km, 2 places),
    weighted rating, confidence, service and accessibility scores, and the
    overall score from the rounded inputs.
    """
    c = F.col
    dist = F.round(geo.haversine_km(c("latitude"), c("longitude"), F.lit(ref_lat), F.lit(ref_lon)), 2)
    s = flat.select(
        "place_id", "name", c("formatted_address").alias("address"), "latitude", "longitude",
        dist.alias("distance_from_reference_km"), F.lit(ref_name).alias("reference_location"),
        "rating", c("user_rating_count").alias("review_count"),
        scoring.weighted_rating(c("rating"), c("user_rating_count")).alias("weighted_rating"),
        scoring.confidence(c("user_rating_count")).alias("rating_confidence"),
        "business_status", "price_level", c("primary_type").alias("place_type"), c("open_now").alias("is_open_now"),
        "phone", "website", "maps_url",
        scoring.flag_score(c("takeout"), c("delivery"), c("dine_in"), c("reservable"), c("outdoor_seating")).alias("service_score"),
        scoring.flag_score(c("wheelchair_parking"), c("wheelchair_entrance"), c("wheelchair_restroom"),
                           c("wheelchair_seating")).alias("accessibility_score"),
        "takeout", "delivery", "dine_in", "reservable",
    )
    return s.withColumn("overall_score", F.round(c("weighted_rating") * 10 / (1 + F.lit(0.1) * c("distance_from_reference_km")), 2))


def ranked(scored: DataFrame) -> DataFrame:
    """The scored table with global dense ranks by weighted rating and by
    distance, NULLs last."""
    s = scoring.global_dense_rank(scored, "weighted_rating", "rating_rank", ascending=False, bucket_width=0.5)
    s = scoring.global_dense_rank(s, "distance_from_reference_km", "distance_rank", ascending=True, bucket_width=1.0)
    return s.select(
        "place_id", "name", "address", "latitude", "longitude", "distance_from_reference_km", "reference_location",
        "distance_rank", "rating", "review_count", "weighted_rating", "rating_confidence", "rating_rank",
        "business_status", "price_level", "place_type", "is_open_now", "phone", "website", "maps_url",
        "service_score", "accessibility_score", "overall_score", "takeout", "delivery", "dine_in", "reservable")


def location_summary(scored: DataFrame, ref_name: str = REFERENCE_NAME) -> DataFrame:
    """One summary row over the scored table."""
    r2 = lambda e: F.round(e, 2)
    return scored.agg(
        F.count(F.lit(1)).alias("total_places"), F.sum("review_count").cast("bigint").alias("total_reviews"),
        r2(F.avg("rating")).alias("avg_rating"), r2(F.avg("weighted_rating")).alias("avg_weighted_rating"),
        r2(F.avg("distance_from_reference_km")).alias("avg_distance_km"),
        r2(F.min("distance_from_reference_km")).alias("min_distance_km"),
        r2(F.max("distance_from_reference_km")).alias("max_distance_km"),
        r2(F.avg("service_score")).alias("avg_service_score"), r2(F.avg("accessibility_score")).alias("avg_accessibility_score"),
        r2(F.avg("overall_score")).alias("avg_overall_score"),
        F.count_if(F.coalesce("is_open_now", F.lit(False))).alias("currently_open_count"),
        F.count_if(F.coalesce("takeout", F.lit(False))).alias("offers_takeout_count"),
        F.count_if(F.coalesce("delivery", F.lit(False))).alias("offers_delivery_count"),
    ).withColumn("reference_location", F.lit(ref_name))


def by_type(scored: DataFrame) -> DataFrame:
    """Per primary type: counts, reviews, means and rating range; largest group first."""
    r2 = lambda e: F.round(e, 2)
    return scored.groupBy("place_type").agg(
        F.count(F.lit(1)).alias("place_count"), F.sum("review_count").cast("bigint").alias("total_reviews"),
        r2(F.avg("rating")).alias("avg_rating"), r2(F.avg("weighted_rating")).alias("avg_weighted_rating"),
        r2(F.avg("distance_from_reference_km")).alias("avg_distance_km"),
        r2(F.avg("service_score")).alias("avg_service_score"), r2(F.avg("accessibility_score")).alias("avg_accessibility_score"),
        F.count_if(F.coalesce("is_open_now", F.lit(False))).alias("currently_open"),
        r2(F.min("rating")).alias("min_rating"), r2(F.max("rating")).alias("max_rating"),
    ).orderBy(F.col("place_count").desc(), F.col("place_type").asc_nulls_last())


def _top(df: DataFrame, k: int, order) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``position``.

    ``orderBy().limit()`` runs as a per-partition top-k merged once, so only
    ``k`` rows per partition ever move.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_rated(scored: DataFrame, k: int = 50, min_reviews: int = 10) -> DataFrame:
    q = scored.filter(F.col("rating").isNotNull() & (F.col("review_count") >= min_reviews))
    t = _top(q, k, [F.col("weighted_rating").desc_nulls_last(), F.col("place_id").asc()])
    return t.select("position", "place_id", "name", "rating", "review_count", "weighted_rating", "rating_confidence",
                    "place_type", "price_level", "distance_from_reference_km", "is_open_now")


def nearest(scored: DataFrame, k: int = 50) -> DataFrame:
    t = _top(scored, k, [F.col("distance_from_reference_km").asc_nulls_last(), F.col("place_id").asc()])
    return t.select("position", "place_id", "name", "distance_from_reference_km", "reference_location", "rating",
                    "weighted_rating", "place_type", "is_open_now")


def best_within(scored: DataFrame, km: float = 5.0, k: int = 10) -> DataFrame:
    q = scored.filter(F.col("distance_from_reference_km") < km)
    t = _top(q, k, [F.col("weighted_rating").desc_nulls_last(), F.col("place_id").asc()])
    return t.select("position", "place_id", "name", "distance_from_reference_km", "weighted_rating", "overall_score")


def tokens(text) -> "F.Column":
    """Lower-cased tokens split at every character that is not a letter or
    digit; tokens shorter than 3 characters are dropped."""
    parts = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.filter(parts, lambda t: F.length(t) >= 3)


def search(current: DataFrame, queries: DataFrame, k: int = 60) -> DataFrame:
    """Answer text queries from the places table.

    ``queries`` has ``param_id`` and ``text_query``.  A place matches a query
    when every query token is among the tokens of its name, address and
    types.  Per query, the first ``k`` matches by review count (NULLs last),
    then place id.  Works as a token equi-join and a count, so no place is
    compared with a query it shares no token with.
    """
    q = queries.select("param_id", F.array_distinct(tokens(F.col("text_query"))).alias("_t"))
    q = q.select("param_id", F.size("_t").alias("_need"), F.explode("_t").alias("token"))
    none = F.array().cast("array<string>")
    words = F.concat(F.coalesce(tokens(F.col("displayName.text")), none), F.coalesce(tokens(F.col("formattedAddress")), none),
                     F.flatten(F.transform(F.coalesce("types", none), lambda t: F.coalesce(tokens(t), none))))
    p = current.select(F.col("id").alias("place_id"), F.col("userRatingCount").alias("_n"),
                       F.explode(F.array_distinct(words)).alias("token"))
    hits = p.join(q, "token").groupBy("param_id", "place_id", "_n", "_need").agg(F.count(F.lit(1)).alias("_got"))
    matched = hits.filter(F.col("_got") == F.col("_need"))
    w = Window.partitionBy("param_id").orderBy(F.col("_n").desc_nulls_last(), F.col("place_id").asc())
    ranked = matched.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= k)
    return ranked.select("param_id", "position", "place_id")


def _located(current: DataFrame) -> DataFrame:
    return current.filter(F.col("location.latitude").isNotNull() & F.col("location.longitude").isNotNull())


def nearby(centres: DataFrame, current: DataFrame, radius_m: float = 1000.0, k: int = 20,
           include_types=(), exclude_types=()) -> DataFrame:
    """Per centre (``request_id, c_lat, c_lon``) the ``k`` closest current
    places within ``radius_m``, optionally filtered by type."""
    pts = _located(current)
    if include_types:
        pts = pts.filter(F.arrays_overlap(F.col("types"), F.array(*[F.lit(t) for t in include_types])))
    if exclude_types:
        pts = pts.filter(~F.coalesce(F.arrays_overlap(F.col("types"), F.array(*[F.lit(t) for t in exclude_types])), F.lit(False)))
    pts = pts.select(F.col("id").alias("place_id"), F.col("location.latitude").alias("p_lat"),
                     F.col("location.longitude").alias("p_lon"))
    pairs = geo.nearest_within(centres.select("request_id", "c_lat", "c_lon"), pts, radius_m, k, ["place_id"])
    w = Window.partitionBy("request_id").orderBy(F.col("distance_m").asc(), F.col("place_id").asc())
    ranked = pairs.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= k)
    return ranked.select("request_id", "position", "place_id", "distance_m")


def open_at(at: str) -> Column:
    """Whether a place is open at the UTC time ``at``, by its regular opening periods and
    its own clock. Periods may run over the end of the week; one without close never ends."""
    minute = lambda t: f"(p.{t}.day * 1440 + p.{t}.hour * 60 + coalesce(p.{t}.minute, 0))"
    local = f"(timestamp_seconds(unix_seconds(to_timestamp('{at}')) + utcOffsetMinutes * 60L))"
    now = f"((dayofweek({local}) - 1) * 1440 + hour({local}) * 60 + minute({local}))"
    # Minutes since opening are less than the period's length; one that closes as it opens lasts a week.
    covers = f"pmod({now} - {minute('open')}, 10080) <= pmod({minute('close')} - {minute('open')} - 1, 10080)"
    return F.expr(f"coalesce(utcOffsetMinutes IS NOT NULL AND exists(regularOpeningHours.periods, p -> p.open IS NOT NULL AND (p.close IS NULL OR {covers})), false)")


def find_open(centres: DataFrame, current: DataFrame, at: str, types: Sequence[str], min_rating: float = 0.0, radius_m: float = 1000.0, k: int = 10) -> DataFrame:
    """Per centre (``lookup_id, c_lat, c_lon``) the ``k`` best-rated places of one of
    ``types`` within ``radius_m`` that are open at ``at``."""
    fit = _located(current).where(F.arrays_overlap("types", F.array(*map(F.lit, types))) & (F.col("rating") >= min_rating) & open_at(at))
    points = fit.select(F.col("id").alias("place_id"), "rating", "userRatingCount", F.col("location.latitude").alias("p_lat"), F.col("location.longitude").alias("p_lon"))
    best = Window.partitionBy("lookup_id").orderBy(F.desc("rating"), F.desc_nulls_last("userRatingCount"), "place_id")
    ranked = geo.within_distance(centres, points, radius_m).withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return ranked.select("lookup_id", "position", "place_id", "rating", "distance_m")


def lodging_museum_matrix(current: DataFrame, origin_type: str = "lodging", destination_type: str = "museum") -> DataFrame:
    """Great-circle distances from each origin place to each destination place
    of the same search, indexed from 0 by place id.

    The pairs are the product of one search's origins and destinations, which
    is bounded by the number of results a search returns; the pairing is an
    equi-join on the search id.
    """
    pts = _located(current).select("search_id", F.col("id").alias("pid"), F.col("primaryType").alias("t"),
                                   F.col("location.latitude").alias("lat"), F.col("location.longitude").alias("lon"))
    w = lambda: Window.partitionBy("search_id").orderBy("pid")
    o = pts.filter(F.col("t") == origin_type).withColumn("origin_index", (F.row_number().over(w()) - 1).cast("bigint"))
    d = pts.filter(F.col("t") == destination_type).withColumn("destination_index", (F.row_number().over(w()) - 1).cast("bigint"))
    o = o.select("search_id", "origin_index", F.col("pid").alias("origin_id"), F.col("lat").alias("olat"), F.col("lon").alias("olon"))
    d = d.select("search_id", "destination_index", F.col("pid").alias("destination_id"), F.col("lat").alias("dlat"), F.col("lon").alias("dlon"))
    j = o.join(d, "search_id")
    return j.select("search_id", "origin_index", "destination_index", "origin_id", "destination_id",
                    geo.haversine_km(F.col("olat"), F.col("olon"), F.col("dlat"), F.col("dlon")).alias("distance_km"))


def _places(spark, base):
    return landing.read(spark, base, "places")


def current_places_at(spark, base: str, *columns: str) -> DataFrame:
    return current_places(_places(spark, base), *columns)


def snapshot_at(spark, base: str) -> DataFrame:
    return snapshot(_places(spark, base))


def flatten_at(spark, base: str) -> DataFrame:
    return flatten(current_places_at(spark, base))


def address_components_at(spark, base: str) -> DataFrame:
    return address_components(current_places_at(spark, base))


def place_types_at(spark, base: str) -> DataFrame:
    return place_types(current_places_at(spark, base))


def opening_periods_at(spark, base: str) -> DataFrame:
    return opening_periods(current_places_at(spark, base))


def expand_details_at(spark, base: str) -> DataFrame:
    p = _places(spark, base)
    return expand_details(p, flatten(current_places(p)))


def _scored(spark, base: str) -> DataFrame:
    return score(flatten_at(spark, base))


def score_at(spark, base: str) -> DataFrame:
    return ranked(_scored(spark, base))


def location_summary_at(spark, base: str) -> DataFrame:
    return location_summary(_scored(spark, base))


def by_type_at(spark, base: str) -> DataFrame:
    return by_type(_scored(spark, base))


def top_rated_at(spark, base: str) -> DataFrame:
    return top_rated(_scored(spark, base))


def nearest_at(spark, base: str) -> DataFrame:
    return nearest(_scored(spark, base))


def best_within_at(spark, base: str) -> DataFrame:
    return best_within(_scored(spark, base))


def search_at(spark, base: str) -> DataFrame:
    params = landing.read(spark, base, "sync_params")
    queries = params.filter(F.col("options")["text_query"].isNotNull()).select(
        "param_id", F.col("options")["text_query"].alias("text_query"))
    return search(current_places_at(spark, base), queries)


def nearby_at(spark, base: str) -> DataFrame:
    geocodes = landing.read(spark, base, "geocodes")
    centres = geocodes.filter((F.col("status") == "OK") & (F.col("result_index") == 0)
                              & F.col("geometry.location.lat").isNotNull() & F.col("geometry.location.lng").isNotNull()
                              ).select("request_id", F.col("geometry.location.lat").alias("c_lat"),
                                       F.col("geometry.location.lng").alias("c_lon")).distinct()
    return nearby(centres, current_places_at(spark, base, "location"))


def lodging_museum_matrix_at(spark, base: str) -> DataFrame:
    return lodging_museum_matrix(current_places_at(spark, base))
