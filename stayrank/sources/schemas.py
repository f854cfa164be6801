"""Declared schemas of the twelve raw source tables.

Every source is read with one of these schemas, never inferred, so a
changed source is caught at the boundary instead of deep inside the build.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


QUALITY_SCORES = [
    "cleanliness_score",
    "meal_score",
    "location_score",
    "sleep_quality_score",
    "room_score",
    "service_score",
    "facility_score",
]

AMENITY_FLAGS = [
    "currency_exchange",
    "room_service_24_hour",
    "elevator",
    "safely_deposit_boxed",
    "luggage_storage",
    "poolside_bar",
    "airport_transfer",
    "restaurants",
    "concierge",
    "shops",
    "meeting_facilities",
    "baby_sitting",
    "facilities_for_disabled_guests",
    "private_beach",
    "front_desk_24_hour",
    "bar",
    "laundry_service",
    "shuttle_room",
    "tours",
    "night_club",
    "relax_spa",
    "relax_massage",
    "relax_steam_room",
    "relax_outdoor_pool",
    "relax_sauna",
]

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "province": _schema(("id", L), ("name", S)),
    "district": _schema(("id", L), ("province_id", L), ("name", S)),
    "street": _schema(("id", L), ("district_id", L), ("province_id", L), ("name", S)),
    "roothotel_info": _schema(
        ("id", L), ("name", S), ("address", S), ("logo", S), ("longitude", D), ("latitude", D),
        ("star_number", I), ("checkin_time", S), ("checkout_time", S), ("overall_score", D),
        ("description", S), ("province_id", L), ("district_id", L), ("street_id", L),
    ),
    "hotel_mapping": _schema(
        ("id", L), ("domain_id", L), ("domain_hotel_id", L), ("name", S), ("url", S),
        ("longitude", D), ("latitude", D), ("address", S), ("star_number", I),
        ("overall_score", D), ("checkin_time", S), ("checkout_time", S),
    ),
    "hotel_price_daily": _schema(
        ("domain_id", L), ("domain_hotel_id", L), ("checkin_date", DT),
        ("final_amount_min", D), ("crawled_at", TS),
    ),
    "cosine_hotel": _schema(
        ("id", L), ("hotel_id", L), ("domain_id", L), ("domain_hotel_id", L),
        ("cosine_name", D), ("cosine_address", D), ("distance", D), ("similar_point", D),
        ("rank_point", I),
    ),
    "hotel_quality": _schema(("hotel_id", L), *[(c, D) for c in QUALITY_SCORES]),
    "hotel_facility": _schema(("hotel_id", L), *[(c, I) for c in AMENITY_FLAGS]),
    "hotel_review": _schema(
        ("id", L), ("review_id", L), ("domain_id", L), ("domain_hotel_id", L),
        ("review_datetime", TS), ("score", D), ("username", S), ("text", S),
    ),
    "hotel_logging": _schema(
        ("id", L), ("user_id", L), ("session_id", L), ("action_name", S), ("hotel_id", L),
        ("rank_on_page", I), ("reviews_number", I), ("star_number", I), ("rating_level", I),
        ("overall_score", D), ("price", L), ("created_at", TS),
    ),
    "hotel_image": _schema(("domain_id", L), ("domain_hotel_id", L), ("provider_url", S)),
}

SOURCE_NAMES = list(SOURCE_SCHEMAS)

#: The request log of the search service, which the build does not read.
SEARCH_REQUEST = _schema(
    ("id", L), ("session_id", L), ("endpoint", S), ("search_key", S), ("page", I), ("created_at", TS))

#: Places of interest, which are shown with hotels but take no part in the build.
PLACE = _schema(("id", L), ("name", S), ("category", S), ("longitude", D), ("latitude", D))
