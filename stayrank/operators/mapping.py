"""Stage two operators: link listings to canonical hotels and consolidate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.config import DEFAULT, RankConfig
from stayrank.operators.clean import LISTING_KEY
from stayrank.operators.common import broadcast_if_small, top_n_per_group

HOTEL_FIELDS = [
    "name", "address", "province_name", "district_name", "street_name", "logo", "star_number",
    "checkin_time", "checkout_time", "overall_score", "description",
]


def listing_hotel_bridge(linked: DataFrame) -> DataFrame:
    """Key table: accepted match of a cleaned listing to an existing canonical hotel."""
    return linked.select("table_id", "id", "hotel_id", *LISTING_KEY)


OFFER_FIELDS = ["avg_price", "url", "longitude_mapping", "latitude_mapping"]


def linked_listings(matches: DataFrame, listings: DataFrame, hotels: DataFrame) -> DataFrame:
    """The bridge with each listing's offer, so that later steps need the listings no more."""
    linked = matches.select("table_id", "id", *LISTING_KEY).join(
        listings.select("hotel_id", *LISTING_KEY, *OFFER_FIELDS), LISTING_KEY, "inner")
    return linked.join(hotels.select("id"), "id", "left_semi")


def linked_offers(bridge: DataFrame, listings: DataFrame) -> DataFrame:
    """The offers of the listings in ``bridge``, by canonical hotel."""
    return bridge.select("id", *LISTING_KEY).join(listings.select(*LISTING_KEY, *OFFER_FIELDS), LISTING_KEY, "inner")


def consolidate_offers(offers: DataFrame, hotels: DataFrame) -> DataFrame:
    """One row per canonical hotel: its fields, mean offer price and offer list.

    Offers are aggregated per hotel before the join with the hotel table, so
    the wide hotel rows are shuffled once, already one per key.  The offer
    list is sorted by provider, then url; its length is the hotel's number of
    linked listings, which is bounded by the number of providers times the
    listings a provider keeps for one hotel.
    """
    sort_form = F.struct(
        F.col("domain_id").alias("provider"), F.col("url").alias("url"), F.col("avg_price").alias("price"))
    per_hotel = offers.groupBy("id").agg(
        F.avg("avg_price").alias("avg_price"),
        F.max("longitude_mapping").alias("longitude_mapping"),
        F.max("latitude_mapping").alias("latitude_mapping"),
        F.array_sort(F.collect_list(sort_form)).alias("_offers"),
    )
    suggest = F.transform(
        "_offers", lambda o: F.struct(o["provider"].alias("provider"), o["price"].alias("price"), o["url"].alias("url")))
    return hotels.join(per_hotel, "id", "inner").select(
        "id", *HOTEL_FIELDS, "avg_price", "longitude", "latitude", "longitude_mapping",
        "latitude_mapping", suggest.alias("suggest"),
    )


def _repaired(own: str, provider: str, bad):
    return F.when(bad & F.col(provider).isNotNull(), F.col(provider)).otherwise(F.col(own))


def repaired_latitude(cfg: RankConfig = DEFAULT):
    lat = F.col("latitude")
    bad = (lat < cfg.lat_repair_low) | (lat > cfg.lat_repair_high)
    if cfg.keep_without_provider_coordinates:
        return _repaired("latitude", "latitude_mapping", bad)
    return F.when(bad, F.col("latitude_mapping")).otherwise(lat)


def repaired_longitude(cfg: RankConfig = DEFAULT):
    """Longitudes are kept unless ``repair_longitude`` is set."""
    lon = F.col("longitude")
    if not cfg.repair_longitude:
        return lon
    bad = (lon <= cfg.lon_min) | (lon >= cfg.lon_max)
    return _repaired("longitude", "longitude_mapping", bad)


def inside_box(cfg: RankConfig = DEFAULT):
    lon, lat = F.col("longitude"), F.col("latitude")
    return (lon > cfg.lon_min) & (lon < cfg.lon_max) & (lat > cfg.lat_min) & (lat < cfg.lat_max)


COORDS = ["longitude", "latitude", "longitude_mapping", "latitude_mapping"]


def repair_coordinates(offers: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Replace implausible latitudes by the provider value; keep hotels inside the box.

    Longitudes are kept as they are.  Rows missing any of the four
    coordinates are dropped.  ``RankConfig`` can switch on longitude repair
    and keeping hotels whose providers have no coordinates.
    """
    needed = ["longitude", "latitude"] if cfg.keep_without_provider_coordinates else COORDS
    present = F.lit(True)
    for name in needed:
        present = present & F.col(name).isNotNull()
    complete = offers.filter(present)
    fixed = complete.withColumn("latitude", repaired_latitude(cfg)).withColumn(
        "longitude", repaired_longitude(cfg))
    return fixed.filter(inside_box(cfg)).drop("longitude_mapping", "latitude_mapping")


def map_reviews(reviews: DataFrame, bridge: DataFrame) -> DataFrame:
    """Reviews keyed by canonical hotel; reviews of unlinked listings are dropped."""
    return reviews.join(bridge.select(*LISTING_KEY, "id"), LISTING_KEY, "inner").select(
        "table_review_id", "domain_id", "domain_hotel_id", "id", "review_datetime", "score")


def consolidated_hotels(repaired: DataFrame, mapped_reviews: DataFrame) -> DataFrame:
    """Repaired hotels with at least one mapped review, with their review count."""
    counts = mapped_reviews.groupBy("id").agg(F.count(F.lit(1)).alias("review_count"))
    return repaired.join(counts, "id", "inner").select(
        "id", *HOTEL_FIELDS, "avg_price", "longitude", "latitude", "review_count", "suggest")


HOTEL_SERVICE_COLUMNS = [
    "tours", "night_club", "relax_spa", "relax_massage", "relax_steam_room", "relax_outdoor_pool",
    "relax_sauna", "cleanliness_score", "sleep_quality_score", "meal_score", "location_score",
    "service_score", "currency_exchange", "room_service_24_hour", "elevator", "safely_deposit_boxed",
    "luggage_storage", "poolside_bar", "airport_transfer", "restaurants", "concierge", "shops",
    "meeting_facilities", "baby_sitting", "facilities_for_disabled_guests", "private_beach",
    "front_desk_24_hour", "bar", "laundry_service", "shuttle_room",
]


def consolidate_services(bridge: DataFrame, services: DataFrame) -> DataFrame:
    """Best value of each grade and amenity flag per canonical hotel (nulls skipped)."""
    joined = bridge.select("id", "hotel_id").join(services, "hotel_id", "inner")
    return joined.groupBy("id").agg(*[F.max(c).alias(c) for c in HOTEL_SERVICE_COLUMNS])


def top_images(images: DataFrame, bridge: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Up to ``max_images`` image URLs per hotel, in byte order, repeats kept.

    The per-hotel cut happens before the list is built, so a hotel with
    many images never gathers more than the cut into one buffer.
    """
    linked = images.join(bridge.select(*LISTING_KEY, "id"), LISTING_KEY, "inner")
    first = top_n_per_group(
        linked, ["id"], [F.col("provider_url").asc_nulls_last()], cfg.max_images)
    return first.groupBy("id").agg(F.array_sort(F.collect_list("provider_url")).alias("image_list"))


def map_logs(logs: DataFrame, bridge: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Log rows whose hotel is known to the bridge, each at most once.

    A semi join: the log is never multiplied by the hotel's listings.  The
    set of hotel ids is broadcast only when its size is proven small; else
    the join shuffles and adaptive execution splits the hot hotel.
    """
    known = bridge.select("id").distinct()
    return logs.join(broadcast_if_small(known, cfg.broadcast_max_ids), "id", "left_semi").select(*logs.columns)
