"""Stage one operators: typed, cleaned views of the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.config import DEFAULT, RankConfig
from stayrank.functions.time import utc_date
from stayrank.operators.common import broadcast_if_small, keep_first
from stayrank.sources.schemas import AMENITY_FLAGS, QUALITY_SCORES

LISTING_KEY = ["domain_id", "domain_hotel_id"]


def listing_mean_price(prices: DataFrame) -> DataFrame:
    """Mean crawled price per provider listing; null prices are skipped.

    A plain grouped average: partial sums are combined on the map side, so
    a listing with many crawls does not overload one task.
    """
    return prices.groupBy(*LISTING_KEY).agg(F.avg("final_amount_min").alias("avg_price"))


def listing_price_totals(prices: DataFrame) -> DataFrame:
    """Sum and number of the crawled prices per listing: what the mean needs, and what later crawls can be added to."""
    return prices.groupBy(*LISTING_KEY).agg(
        F.sum("final_amount_min").alias("total"), F.count("final_amount_min").alias("prices"))


def added_price_totals(totals: DataFrame, more: DataFrame) -> DataFrame:
    """The totals of two sets of crawls together."""
    return totals.unionByName(more).groupBy(*LISTING_KEY).agg(F.sum("total").alias("total"), F.sum("prices").alias("prices"))


def mean_of_totals(totals: DataFrame) -> DataFrame:
    """``listing_mean_price`` from the totals."""
    return totals.select(*LISTING_KEY, F.try_divide("total", "prices").alias("avg_price"))


def valid_listings(listings: DataFrame) -> DataFrame:
    """Listings with a non-empty url and an address (a null url fails too)."""
    return listings.filter((F.col("url") != "") & F.col("address").isNotNull())


def clean_listings(listings: DataFrame, mean_prices: DataFrame) -> DataFrame:
    """Valid listings, one per natural key (smallest row id), with their mean price; others have none and are left out."""
    unique = keep_first(valid_listings(listings), LISTING_KEY, [F.col("id").asc()])
    priced = unique.join(mean_prices, LISTING_KEY, "inner")
    return priced.select(
        F.col("id").alias("hotel_id"),
        "domain_id",
        "domain_hotel_id",
        F.col("name").alias("name_mapping"),
        F.col("address").alias("address_mapping"),
        "url",
        F.col("longitude").alias("longitude_mapping"),
        F.col("latitude").alias("latitude_mapping"),
        F.col("star_number").alias("star_mapping"),
        F.col("overall_score").alias("overall_mapping"),
        F.col("checkin_time").alias("checkin_mapping"),
        F.col("checkout_time").alias("checkout_mapping"),
        "avg_price",
    )


SERVICE_COLUMNS = ["hotel_id", *QUALITY_SCORES, *AMENITY_FLAGS]


def clean_services(quality: DataFrame, facility: DataFrame) -> DataFrame:
    """One wide grade-and-amenity row per listing and distinct source pairing.

    Each side is made distinct before the join (map-side combined), so the
    join emits every distinct (quality, facility) pair of a listing exactly
    once, which is the result, and never multiplies repeated source rows.
    """
    joined = quality.distinct().join(facility.distinct(), "hotel_id", "inner")
    return joined.select(*SERVICE_COLUMNS)


def resolve_hotel_location(
    hotels: DataFrame, province: DataFrame, district: DataFrame, street: DataFrame,
    cfg: RankConfig = DEFAULT,
) -> DataFrame:
    """Canonical hotels with the province, district and street ids replaced by names.

    The location tables are small dimensions; each is broadcast after its
    size is checked, so the hotel side is never shuffled for these joins.
    """
    prov = province.select(F.col("id").alias("province_id"), F.col("name").alias("province_name"))
    dist = district.select(
        F.col("id").alias("district_id"), "province_id", F.col("name").alias("district_name"))
    strt = street.select(
        F.col("id").alias("street_id"), "district_id", "province_id", F.col("name").alias("street_name"))
    m = cfg.broadcast_max_rows
    out = (
        hotels.join(broadcast_if_small(prov, m), "province_id", "inner")
        .join(broadcast_if_small(dist, m), ["district_id", "province_id"], "left")
        .join(broadcast_if_small(strt, m), ["street_id", "district_id", "province_id"], "left")
    )
    return out.select(
        "id", "name", "address", "logo", "longitude", "latitude", "star_number", "checkin_time",
        "checkout_time", "overall_score", "description", "province_name", "district_name", "street_name",
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Typed reviews; the review time becomes its calendar date."""
    return reviews.select(
        F.col("id").alias("table_review_id"),
        "review_id",
        "domain_id",
        "domain_hotel_id",
        utc_date(F.col("review_datetime")).alias("review_datetime"),
        "score",
    )


LOG_COLUMNS = [
    "logging_id", "user_id", "session_id", "action_name", "id", "rank_on_page",
    "reviews_number", "star_number", "rating_level", "overall_score", "price",
]


def distinct_events(logs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The action log with each event id once, keeping ``columns`` besides the id.

    Repeated deliveries of an event are identical rows, so a distinct over
    the id and the wanted columns keeps exactly one row per id.  It runs as
    a hash aggregate that combines on the map side and shuffles only the
    wanted columns.
    """
    cols = ["id", *[c for c in (columns or logs.columns) if c != "id"]]
    return logs.select(*cols).distinct()


def clean_logs(logs: DataFrame) -> DataFrame:
    """Typed action log, one row per event id; unknown hotels are kept."""
    return distinct_events(logs, [c for c in logs.columns if c != "created_at"]).select(
        F.col("id").alias("logging_id"),
        "user_id",
        "session_id",
        "action_name",
        F.col("hotel_id").alias("id"),
        "rank_on_page",
        "reviews_number",
        "star_number",
        "rating_level",
        "overall_score",
        "price",
    )


def accepted_candidates(cosine: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Candidates that pass the acceptance rule (similarity above the bar, best rank)."""
    return cosine.filter(
        (F.col("similar_point") > cfg.min_similarity) & (F.col("rank_point") == cfg.accepted_rank)
    )


def accept_matches(cosine: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """At most one canonical hotel per listing: best similarity, then smallest row id."""
    best = keep_first(
        accepted_candidates(cosine, cfg), LISTING_KEY,
        [F.col("similar_point").desc(), F.col("id").asc()],
    )
    return best.select(
        F.col("id").alias("table_id"),
        F.col("hotel_id").alias("id"),
        "domain_id",
        "domain_hotel_id",
        "cosine_name",
        "cosine_address",
        "distance",
        "similar_point",
        "rank_point",
    )
