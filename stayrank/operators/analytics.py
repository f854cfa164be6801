"""Analytical views over prices, reviews, locations and the action log.

Every aggregation here is a grouped aggregate that combines partial results
on the map side, so a hot key (the hotel drawing a tenth of the log, the
province holding a quarter of the hotels) costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.actions import folded_action
from stayrank.functions.time import utc_date
from stayrank.operators.clean import LISTING_KEY, distinct_events


def _rate(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.when(F.col(den) != 0, F.col(den)))


def _bridged_listings(bridge: DataFrame, listings: DataFrame) -> DataFrame:
    return bridge.select("id", *LISTING_KEY).join(listings.select(*LISTING_KEY, "avg_price", "url"), LISTING_KEY)


def hotel_price_spread(bridge: DataFrame, listings: DataFrame) -> DataFrame:
    """Per hotel: number of providers' listings, lowest and highest mean price, their ratio."""
    agg = _bridged_listings(bridge, listings).groupBy("id").agg(
        F.count(F.lit(1)).alias("providers"),
        F.min("avg_price").alias("min_price"),
        F.max("avg_price").alias("max_price"),
    )
    spread = F.try_divide(F.col("max_price"), F.when(F.col("min_price") != 0, F.col("min_price")))
    return agg.select("id", "providers", "min_price", "max_price", spread.alias("spread"))


def cheapest_offer_per_hotel(bridge: DataFrame, listings: DataFrame) -> DataFrame:
    """The listing with the lowest positive mean price per hotel (ties: provider, listing id)."""
    priced = _bridged_listings(bridge, listings).filter(F.col("avg_price") > 0)
    best = priced.groupBy("id").agg(F.min(F.struct("avg_price", *LISTING_KEY, "url")).alias("b"))
    return best.select("id", "b.domain_id", "b.domain_hotel_id", "b.url", "b.avg_price")


def daily_price_calendar(prices: DataFrame, bridge: DataFrame) -> DataFrame:
    """Lowest positive crawled price per hotel and check-in date, across providers."""
    valid = prices.filter(F.col("final_amount_min") > 0)
    linked = valid.join(bridge.select(*LISTING_KEY, "id"), LISTING_KEY, "inner")
    return linked.groupBy("id", "checkin_date").agg(
        F.min("final_amount_min").alias("min_price"),
        F.count(F.lit(1)).alias("offers"),
        F.countDistinct("domain_id").alias("providers"),
    )


def latest_listing_price(prices: DataFrame) -> DataFrame:
    """Latest crawl per listing and check-in date (ties: smaller non-null price first).

    Expressed as a max over an ordered struct, which aggregates partially on
    the map side instead of sorting every crawl of a key in one task.
    """
    p = F.col("final_amount_min")
    pick = F.max(F.struct(
        F.col("crawled_at").alias("t"), p.isNotNull().alias("has"), (-p).alias("neg"), p.alias("p")))
    agg = prices.groupBy(*LISTING_KEY, "checkin_date").agg(pick.alias("b"))
    return agg.select(*LISTING_KEY, "checkin_date", F.col("b.p").alias("final_amount_min"),
                      F.col("b.t").alias("crawled_at"))


def review_monthly_trend(mapped_reviews: DataFrame) -> DataFrame:
    """Review volume and mean score per hotel and calendar month."""
    month = F.trunc("review_datetime", "month").alias("month")
    return mapped_reviews.groupBy("id", month).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("score").alias("scored"),
        F.avg("score").alias("avg_score"),
    )


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Provider reviews stored more than once under different row ids."""
    agg = reviews.groupBy("domain_id", "review_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("id").alias("first_id"),
        F.countDistinct("domain_hotel_id").alias("distinct_listings"),
    )
    return agg.filter(F.col("copies") > 1)


def hotel_counts_rollup(located: DataFrame) -> DataFrame:
    """Hotel counts by province, district and street, with subtotals and a grand total."""
    levels = F.when(F.grouping_id() == 0, "street").when(F.grouping_id() == 1, "district") \
        .when(F.grouping_id() == 3, "province").otherwise("all")
    agg = located.rollup("province_name", "district_name", "street_name").agg(
        F.count(F.lit(1)).alias("hotels"), levels.alias("level"))
    return agg.select("level", "province_name", "district_name", "street_name", "hotels")


def _funnel(logs: DataFrame, key: str) -> DataFrame:
    acted = logs.select(key, folded_action(F.col("action_name")).alias("action")).filter(
        F.col("action").isNotNull())
    agg = acted.groupBy(key).agg(
        F.count(F.when(F.col("action") == "search", 1)).alias("searches"),
        F.count(F.when(F.col("action") == "click", 1)).alias("clicks"),
        F.count(F.when(F.col("action") == "book", 1)).alias("books"),
    )
    return agg.select(key, "searches", "clicks", "books",
                      _rate("clicks", "searches").alias("ctr"), _rate("books", "clicks").alias("book_rate"))


def hotel_action_funnel(logs: DataFrame) -> DataFrame:
    """Per hotel: searches, clicks, books (one per event id), click and booking rates."""
    events = distinct_events(logs, ["hotel_id", "action_name"])
    return _funnel(events.withColumnRenamed("id", "event_id").withColumnRenamed("hotel_id", "id"), "id")


def click_position_bias(logs: DataFrame) -> DataFrame:
    """Click and booking rates by position on the result page (one per event id)."""
    return _funnel(distinct_events(logs, ["rank_on_page", "action_name"]), "rank_on_page")


def session_conversion(logs: DataFrame) -> DataFrame:
    """Per day of a session's first action: sessions, and those that searched, clicked, booked.

    Minimum and existence are unchanged by repeated deliveries, so the raw
    log is aggregated directly, without a de-duplication shuffle.
    """
    action = folded_action(F.col("action_name"))
    per_session = logs.groupBy("session_id").agg(
        F.min("created_at").alias("first_at"),
        F.max((action == "search").cast("int")).alias("s"),
        F.max((action == "click").cast("int")).alias("c"),
        F.max((action == "book").cast("int")).alias("b"),
    )
    return per_session.groupBy(utc_date(F.col("first_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("s") == 1, 1)).alias("with_search"),
        F.count(F.when(F.col("c") == 1, 1)).alias("with_click"),
        F.count(F.when(F.col("b") == 1, 1)).alias("with_book"),
    )


def approx_unique_users_per_hotel(logs: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct signed-in users per hotel (HyperLogLog sketch) and exact row count.

    A sketch starts with a few bytes and grows with a hotel's users to 2 to
    the power of ``precision`` registers at most; sketches merge across tasks.
    At 14 the standard error is below 1%.
    """
    return logs.groupBy(F.col("hotel_id").alias("id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).alias("users"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_price_quantiles_by_province(offers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of hotel mean prices per province."""
    priced = offers.filter(F.col("avg_price").isNotNull())
    agg = priced.groupBy("province_name").agg(
        F.count(F.lit(1)).alias("hotels"),
        F.percentile_approx("avg_price", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("province_name", "hotels", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def price_unit_anomalies(prices: DataFrame, unit_gap: float = 100.0, accuracy: int = 10_000) -> DataFrame:
    """Listings whose crawl holds zero prices or prices far below the listing's own median.

    A price counts as tiny when it is positive but below median / ``unit_gap``,
    the mark of a price in another currency unit.  The median is a fixed-size
    quantile sketch per listing; the counts are a second grouped pass after
    joining each crawl to its listing's median.
    """
    positive = prices.filter(F.col("final_amount_min") > 0)
    medians = positive.groupBy(*LISTING_KEY).agg(
        F.percentile_approx("final_amount_min", 0.5, accuracy).alias("median_price"))
    p = F.col("final_amount_min")
    counted = prices.join(medians, LISTING_KEY, "left").groupBy(*LISTING_KEY).agg(
        F.count(F.lit(1)).alias("crawls"),
        F.first("median_price", ignorenulls=True).alias("median_price"),
        F.count(F.when(p.isNull(), 1)).alias("null_prices"),
        F.count(F.when(p == 0, 1)).alias("zero_prices"),
        F.count(F.when((p > 0) & (p < F.col("median_price") / unit_gap), 1)).alias("tiny_prices"),
    )
    return counted.filter((F.col("zero_prices") > 0) | (F.col("tiny_prices") > 0)).select(
        *LISTING_KEY, "crawls", "median_price", "null_prices", "zero_prices", "tiny_prices")


def stale_listing_prices(prices: DataFrame, as_of: str, max_age_days: int = 7) -> DataFrame:
    """Listings whose latest crawl is more than ``max_age_days`` days before ``as_of``.

    One grouped max per listing; the age is counted in whole UTC days.
    """
    latest = prices.groupBy(*LISTING_KEY).agg(F.max("crawled_at").alias("last_crawled_at"))
    age = F.datediff(F.lit(as_of).cast("date"), utc_date(F.col("last_crawled_at")))
    return latest.select(*LISTING_KEY, "last_crawled_at", age.alias("days_since_crawl")).filter(
        F.col("days_since_crawl") > max_age_days)


def hotel_review_velocity(mapped_reviews: DataFrame, as_of: str) -> DataFrame:
    """Reviews per hotel in the 30 and 90 days before ``as_of`` and overall, with recent mean score.

    Reviews dated on or after ``as_of`` count in none of the windows.
    """
    age = F.datediff(F.lit(as_of).cast("date"), F.col("review_datetime"))
    recent = (age >= 1) & (age <= 30)
    quarter = (age >= 1) & (age <= 90)
    return mapped_reviews.groupBy("id").agg(
        F.count(F.when(recent, 1)).alias("reviews_30d"),
        F.count(F.when(quarter, 1)).alias("reviews_90d"),
        F.count(F.when(age >= 1, 1)).alias("reviews_before"),
        F.avg(F.when(quarter, F.col("score"))).alias("avg_score_90d"),
    )


def stale_prices_by_provider(prices: DataFrame, as_of: str, max_age_days: int = 7) -> DataFrame:
    """Per provider: crawled listings, listings whose latest crawl is stale, and their share."""
    latest = prices.groupBy(*LISTING_KEY).agg(F.max("crawled_at").alias("last_crawled_at"))
    age = F.datediff(F.lit(as_of).cast("date"), utc_date(F.col("last_crawled_at")))
    agg = latest.groupBy("domain_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(age > max_age_days, 1)).alias("stale_listings"),
    )
    return agg.select("domain_id", "listings", "stale_listings",
                      (F.col("stale_listings") / F.col("listings")).alias("stale_share"))
