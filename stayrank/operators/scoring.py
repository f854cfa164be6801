"""Stage three and four operators: review, price and service scores, ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.config import DEFAULT, RankConfig
from stayrank.functions.scores import price_sigmoid, service_sigmoid
from stayrank.operators.clustering import cluster_price, cluster_quantity
from stayrank.operators.mapping import HOTEL_FIELDS


def review_sums(mapped_reviews: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Per hotel: recency-weighted score sum s1, weight sum s2 and review count n.

    d is the age of a review in days at the ranking date (negative for later
    reviews); reviews of age 0 count in n only.
    """
    d = F.datediff(F.lit(cfg.as_of_literal()).cast("date"), F.col("review_datetime"))
    aged = F.when(d != 0, d)
    if cfg.drop_future_reviews:
        mapped_reviews = mapped_reviews.filter(F.col("review_datetime") < F.lit(cfg.as_of_literal()).cast("date"))
    return mapped_reviews.groupBy("id").agg(
        F.sum(F.try_divide(F.col("score"), aged)).alias("s1"),
        F.sum(F.try_divide(F.lit(10.0), aged)).alias("s2"),
        F.count(F.lit(1)).alias("n"),
    )


def review_score(mapped_reviews: DataFrame, assignment: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Review quality (recency weighted) plus review quantity against the cluster.

    final_review_score = 5 * s1 / s2 + 5 * (1 - e^(-n / Q)), Q the cluster's
    quantity baseline; null when no review is older or newer than the ranking
    date, or none of those has a score.  The baseline table has one row per
    cluster, so it is broadcast by construction (at most k rows).
    """
    sums = review_sums(mapped_reviews, cfg)
    quantity = F.broadcast(cluster_quantity(assignment, cfg))
    scored = (
        assignment.select("id", "hotel_cluster")
        .join(sums, "id", "left")
        .join(quantity, "hotel_cluster", "left")
    )
    w = cfg.review_weight
    quality = F.lit(w) * F.try_divide(F.col("s1"), F.col("s2"))
    amount = F.lit(w) * (1.0 - F.exp(-F.try_divide(F.col("n").cast("double"), F.col("quantity"))))
    return scored.select("id", "hotel_cluster", (quality + amount).alias("final_review_score"))


def price_score(assignment: DataFrame, hotels: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Sigmoid of a hotel's mean price against its cluster's mean price."""
    means = F.broadcast(cluster_price(assignment, hotels))
    priced = (
        assignment.select("id", "hotel_cluster")
        .join(hotels.select("id", "avg_price"), "id", "inner")
        .join(means, "hotel_cluster", "left")
    )
    return priced.select(
        "id", "hotel_cluster", "avg_price", "avg_price_cluster",
        price_sigmoid(F.col("avg_price"), F.col("avg_price_cluster"), cfg.price_base).alias("price_score"),
    )


SERVICE_GRADES = ["location_score", "service_score", "sleep_quality_score", "cleanliness_score", "meal_score"]


def service_score(services: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Sigmoid composite of five provider grades; replaces the service grade."""
    return services.select(
        "id", service_sigmoid([F.col(c) for c in SERVICE_GRADES], cfg.service_scale).alias("service_score"))


def service_price_score(prices: DataFrame, services: DataFrame) -> DataFrame:
    """Value for money: service composite over price score (hotels in both only)."""
    joined = prices.select("id", "price_score").join(services.select("id", "service_score"), "id", "inner")
    ratio = F.try_divide(F.col("service_score"), F.when(F.col("price_score") != 0, F.col("price_score")))
    return joined.select("id", "price_score", "service_score", ratio.alias("service_per_price_score"))


RANKED_COLUMNS = [
    "id", "hotel_cluster", *HOTEL_FIELDS[:5], "logo", "star_number", "checkin_time", "checkout_time",
    "overall_score", "description", "avg_price", "longitude", "latitude", "review_count", "suggest",
    "final_score",
]


def rank_hotels(
    spp: DataFrame, reviews: DataFrame, hotels: DataFrame, cfg: RankConfig = DEFAULT
) -> DataFrame:
    """The ranked hotel table: final_score = review score + 7 x value for money."""
    scores = spp.select("id", "service_per_price_score").join(
        reviews.select("id", "hotel_cluster", "final_review_score"), "id", "inner")
    ranked = scores.join(hotels, "id", "inner").withColumn(
        "final_score",
        F.col("final_review_score") + F.lit(cfg.service_price_weight) * F.col("service_per_price_score"),
    )
    return ranked.select(*RANKED_COLUMNS)
