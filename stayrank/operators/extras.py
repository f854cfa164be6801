"""Name folding for matching, review excerpts for display, and location distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.config import DEFAULT, RankConfig
from stayrank.functions.formatting import text_or_empty
from stayrank.functions.geo import haversine_km
from stayrank.functions.time import utc_date
from stayrank.functions.text import normalize_hotel_name
from stayrank.operators.clean import LISTING_KEY
from stayrank.operators.common import top_n_per_group


def normalize_hotel_names(hotels: DataFrame, listings: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Folded name of every canonical hotel and every provider listing."""
    def named(df: DataFrame, source: str) -> DataFrame:
        norm = normalize_hotel_name(F.col("name"), cfg.name_terms_longest_first)
        return df.select(F.lit(source).alias("source"), "id", "name", norm.alias("norm_name"))
    return named(hotels, "hotel").unionByName(named(listings, "listing"))


def review_excerpts(reviews: DataFrame, bridge: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Up to three long reviews per hotel, newest first, as text maps.

    A review is long when its text split on single spaces has more than
    ``excerpt_min_words`` pieces.  The per-hotel cut runs before the list is
    gathered, so a popular hotel never builds a long list in one task.
    """
    long_reviews = reviews.filter(F.size(F.split(F.col("text"), " ")) > cfg.excerpt_min_words)
    linked = long_reviews.select(
        F.col("id").alias("review_row_id"), *LISTING_KEY, "review_datetime", "score", "username", "text",
    ).join(bridge.select(*LISTING_KEY, "id"), LISTING_KEY, "inner")
    newest = top_n_per_group(
        linked, ["id"], [F.col("review_datetime").desc(), F.col("review_row_id").asc()], cfg.excerpts_per_hotel)
    excerpt = F.create_map(
        F.lit("username"), text_or_empty(F.col("username")),
        F.lit("domain_id"), text_or_empty(F.col("domain_id")),
        F.lit("text"), text_or_empty(F.col("text")),
        F.lit("score"), text_or_empty(F.col("score")),
        F.lit("review_datetime"), F.coalesce(F.date_format(utc_date(F.col("review_datetime")), "yyyy-MM-dd"), F.lit("")),
    )
    gathered = newest.groupBy("id").agg(F.collect_list(F.struct(F.col("_rn").alias("rn"), excerpt.alias("m"))).alias("l"))
    by_rank = F.array_sort("l", lambda a, b: F.when(a["rn"] < b["rn"], -1).when(a["rn"] > b["rn"], 1).otherwise(0))
    ordered = F.transform(by_rank, lambda e: e["m"])
    return gathered.select("id", ordered.alias("review_list"))


def location_distances(hotels: DataFrame) -> DataFrame:
    """Distance from each hotel to the centre of its district and of its province.

    The places of interest are the location centres (mean coordinates of
    the hotels of a district or province), derived from the hotel table.
    Each hotel is joined to its own two centres only: no pairs are formed.
    """
    levels = [("district", ["province_name", "district_name"]), ("province", ["province_name"])]
    out = None
    for level, keys in levels:
        located = hotels.filter(F.col(keys[-1]).isNotNull())
        centres = located.groupBy(*keys).agg(
            F.avg("latitude").alias("centre_latitude"), F.avg("longitude").alias("centre_longitude"),
            F.count(F.lit(1)).alias("hotels_at_location"))
        part = located.select("id", *keys, "latitude", "longitude").join(centres, keys, "inner").select(
            "id",
            F.lit(level).alias("location_type"),
            F.concat_ws(" / ", *[F.col(k) for k in keys]).alias("location_name"),
            "centre_latitude", "centre_longitude", "hotels_at_location",
            haversine_km(F.col("latitude"), F.col("longitude"), F.col("centre_latitude"),
                         F.col("centre_longitude")).alias("distance"),
            F.lit("km").alias("distance_unit"),
        )
        out = part if out is None else out.unionByName(part)
    return out
