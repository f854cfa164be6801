"""Which provider listings are the same hotel, where no table of hotels says so."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayrank.config import DEFAULT, RankConfig
from stayrank.functions.geo import RADIUS_KM, cells_within, grid_cell, haversine_km
from stayrank.operators.candidates import name_words, word_cosine
from stayrank.operators.clean import LISTING_KEY
from stayrank.operators.components import linked_groups


def hotels_from_listings(listings: DataFrame, cfg: RankConfig = DEFAULT, reach: float = 1.0, similar: float = 0.85) -> DataFrame:
    """Each cleaned listing with its hotel: ``id``, the smallest listing row of the group, and the group's ``listings``.

    Two listings are linked if they are at most ``reach`` km apart and the cosine
    of their names' word counts is above ``similar``; linked listings, directly
    or through others, are one hotel.  A listing without a coordinate or without
    a word in its name is a hotel of its own.
    """
    described = listings.select(
        F.col("hotel_id").alias("node"), F.array_sort(name_words(F.col("name_mapping"), cfg)).alias("words"),
        F.col("latitude_mapping").alias("lat"), F.col("longitude_mapping").alias("lon")).filter(
        (F.size("words") > 0) & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    groups = linked_groups(_links(described, reach, similar))
    named = listings.select(*LISTING_KEY, "hotel_id").join(groups.withColumnRenamed("id", "hotel_id"), "hotel_id", "left").select(
        *LISTING_KEY, F.coalesce("first", "hotel_id").alias("id")).checkpoint()
    return named.join(named.groupBy("id").agg(F.count(F.lit(1)).alias("listings")), "id").select(*LISTING_KEY, "id", "listings")


def _links(described: DataFrame, reach: float, similar: float) -> DataFrame:
    """Links (a, b) that join all similar neighbours, if not each pair of them directly.

    Listings of one name within a cube whose corners are in reach are all linked,
    so they hang on the smallest of them, and only one listing per exact spot is
    compared further.
    """
    cube = described.withColumn("cube", grid_cell(F.col("lat"), F.col("lon"), 0.57 * reach)).checkpoint()
    heads = cube.groupBy("words", "cube").agg(F.min("node").alias("head"))
    stars = cube.join(heads, ["words", "cube"]).select(F.col("node").alias("a"), F.col("head").alias("b"))
    spots = cube.groupBy("words", "cube", "lat", "lon").agg(F.min("node").alias("node")).checkpoint()

    keyed = _telling_words(spots, similar).join(spots, "node").withColumn("words_norm", F.aggregate(
        "words", F.lit(0.0), lambda total, word: total + F.size(F.filter("words", lambda other: other == word))))
    edge = 2.1 * reach
    one = keyed.select("word", grid_cell(F.col("lat"), F.col("lon"), edge).alias("cell"), *_side(keyed, "l"))
    other = keyed.select("word", F.explode(cells_within(F.col("lat"), F.col("lon"), reach, edge)).alias("cell"), *_side(keyed, "h"))
    new = (F.col("l_node") < F.col("h_node")) & ((F.col("l_cube") != F.col("h_cube")) | (F.col("l") != F.col("h")))
    near = haversine_km(F.col("l_lat"), F.col("l_lon"), F.col("h_lat"), F.col("h_lon"), RADIUS_KM) <= reach
    pairs = one.join(other, ["word", "cell"]).filter(new & near).filter(word_cosine("l", "h") > similar)
    return stars.unionByName(pairs.select(F.col("l_node").alias("a"), F.col("h_node").alias("b")))


def _side(df: DataFrame, name: str) -> list:
    return [F.col(c).alias(c.replace("words", name) if c.startswith("words") else f"{name}_{c}")
            for c in df.columns if c != "word"]


def _telling_words(spots: DataFrame, similar: float) -> DataFrame:
    """(node, word): the rare words of each name, of which similar names share at least one.

    Words are put in one order for all names, rare ones first.  The first word
    that two names share starts all they have in common; if what a name holds
    from there on is too little for the wanted cosine, they can't reach it.
    """
    counts = spots.select("node", F.explode("words").alias("word")).groupBy("node", "word").agg(F.count(F.lit(1)).alias("times"))
    ranked = counts.join(counts.groupBy("word").agg(F.count(F.lit(1)).alias("names")), "word")
    name = Window.partitionBy("node")
    rest = name.orderBy("names", "word").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    squares = F.col("times") * F.col("times")
    return ranked.withColumn("rest", F.sum(squares).over(rest)).withColumn("whole", F.sum(squares).over(name)).filter(
        # A hair less than the bound, so that rounding loses no pair right at it.
        F.col("rest") > F.col("whole") * (similar * similar - 1e-9)).select("node", "word")
