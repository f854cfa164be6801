"""Answering a whole log of search requests from the ranked hotel table.

Hotels that share province, district and street name match the same keys, so
keys meet such places instead of hotels, and a place brings only as many of its
best hotels as the longest page can show.  Each key is answered once, for the
largest page anyone asked for; a request gets the first part of that answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.config import DEFAULT, RankConfig
from stayrank.functions.text import fold_text
from stayrank.operators.common import broadcast_if_small, top_n_per_group
from stayrank.operators.containment import names_containing
from stayrank.operators.serving import LOCATION_LEVELS, location_weights

SEARCH, LOWEST_PRICE = "search_query", "lowest_price"


def _placed(hotels: DataFrame) -> DataFrame:
    """``hotels`` with ``place``, one value per combination of location names (nulls are kept apart)."""
    return hotels.withColumn("place", F.md5(F.to_json(F.struct(*LOCATION_LEVELS)).cast("binary")))


def _place_names(placed: DataFrame, cfg: RankConfig, fold: bool = False) -> DataFrame:
    """(place, name, weight) for every location name of every place."""
    levels = F.array(*[F.struct(F.col(c).alias("name"), F.lit(w).alias("weight")) for c, w in location_weights(cfg).items()])
    names = placed.select("place", *LOCATION_LEVELS).distinct().select("place", F.inline(levels)).filter("name is not null")
    return names.withColumn("name", fold_text(F.col("name"))) if fold else names


def _hotels_matched(hits: DataFrame, placed: DataFrame) -> DataFrame:
    """(key, hotels): the number of different hotels in the places of ``hits``."""
    sizes = placed.select("place", "id").distinct().groupBy("place").agg(F.count(F.lit(1)).alias("hotels"))
    return hits.select("key", "place").distinct().join(sizes, "place").groupBy("key").agg(F.sum("hotels").alias("hotels"))


def _busiest_hotels(hits: DataFrame, placed: DataFrame, clusters: int, order: list[Column], cfg: RankConfig) -> DataFrame:
    """(key, id, final_score, avg_price): the first hotels of the clusters in which a key matches most."""
    members = placed.groupBy("place", "hotel_cluster").agg(F.count(F.lit(1)).alias("hotels"))
    matches = hits.join(members, "place").groupBy("key", "hotel_cluster").agg(F.sum("hotels").alias("matches"))
    top = top_n_per_group(matches, ["key"], [F.col("matches").desc(), F.col("hotel_cluster").asc()], clusters)
    best = top_n_per_group(placed.filter("hotel_cluster is not null"), ["hotel_cluster"], order, cfg.expansion_size).select(
        "hotel_cluster", "id", "final_score", "avg_price")
    # At most expansion_size rows for each of the clusters.
    joined = top.select("key", "hotel_cluster").join(F.broadcast(best), "hotel_cluster")
    return top_n_per_group(joined, ["key"], order, cfg.expansion_size).select("key", "id", "final_score", "avg_price")


def _search_rows(hits: DataFrame, placed: DataFrame, size: int, cfg: RankConfig) -> tuple[DataFrame, list[Column]]:
    order = [F.col("final_score").desc_nulls_last(), F.col("id").asc()]
    weights = F.explode(F.array(*map(F.lit, location_weights(cfg).values()))).alias("weight")
    weighted = placed.select("place", "id", "final_score", weights).withColumn("final_score", F.col("final_score") * F.col("weight"))
    best = top_n_per_group(weighted, ["place", "weight"], order, size).drop("_rn")
    added = _busiest_hotels(hits, placed, cfg.search_clusters, order, cfg).select(
        "key", "id", (F.col("final_score") * cfg.expansion_weight).alias("final_score"), F.lit(cfg.expansion_weight).alias("weight"))
    rows = hits.join(best, ["place", "weight"]).select("key", "id", "final_score", "weight").unionByName(added)
    return rows, [*order, F.col("weight").desc()]


def _price_rows(hits: DataFrame, placed: DataFrame, size: int, cfg: RankConfig) -> tuple[DataFrame, list[Column]]:
    order = [F.col("avg_price").asc_nulls_first(), F.col("id").asc()]
    best = top_n_per_group(placed.select("place", "id", "avg_price"), ["place"], order, size).drop("_rn")
    dearest = [F.col("avg_price").desc_nulls_last(), F.col("id").asc()]
    added = _busiest_hotels(hits, placed, cfg.lowest_price_clusters, dearest, cfg).select("key", "id", "avg_price")
    return hits.join(best, "place").select("key", "id", "avg_price").unionByName(added), order


def answer_search_requests(hotels: DataFrame, requests: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """The hotels each search or lowest-price request gets, in order, and how many match its key.

    Repeated deliveries count once; requests without a key, of another
    endpoint or below page 1 are left out.
    """
    counted = requests.filter(F.col("endpoint").isin(SEARCH, LOWEST_PRICE) & F.col("search_key").isNotNull() & (F.col("page") >= 1))
    asked = counted.select("id", "endpoint", "search_key", "page").distinct()
    wanted = asked.groupBy("endpoint", F.col("search_key").alias("key")).agg((F.max("page") * cfg.page_size).alias("size")).checkpoint()
    longest = wanted.agg(F.max("size")).first()[0] or 0
    placed = _placed(hotels)
    names = _place_names(placed, cfg)
    hits = names_containing(names, wanted).join(names, "name").select("key", "place", "weight").checkpoint()
    answers = None
    for endpoint, rows_of in ((SEARCH, _search_rows), (LOWEST_PRICE, _price_rows)):
        keys = wanted.filter(F.col("endpoint") == endpoint).select("key", "size")
        rows, order = rows_of(hits.join(keys.select("key"), "key", "left_semi"), placed, longest, cfg)
        ranked = top_n_per_group(rows, ["key"], order, longest, "position").join(keys, "key").filter("position <= size")
        part = ranked.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("position", "id")))["id"].alias("hotel_ids")).select(
            F.lit(endpoint).alias("endpoint"), F.col("key").alias("search_key"), "hotel_ids")
        answers = part if answers is None else answers.unionByName(part)
    matched = _hotels_matched(hits, placed).withColumnRenamed("key", "search_key")
    found = broadcast_if_small(answers.join(matched, "search_key").checkpoint(), cfg.broadcast_max_rows)
    prefix = F.slice("hotel_ids", F.lit(1), F.col("page") * cfg.page_size)
    return asked.join(found, ["endpoint", "search_key"], "left").select(
        "id", "endpoint", "search_key", "page", F.coalesce("hotels", F.lit(0)).cast("long").alias("matched_hotels"),
        F.coalesce(prefix, F.array().cast("array<bigint>")).alias("hotel_ids"))


def failed_search_keys(hotels: DataFrame, keys: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Keys (search_key, requests) that no location name contains, and how many hotels a folded search finds for them."""
    placed = _placed(hotels)
    typed = keys.select(F.col("search_key").alias("key"), "requests")
    failed = typed.join(names_containing(_place_names(placed, cfg), typed).select("key").distinct(), "key", "left_anti").select(
        F.col("key").alias("search_key"), "requests", fold_text(F.col("key")).alias("key")).checkpoint()
    names = _place_names(placed, cfg, fold=True)
    found = _hotels_matched(names_containing(names, failed).join(names, "name"), placed)
    return failed.join(found, "key", "left").select(
        "search_key", "requests", F.coalesce("hotels", F.lit(0)).cast("long").alias("folded_hotels"))
