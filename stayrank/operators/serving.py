"""Serving queries over the ranked hotel table.

Location search matches a key against the province, district and street
names of every hotel, weights each match by its level, adds the best hotels
of the clusters with most matches, and returns a page prefix of the result.

Single-key queries are a filter plus two bounded top-k steps.  The batch
forms answer a whole table of keys in one job: keys are looked up among the
distinct location names first, by an index of short character runs, so the
cost grows with the number of distinct names, never with keys x hotels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayrank.config import DEFAULT, RankConfig
from stayrank.functions.formatting import format_amount, offer_map
from stayrank.functions.text import fold_text
from stayrank.operators.common import broadcast_if_small, keep_first, top_n_per_group
from stayrank.operators.containment import names_containing

SEARCH_COLUMNS = [
    "id", "hotel_cluster", "name", "province_name", "district_name", "street_name", "avg_price", "final_score",
]
LOCATION_LEVELS = ("province_name", "district_name", "street_name")


def location_weights(cfg: RankConfig) -> dict[str, float]:
    return {
        "province_name": cfg.province_weight,
        "district_name": cfg.district_weight,
        "street_name": cfg.street_weight,
    }


def _rows_wanted(page: int, cfg: RankConfig) -> int:
    if page < 0:
        raise ValueError("page must be >= 0")
    return cfg.page_size * page


def _search_order() -> list[Column]:
    return [F.col("final_score").desc_nulls_last(), F.col("id").asc(), F.col("weight").desc()]


def _price_order() -> list[Column]:
    return [F.col("avg_price").asc_nulls_first(), F.col("id").asc()]


def match_rows(hotels: DataFrame, key: str, cfg: RankConfig = DEFAULT, fold: bool = False) -> DataFrame:
    """One row per (hotel, level) whose location name contains ``key``, with the level weight.

    The test is an exact substring test; with ``fold`` both sides are folded
    first (case, accents, outer and repeated white space ignored).
    """
    weights = location_weights(cfg)
    k = fold_text(F.lit(key)) if fold else F.lit(key)

    def name(c: str) -> Column:
        return fold_text(F.col(c)) if fold else F.col(c)

    hits = [F.when(name(c).contains(k), F.lit(w)) for c, w in weights.items()]
    any_hit = reduce(lambda a, b: a | b, [name(c).contains(k) for c in weights])
    return hotels.filter(any_hit).select(
        *SEARCH_COLUMNS, F.explode(F.array_compact(F.array(*hits))).alias("weight"))


def _expansion(hotels: DataFrame, clusters: DataFrame, order: list[Column], size: int) -> DataFrame:
    """The best ``size`` hotels of the given clusters (at most a few cluster rows)."""
    members = hotels.join(F.broadcast(clusters.select("hotel_cluster")), "hotel_cluster", "left_semi")
    return members.orderBy(*order).limit(size)


def _busiest_clusters(matches: DataFrame, n: int) -> DataFrame:
    counts = matches.groupBy("hotel_cluster").agg(F.count(F.lit(1)).alias("matches"))
    return counts.orderBy(F.col("matches").desc(), F.col("hotel_cluster").asc()).limit(n)


def _with_position(limited: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of an already limited result (at most page x page_size rows)."""
    return limited.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def search_candidates(hotels: DataFrame, key: str, cfg: RankConfig = DEFAULT, fold: bool = False) -> DataFrame:
    """All weighted match rows plus the cluster expansion, unordered, with ``weight``."""
    matches = match_rows(hotels, key, cfg, fold).withColumn(
        "final_score", F.col("final_score") * F.col("weight"))
    top = _busiest_clusters(matches, cfg.search_clusters)
    best = _expansion(
        hotels, top, [F.col("final_score").desc_nulls_last(), F.col("id").asc()], cfg.expansion_size)
    expansion = best.select(
        *SEARCH_COLUMNS[:-1],
        (F.col("final_score") * F.lit(cfg.expansion_weight)).alias("final_score"),
        F.lit(cfg.expansion_weight).alias("weight"),
    )
    return matches.unionByName(expansion)


def search_ranked(hotels: DataFrame, key: str, page: int, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Search rows of the first ``page`` pages with their 1-based ``position`` and ``weight``."""
    n = _rows_wanted(page, cfg)
    limited = search_candidates(hotels, key, cfg).orderBy(*_search_order()).limit(n)
    return _with_position(limited, _search_order())


def search_hotels(hotels: DataFrame, key: str, page: int = 1, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Location search, best first: the first ``5 * page`` rows."""
    n = _rows_wanted(page, cfg)
    return search_candidates(hotels, key, cfg).orderBy(*_search_order()).limit(n).select(*SEARCH_COLUMNS)


def lowest_price_candidates(hotels: DataFrame, key: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    matches = match_rows(hotels, key, cfg)
    top = _busiest_clusters(matches, cfg.lowest_price_clusters)
    dearest = _expansion(
        hotels, top, [F.col("avg_price").desc_nulls_last(), F.col("id").asc()], cfg.expansion_size)
    return matches.select(*SEARCH_COLUMNS).unionByName(dearest.select(*SEARCH_COLUMNS))


def lowest_price_ranked(hotels: DataFrame, key: str, page: int, cfg: RankConfig = DEFAULT) -> DataFrame:
    n = _rows_wanted(page, cfg)
    limited = lowest_price_candidates(hotels, key, cfg).orderBy(*_price_order()).limit(n)
    return _with_position(limited, _price_order())


def lowest_price_hotels(hotels: DataFrame, key: str, page: int = 1, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Location search, cheapest first, with the dearest hotels of the busiest cluster added."""
    n = _rows_wanted(page, cfg)
    return lowest_price_candidates(hotels, key, cfg).orderBy(*_price_order()).limit(n).select(*SEARCH_COLUMNS)


def search_folded(hotels: DataFrame, key: str, page: int = 1, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Search that ignores case, accents and padding; each hotel once, at its best row."""
    n = _rows_wanted(page, cfg)
    rows = search_candidates(hotels, key, cfg, fold=True)
    best = keep_first(rows, ["id"], [F.col("final_score").desc_nulls_last(), F.col("weight").desc()])
    return best.orderBy(F.col("final_score").desc_nulls_last(), F.col("id").asc()).limit(n).select(*SEARCH_COLUMNS)


def top_provinces(hotels: DataFrame, page: int = 1, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Provinces by number of ranked hotels (names compared byte for byte)."""
    n = _rows_wanted(page, cfg)
    counts = hotels.groupBy("province_name").agg(F.count(F.lit(1)).alias("hotel_count"))
    return counts.orderBy(F.col("hotel_count").desc(), F.col("province_name").asc()).limit(n)


def trending_provinces_by_logs(
    hotels: DataFrame, logs: DataFrame, page: int | None = 1, cfg: RankConfig = DEFAULT
) -> DataFrame:
    """Provinces by number of logged actions (one per event id) on their ranked hotels.

    Actions are first counted per hotel, which combines on the map side, so
    the hotel that draws a large share of the log costs no more than others.
    ``page=None`` returns every province.
    """
    per_hotel = logs.groupBy("id").agg(F.count(F.lit(1)).alias("actions"))
    located = per_hotel.join(hotels.select("id", "province_name"), "id", "inner")
    counts = located.groupBy("province_name").agg(F.sum("actions").cast("long").alias("action_count"))
    ordered = counts.orderBy(F.col("action_count").desc(), F.col("province_name").asc())
    return ordered if page is None else ordered.limit(_rows_wanted(page, cfg))


def province_mean_score(hotels: DataFrame) -> DataFrame:
    """Provinces by mean final score of their hotels."""
    agg = hotels.groupBy("province_name").agg(
        F.avg("final_score").alias("avg_score"), F.count(F.lit(1)).alias("hotel_count"))
    return agg.orderBy(F.col("avg_score").desc_nulls_last(), F.col("province_name").asc())


# ---------------------------------------------------------------- batch forms

def location_keys(province: DataFrame, district: DataFrame, street: DataFrame) -> DataFrame:
    """Every distinct non-null province, district and street name, as stored."""
    names = province.select("name").unionByName(district.select("name")).unionByName(street.select("name"))
    return names.filter(F.col("name").isNotNull()).select(F.col("name").alias("key")).distinct()


def _located(hotels: DataFrame, cfg: RankConfig, fold: bool) -> DataFrame:
    weights = location_weights(cfg)
    levels = F.array(*[
        F.struct((fold_text(F.col(c)) if fold else F.col(c)).alias("loc"), F.lit(w).alias("weight"))
        for c, w in weights.items()])
    return hotels.select(*SEARCH_COLUMNS, F.explode(levels).alias("_l")).select(
        *SEARCH_COLUMNS, "_l.loc", "_l.weight").filter(F.col("loc").isNotNull())


def batch_match_rows(hotels: DataFrame, keys: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """``match_rows`` for every key of ``keys`` (column ``key``) at once, with ``key``."""
    located = _located(hotels, cfg, fold=False)
    key_locs = names_containing(located.select(F.col("loc").alias("name")), keys).withColumnRenamed("name", "loc")
    return located.join(broadcast_if_small(key_locs, cfg.broadcast_max_rows), "loc", "inner").drop("loc")


def _cluster_best(hotels: DataFrame, order: list[Column], cfg: RankConfig) -> DataFrame:
    """The best ``expansion_size`` hotels of every cluster: at most size x k rows."""
    return top_n_per_group(
        hotels.filter(F.col("hotel_cluster").isNotNull()), ["hotel_cluster"], order, cfg.expansion_size,
    ).drop("_rn")


def _batch_expansion(matches: DataFrame, best: DataFrame, n_clusters: int, order: list[Column],
                     cfg: RankConfig) -> DataFrame:
    counts = matches.groupBy("key", "hotel_cluster").agg(F.count(F.lit(1)).alias("matches"))
    top = top_n_per_group(
        counts, ["key"], [F.col("matches").desc(), F.col("hotel_cluster").asc()], n_clusters)
    joined = top.select("key", "hotel_cluster").join(F.broadcast(best), "hotel_cluster", "inner")
    return top_n_per_group(joined, ["key"], order, cfg.expansion_size).drop("_rn")


def search_batch(hotels: DataFrame, keys: DataFrame, page: int = 2, cfg: RankConfig = DEFAULT) -> DataFrame:
    """``search_hotels(key, page)`` for every key, with its 1-based ``position``."""
    n = _rows_wanted(page, cfg)
    matches = batch_match_rows(hotels, keys, cfg).withColumn(
        "final_score", F.col("final_score") * F.col("weight"))
    order = [F.col("final_score").desc_nulls_last(), F.col("id").asc()]
    best = _cluster_best(hotels.select(*SEARCH_COLUMNS), order, cfg)
    expansion = _batch_expansion(matches, best, cfg.search_clusters, order, cfg).select(
        "key", *SEARCH_COLUMNS[:-1],
        (F.col("final_score") * F.lit(cfg.expansion_weight)).alias("final_score"),
        F.lit(cfg.expansion_weight).alias("weight"))
    rows = matches.unionByName(expansion)
    ranked = top_n_per_group(rows, ["key"], _search_order(), n, rank_col="position")
    return ranked.select("key", F.col("position").cast("int").alias("position"), *SEARCH_COLUMNS)


def lowest_price_batch(hotels: DataFrame, keys: DataFrame, page: int = 2, cfg: RankConfig = DEFAULT) -> DataFrame:
    """``lowest_price_hotels(key, page)`` for every key, with its 1-based ``position``."""
    n = _rows_wanted(page, cfg)
    matches = batch_match_rows(hotels, keys, cfg)
    order = [F.col("avg_price").desc_nulls_last(), F.col("id").asc()]
    best = _cluster_best(hotels.select(*SEARCH_COLUMNS), order, cfg)
    expansion = _batch_expansion(matches, best, cfg.lowest_price_clusters, order, cfg)
    rows = matches.select("key", *SEARCH_COLUMNS).unionByName(expansion.select("key", *SEARCH_COLUMNS))
    ranked = top_n_per_group(rows, ["key"], _price_order(), n, rank_col="position")
    return ranked.select("key", F.col("position").cast("int").alias("position"), *SEARCH_COLUMNS)


# ------------------------------------------------------------------- output

OUTPUT_SERVICES = [
    "cleanliness_score", "meal_score", "location_score", "service_score", "sleep_quality_score", "tours",
    "night_club", "relax_spa", "relax_sauna", "room_service_24_hour", "poolside_bar", "restaurants",
    "shops", "bar",
]
OUTPUT_FIELDS = [
    "id", "name", "address", "logo", "star_number", "checkin_time", "checkout_time", "overall_score",
    "description", "avg_price", "longitude", "latitude", "review_count", "suggest", "image_list",
    "final_score", *OUTPUT_SERVICES,
]


def hotel_output_rows(hotels: DataFrame, images: DataFrame, services: DataFrame) -> DataFrame:
    """Ranked hotels with images and selected services, formatted for output.

    Prices and scores become grouped integer text; numeric nulls (and NaN)
    become 0, text nulls one space, a missing image list an empty list; rows
    that still hold a null, which can only be a missing offer list, are
    dropped.
    """
    joined = hotels.join(images.select("id", "image_list"), "id", "left").join(
        services.select("id", *OUTPUT_SERVICES), "id", "left")
    types = dict(joined.dtypes)

    def shaped(c: str) -> Column:
        if c in ("avg_price", "final_score"):
            return F.coalesce(format_amount(F.col(c)), F.lit(" ")).alias(c)
        if c == "suggest":
            return F.transform("suggest", offer_map).alias(c)
        if c == "image_list":
            return F.coalesce(F.col(c), F.array().cast("array<string>")).alias(c)
        if types[c] == "string":
            return F.coalesce(F.col(c), F.lit(" ")).alias(c)
        if types[c] in ("double", "float"):
            return F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0)).cast(types[c]).alias(c)
        return F.coalesce(F.col(c), F.lit(0)).cast(types[c]).alias(c)

    return joined.filter(F.col("suggest").isNotNull()).select(*[shaped(c) for c in OUTPUT_FIELDS])


def _json_records(ranked: DataFrame, output_rows: DataFrame, cfg: RankConfig, weighted_score: bool) -> DataFrame:
    picked = ranked.select("position", "id", F.col("final_score").alias("_row_score"))
    joined = broadcast_if_small(picked, cfg.broadcast_max_rows).join(output_rows, "id", "inner")
    if weighted_score:
        joined = joined.withColumn("final_score", format_amount(F.col("_row_score")))
    record = F.to_json(F.struct(*[F.col(c) for c in OUTPUT_FIELDS]))
    return joined.select(F.col("position").cast("int").alias("rank"), record.alias("json")).orderBy("rank")


def search_response_json(ranked_rows: DataFrame, output_rows: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Search results as 30-field JSON records; the score is the row's weighted score."""
    return _json_records(ranked_rows, output_rows, cfg, weighted_score=True)


def lowest_price_response_json(ranked_rows: DataFrame, output_rows: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Lowest-price results as 30-field JSON records."""
    return _json_records(ranked_rows, output_rows, cfg, weighted_score=False)


def top_provinces_json(top: DataFrame) -> DataFrame:
    """Top provinces as JSON records {province_name, count}, ranked from 1."""
    kept = top.filter(F.col("province_name").isNotNull())
    order = [F.col("hotel_count").desc(), F.col("province_name").asc()]
    numbered = kept.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    record = F.to_json(F.struct("province_name", F.col("hotel_count").alias("count")))
    return numbered.select(F.col("rank").cast("int").alias("rank"), record.alias("json")).orderBy("rank")
