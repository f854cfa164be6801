"""Runnable jobs: each takes a session and the folder of raw sources.

Every job reads the whole source tables and returns a lazy DataFrame (or,
for the staged build, the table it wrote).  Jobs that write keep their
output under the shared folder named by ``spark.checkpoint.dir``.  Serving
jobs build the ranked hotel table first and cut its lineage with a reliable
checkpoint, as the serving side would read it from storage.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.config import DEFAULT, RankConfig
from stayrank.operators import analytics, candidates, evaluation, extras, ml, quality, recommend, requests, serving
from stayrank.operators.outcomes import search_outcomes as outcomes_of
from stayrank.operators.places import nearest_places as places_near
from stayrank.operators.same_hotels import hotels_from_listings as group_listings
from stayrank.operators.visibility import position_bias_model as fit_position_bias
from stayrank.operators.clean import distinct_events
from stayrank.plans import refresh, stages
from stayrank.plans.pipeline import HotelBuild
from stayrank.session import ensure_checkpointing, new_run_folder
from stayrank.sources.readers import check_sources, read_source, read_sources, source_path
from stayrank.sources.schemas import PLACE, SEARCH_REQUEST, SOURCE_NAMES, SOURCE_SCHEMAS
from stayrank.sources.sinks import IncompleteTable, read_markers, read_table, write_json_lines, write_table
from stayrank.sources.text import TextTable, text_path, write_text


def _build(spark: SparkSession, source_dir: str, cfg: RankConfig) -> HotelBuild:
    return HotelBuild(spark, source_dir, cfg)


def ranked_table(build: HotelBuild) -> DataFrame:
    """The ranked hotel table, materialised once with its lineage cut."""
    ensure_checkpointing(build.spark)
    return build.rank_hotels.checkpoint(eager=True)


def busiest_province(hotels: DataFrame) -> str | None:
    """Name of the province with most ranked hotels: the default search key."""
    row = serving.top_provinces(hotels, 1).filter(F.col("province_name").isNotNull()).first()
    return row["province_name"] if row else None


# ---------------------------------------------------------------- stage one

def listing_mean_price(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).listing_mean_price


def clean_listings(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).clean_listings


def clean_services(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).clean_services


def resolve_hotel_location(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).resolve_hotel_location


def clean_reviews(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).clean_reviews


def clean_logs(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).clean_logs


def accept_matches(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).accept_matches


# ---------------------------------------------------------------- stage two

def listing_hotel_bridge(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).listing_hotel_bridge


def consolidate_offers(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).consolidate_offers


def repair_coordinates(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).repair_coordinates


def map_reviews(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).map_reviews


def consolidated_hotels(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).consolidated_hotels


def consolidate_services(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).consolidate_services


def top_images(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).top_images


def map_logs(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).map_logs


def match_candidates(spark, source_dir, cfg=DEFAULT, out_dir=None):
    """Write the table of hotels that each cleaned listing may belong to, and return it."""
    folder = out_dir or new_run_folder(spark, "match-candidates")
    b = _build(spark, source_dir, cfg)
    candidates.match_candidates(b.clean_listings, b.source("roothotel_info"), cfg).write.parquet(folder)
    return spark.read.parquet(folder)


# ------------------------------------------------------- stages three, four

def cluster_hotels_by_location(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).cluster_assignment


def cluster_stats(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).cluster_stats


def review_score(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).review_score


def price_score(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).price_score


def service_score(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).service_score


def service_price_score(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).service_price_score


def rank_hotels(spark, source_dir, cfg=DEFAULT):
    return _build(spark, source_dir, cfg).rank_hotels


# ------------------------------------------------------------ staged build

def _staged(spark: SparkSession, source_dir: str, upto: str, cfg: RankConfig, out_dir: str | None = None,
            build_id: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_folder(spark, "build")
    build_id = build_id or uuid.uuid4().hex
    result = stages.preprocess_stage(spark, source_dir, out_dir, build_id, cfg)
    if upto == "preprocess":
        return result
    result = stages.mapping_stage(spark, source_dir, out_dir, build_id, cfg)
    if upto == "mapping":
        return result
    result = stages.clustering_stage(spark, out_dir, build_id, cfg)
    if upto == "clustering":
        return result
    return stages.ranking_stage(spark, out_dir, build_id, cfg)


def preprocess_stage(spark, source_dir, cfg=DEFAULT, out_dir=None, build_id=None):
    return _staged(spark, source_dir, "preprocess", cfg, out_dir, build_id)


def mapping_stage(spark, source_dir, cfg=DEFAULT, out_dir=None, build_id=None):
    return _staged(spark, source_dir, "mapping", cfg, out_dir, build_id)


def clustering_stage(spark, source_dir, cfg=DEFAULT, out_dir=None, build_id=None):
    return _staged(spark, source_dir, "clustering", cfg, out_dir, build_id)


def ranking_stage(spark, source_dir, cfg=DEFAULT, out_dir=None, build_id=None):
    return _staged(spark, source_dir, "ranking", cfg, out_dir, build_id)


def full_build(spark, source_dir, cfg=DEFAULT, out_dir=None, as_of=None, seed=None, build_id=None):
    out_dir = out_dir or new_run_folder(spark, "build")
    return stages.full_build(spark, source_dir, out_dir, as_of, seed, build_id, cfg)


def full_build_from_text(spark, source_dir, cfg=DEFAULT, text_dir=None, out_dir=None):
    """Run the full build from text files of the sources in ``text_dir``; malformed records go to its quarantine table.

    Without ``text_dir`` the Parquet sources are exported as text first.
    """
    out_dir = out_dir or new_run_folder(spark, "build-from-text")
    if text_dir is None:
        text_dir = new_run_folder(spark, "source-text")
        for name in SOURCE_NAMES:
            write_text(read_source(spark, source_dir, name), text_path(text_dir, name))
    return build_from_text(spark, text_dir, out_dir, cfg)


def build_from_text(spark, text_dir, out_dir, cfg=DEFAULT):
    tables = {name: TextTable(spark, text_path(text_dir, name), SOURCE_SCHEMAS[name]) for name in SOURCE_NAMES}
    malformed = [t.malformed().select(F.lit(name).alias("table_name"), "record") for name, t in tables.items()]
    write_table(reduce(DataFrame.unionByName, malformed), out_dir, "quarantine", uuid.uuid4().hex)
    return stages.full_build(spark, text_dir, out_dir, cfg=cfg, sources={name: t.rows() for name, t in tables.items()})


#: Sources that keep arriving, with the time of each row.
ARRIVING = {"hotel_price_daily": "crawled_at", "hotel_review": "review_datetime", "hotel_logging": "created_at"}


def refresh_build(spark, source_dir, cfg=DEFAULT, since="2020-09-01T00:00:00Z", out_dir=None):
    """Bring the build under ``out_dir`` up to date with the prices, reviews and log rows from ``since`` on.

    Where no build is stored yet, one is made of the rows before that time.
    """
    out_dir = out_dir or new_run_folder(spark, "refreshed-build")
    start = F.lit(since).cast("timestamp")
    sources = {name: (read_source(spark, source_dir, name), F.col(time)) for name, time in ARRIVING.items()}
    if "hotel_table" not in read_markers(spark, out_dir):
        stages.full_build(spark, source_dir, out_dir, cfg=cfg, sources={n: df.filter(time < start) for n, (df, time) in sources.items()})
    arrived = {n: df.filter(time >= start) for n, (df, time) in sources.items()}
    return refresh.refresh_build(spark, source_dir, out_dir, arrived, re.sub("[^0-9A-Za-z]", "", since), cfg)


# ----------------------------------------------------------------- serving

def search_hotels(spark, source_dir, key=None, page=2, cfg=DEFAULT):
    """Location search over the ranked table built from the sources.

    ``key`` defaults to the province with most ranked hotels; ``page`` p
    returns the first 5 p rows.  The other single-key jobs take the same
    parameters.
    """
    hotels = ranked_table(_build(spark, source_dir, cfg))
    key = busiest_province(hotels) if key is None else key
    return serving.search_hotels(hotels, key or "", page, cfg)


def lowest_price_hotels(spark, source_dir, key=None, page=2, cfg=DEFAULT):
    hotels = ranked_table(_build(spark, source_dir, cfg))
    key = busiest_province(hotels) if key is None else key
    return serving.lowest_price_hotels(hotels, key or "", page, cfg)


def search_folded(spark, source_dir, key=None, page=2, cfg=DEFAULT):
    hotels = ranked_table(_build(spark, source_dir, cfg))
    key = busiest_province(hotels) if key is None else key
    return serving.search_folded(hotels, key or "", page, cfg)


def top_provinces(spark, source_dir, page=2, cfg=DEFAULT):
    return serving.top_provinces(_build(spark, source_dir, cfg).rank_hotels, page, cfg)


def _keys(spark, source_dir):
    return serving.location_keys(*(read_source(spark, source_dir, n) for n in ("province", "district", "street")))


def search_batch(spark, source_dir, page=2, cfg=DEFAULT, out_dir=None):
    """Search for every location name; with ``out_dir`` also written partitioned by key."""
    result = serving.search_batch(ranked_table(_build(spark, source_dir, cfg)), _keys(spark, source_dir), page, cfg)
    if out_dir:
        result.write.mode("overwrite").partitionBy("key").parquet(out_dir)
    return result


def lowest_price_batch(spark, source_dir, page=2, cfg=DEFAULT):
    return serving.lowest_price_batch(ranked_table(_build(spark, source_dir, cfg)), _keys(spark, source_dir), page, cfg)


def served_hotels(spark, source_dir, cfg=DEFAULT, build_dir=None):
    """The ranked hotel table that a full build stored under ``build_dir``; it is built only where there is none."""
    if build_dir is None:
        return ranked_table(_build(spark, source_dir, cfg))
    try:
        return read_table(spark, build_dir, "hotel_table")
    except IncompleteTable:
        return stages.full_build(spark, source_dir, build_dir, cfg=cfg)


def _requests(spark, source_dir):
    return spark.read.schema(SEARCH_REQUEST).parquet(source_path(source_dir, "search_request"))


def answer_search_requests(spark, source_dir, cfg=DEFAULT, build_dir=None, out_dir=None):
    """Answer the logged requests from the stored hotel table; write the answers by request id and return them."""
    folder = out_dir or new_run_folder(spark, "search-answers")
    answers = requests.answer_search_requests(served_hotels(spark, source_dir, cfg, build_dir), _requests(spark, source_dir), cfg)
    answers.repartitionByRange("id").sortWithinPartitions("id").write.parquet(folder)
    return spark.read.parquet(folder)


def failed_search_keys(spark, source_dir, cfg=DEFAULT, build_dir=None):
    keys = recommend.search_keys_from_log(_requests(spark, source_dir))
    return requests.failed_search_keys(served_hotels(spark, source_dir, cfg, build_dir), keys, cfg)


def search_outcomes(spark, source_dir, cfg=DEFAULT):
    return outcomes_of(_requests(spark, source_dir), read_source(spark, source_dir, "hotel_logging"))


def trending_provinces_by_logs(spark, source_dir, page=2, cfg=DEFAULT):
    build = _build(spark, source_dir, cfg)
    events = distinct_events(build.source("hotel_logging"), ["hotel_id"]).select(
        F.col("id").alias("logging_id"), F.col("hotel_id").alias("id"))
    return serving.trending_provinces_by_logs(build.rank_hotels, events, page, cfg)


def province_mean_score(spark, source_dir, cfg=DEFAULT):
    return serving.province_mean_score(_build(spark, source_dir, cfg).rank_hotels)


def _output_rows(build: HotelBuild, hotels: DataFrame) -> DataFrame:
    return serving.hotel_output_rows(hotels, build.top_images, build.consolidate_services)


def _page_rows(build: HotelBuild, hotels: DataFrame, ranked: DataFrame) -> DataFrame:
    """Output rows of the hotels on one result page; images and services of others are never joined."""
    page = build.only(ranked)
    return _output_rows(page, hotels.join(F.broadcast(ranked.select("id").distinct()), "id", "left_semi"))


def hotel_output_rows(spark, source_dir, cfg=DEFAULT):
    build = _build(spark, source_dir, cfg)
    return _output_rows(build, build.rank_hotels)


def search_response_json(spark, source_dir, key=None, page=2, cfg=DEFAULT, out_dir=None):
    """Search results as JSON records; written as JSON lines under the shared folder."""
    build = _build(spark, source_dir, cfg)
    hotels = ranked_table(build)
    key = busiest_province(hotels) if key is None else key
    ranked = serving.search_ranked(hotels, key or "", page, cfg).checkpoint()
    records = serving.search_response_json(ranked, _page_rows(build, hotels, ranked), cfg).checkpoint()
    write_json_lines(records, out_dir or new_run_folder(spark, "search-json"))
    return records


def lowest_price_response_json(spark, source_dir, key=None, page=2, cfg=DEFAULT, out_dir=None):
    build = _build(spark, source_dir, cfg)
    hotels = ranked_table(build)
    key = busiest_province(hotels) if key is None else key
    ranked = serving.lowest_price_ranked(hotels, key or "", page, cfg).checkpoint()
    records = serving.lowest_price_response_json(ranked, _page_rows(build, hotels, ranked), cfg).checkpoint()
    write_json_lines(records, out_dir or new_run_folder(spark, "lowest-price-json"))
    return records


def top_provinces_json(spark, source_dir, page=2, cfg=DEFAULT, out_dir=None):
    hotels = _build(spark, source_dir, cfg).rank_hotels
    records = serving.top_provinces_json(serving.top_provinces(hotels, page, cfg))
    write_json_lines(records, out_dir or new_run_folder(spark, "provinces-json"))
    return records


# --------------------------------------------------------------- analytics

def hotel_price_spread(spark, source_dir, cfg=DEFAULT):
    b = _build(spark, source_dir, cfg)
    return analytics.hotel_price_spread(b.listing_hotel_bridge, b.clean_listings)


def cheapest_offer_per_hotel(spark, source_dir, cfg=DEFAULT):
    b = _build(spark, source_dir, cfg)
    return analytics.cheapest_offer_per_hotel(b.listing_hotel_bridge, b.clean_listings)


def daily_price_calendar(spark, source_dir, cfg=DEFAULT):
    b = _build(spark, source_dir, cfg)
    return analytics.daily_price_calendar(b.source("hotel_price_daily"), b.listing_hotel_bridge)


def latest_listing_price(spark, source_dir, cfg=DEFAULT):
    return analytics.latest_listing_price(read_source(spark, source_dir, "hotel_price_daily"))


def price_unit_anomalies(spark, source_dir, cfg=DEFAULT):
    return analytics.price_unit_anomalies(read_source(spark, source_dir, "hotel_price_daily"))


def stale_listing_prices(spark, source_dir, cfg=DEFAULT, max_age_days=7):
    return analytics.stale_listing_prices(
        read_source(spark, source_dir, "hotel_price_daily"), cfg.as_of_literal(), max_age_days)


def stale_prices_by_provider(spark, source_dir, cfg=DEFAULT, max_age_days=7):
    return analytics.stale_prices_by_provider(
        read_source(spark, source_dir, "hotel_price_daily"), cfg.as_of_literal(), max_age_days)


def hotel_review_velocity(spark, source_dir, cfg=DEFAULT):
    return analytics.hotel_review_velocity(_build(spark, source_dir, cfg).map_reviews, cfg.as_of_literal())


def review_monthly_trend(spark, source_dir, cfg=DEFAULT):
    return analytics.review_monthly_trend(_build(spark, source_dir, cfg).map_reviews)


def duplicate_reviews(spark, source_dir, cfg=DEFAULT):
    return analytics.duplicate_reviews(read_source(spark, source_dir, "hotel_review"))


def hotel_counts_rollup(spark, source_dir, cfg=DEFAULT):
    return analytics.hotel_counts_rollup(_build(spark, source_dir, cfg).resolve_hotel_location)


def hotel_action_funnel(spark, source_dir, cfg=DEFAULT):
    return analytics.hotel_action_funnel(read_source(spark, source_dir, "hotel_logging"))


def session_conversion(spark, source_dir, cfg=DEFAULT):
    return analytics.session_conversion(read_source(spark, source_dir, "hotel_logging"))


def click_position_bias(spark, source_dir, cfg=DEFAULT):
    return analytics.click_position_bias(read_source(spark, source_dir, "hotel_logging"))


def scored_hotels(spark, source_dir, cfg=DEFAULT):
    """Every ranked hotel with its final score and the scores that went into it, all of one run."""
    build = _build(spark, source_dir, cfg)
    build = HotelBuild(spark, source_dir, cfg, {  # the clusters are kept, so that all scores share them
        "consolidated_hotels": build.consolidated_hotels, "map_reviews": build.map_reviews,
        "consolidate_services": build.consolidate_services, "cluster_assignment": build.cluster_assignment.checkpoint()})
    return build.rank_hotels.select("id", "final_score").join(
        build.review_score.select("id", "final_review_score"), "id").join(build.service_price_score, "id")


def evaluate_ranking(spark, source_dir, cfg=DEFAULT):
    return evaluation.evaluate_ranking(scored_hotels(spark, source_dir, cfg), hotel_action_funnel(spark, source_dir), cfg)


def approx_unique_users_per_hotel(spark, source_dir, cfg=DEFAULT):
    return analytics.approx_unique_users_per_hotel(read_source(spark, source_dir, "hotel_logging"))


def approx_price_quantiles_by_province(spark, source_dir, cfg=DEFAULT):
    return analytics.approx_price_quantiles_by_province(_build(spark, source_dir, cfg).consolidate_offers)


# ----------------------------------------------------------------- quality

def source_validation_report(spark, source_dir, cfg=DEFAULT):
    check_sources(spark, source_dir)
    return quality.source_validation_report(read_sources(spark, source_dir), cfg)


def rejected_listings(spark, source_dir, cfg=DEFAULT, out_dir=None):
    """Write the rejected listings to a quarantine table and return it."""
    b = _build(spark, source_dir, cfg)
    quarantine = out_dir or new_run_folder(spark, "rejected-listings")
    quality.rejected_listings(b.source("hotel_mapping"), b.source("hotel_price_daily")).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def rejected_hotels(spark, source_dir, cfg=DEFAULT):
    return quality.rejected_hotels(_build(spark, source_dir, cfg).consolidate_offers, cfg)


def unmatched_listings(spark, source_dir, cfg=DEFAULT):
    b = _build(spark, source_dir, cfg)
    return quality.unmatched_listings(b.clean_listings, b.listing_hotel_bridge, b.source("cosine_hotel"))


def ambiguous_matches(spark, source_dir, cfg=DEFAULT):
    return quality.ambiguous_matches(read_source(spark, source_dir, "cosine_hotel"), cfg)


def provider_coverage(spark, source_dir, cfg=DEFAULT):
    b = _build(spark, source_dir, cfg)
    return quality.provider_coverage(b.source("hotel_mapping"), b.clean_listings, b.listing_hotel_bridge)


# ------------------------------------------------------------------ extras

def normalize_hotel_names(spark, source_dir, cfg=DEFAULT):
    b = _build(spark, source_dir, cfg)
    return extras.normalize_hotel_names(b.source("roothotel_info"), b.source("hotel_mapping"), cfg)


def review_excerpts(spark, source_dir, cfg=DEFAULT):
    b = _build(spark, source_dir, cfg)
    return extras.review_excerpts(b.source("hotel_review"), b.listing_hotel_bridge, cfg)


def location_distances(spark, source_dir, cfg=DEFAULT):
    return extras.location_distances(_build(spark, source_dir, cfg).consolidated_hotels)


def hotels_from_listings(spark, source_dir, cfg=DEFAULT, out_dir=None):
    """Write one hotel per group of equal listings, described by its first listing; return each listing's hotel."""
    folder = out_dir or new_run_folder(spark, "hotels-from-listings")
    ensure_checkpointing(spark)
    listings = _build(spark, source_dir, cfg).clean_listings.checkpoint()
    grouped = group_listings(listings, cfg).checkpoint()
    described = listings.select(
        F.col("hotel_id").alias("id"), F.col("name_mapping").alias("name"), F.col("address_mapping").alias("address"),
        F.col("longitude_mapping").alias("longitude"), F.col("latitude_mapping").alias("latitude"))
    described.join(grouped.select("id", "listings").distinct(), "id").write.parquet(folder)
    return grouped


def nearest_places(spark, source_dir, cfg=DEFAULT, out_dir=None):
    """Write the nearest places of interest of every hotel, grouped by hotel, and return them."""
    folder = out_dir or new_run_folder(spark, "nearest-places")
    places = spark.read.schema(PLACE).parquet(source_path(source_dir, "place"))
    near = places_near(_build(spark, source_dir, cfg).repair_coordinates, places)
    near.repartition("id").sortWithinPartitions("id", "category", "position").write.parquet(folder)
    return spark.read.parquet(folder)


# ---------------------------------------------------------------------- ML

def position_bias_model(spark, source_dir, cfg=DEFAULT, out_dir=None):
    """Write the appeal of every hotel, grouped by hotel; return it with the visibility of the positions."""
    folder = out_dir or new_run_folder(spark, "hotel-appeals")
    ensure_checkpointing(spark)
    model = fit_position_bias(_build(spark, source_dir, cfg).clean_logs).checkpoint()
    model.filter("kind = 'hotel'").drop("kind").repartition("id").write.parquet(folder)
    return model


def click_through_model(spark, source_dir, cfg=DEFAULT, model_path=None):
    events = _build(spark, source_dir, cfg).clean_logs
    return ml.click_through_model(events, cfg, model_path or new_run_folder(spark, "click-model"))


def hotel_booking_propensity(spark, source_dir, cfg=DEFAULT):
    build = _build(spark, source_dir, cfg)
    model = ml.fit_click_model(build.clean_logs, cfg)
    hotels = ranked_table(build)
    return ml.hotel_booking_propensity(hotels, build.map_logs, model, cfg)


# ---------------------------------------------------- recommendation and keys

def similar_hotels(spark, source_dir, cfg=DEFAULT, out_dir=None):
    """Write the table of hotels chosen in the same sessions, grouped by hotel, and return it."""
    folder = out_dir or new_run_folder(spark, "similar-hotels")
    similar = recommend.similar_hotels(_build(spark, source_dir, cfg).map_logs)
    similar.repartition("id").sortWithinPartitions("id", "position").write.parquet(folder)
    return spark.read.parquet(folder)


def recommend_hotels(spark, source_dir, cfg=DEFAULT, out_dir=None):
    """Write up to ten recommended hotels per signed-in user, grouped by user, and return them."""
    folder = out_dir or new_run_folder(spark, "recommended-hotels")
    logs = _build(spark, source_dir, cfg).map_logs
    found = recommend.recommend_hotels(logs, similar_hotels(spark, source_dir, cfg))
    found.repartition("user_id").sortWithinPartitions("user_id", "position").write.parquet(folder)
    return spark.read.parquet(folder)


def search_keys_from_log(spark, source_dir, cfg=DEFAULT, out_dir=None):
    """Write the keys users typed as a table the batch search takes as its keys, and return them with counts."""
    folder = out_dir or new_run_folder(spark, "search-keys")
    recommend.search_keys_from_log(_requests(spark, source_dir)).withColumnRenamed("search_key", "key").write.parquet(folder)
    return spark.read.parquet(folder).withColumnRenamed("key", "search_key")
