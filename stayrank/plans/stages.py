"""The four written stages of the ranking build and the full build.

Each stage reads what the former stage wrote (never its in-memory frames),
writes its tables as a full refresh, and returns one row per table with its
row count.  A stage is resumable: with the same ``build_id`` a rerun after
a stop skips the tables that are already complete.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.config import DEFAULT, RankConfig
from stayrank.operators.clean import listing_price_totals, mean_of_totals
from stayrank.plans.pipeline import HotelBuild
from stayrank.sources.readers import check_sources
from stayrank.sources.sinks import (
    IncompleteTable, counts_frame, prepare_markers, read_markers, read_table, write_table)

PREPROCESS_SOURCES = [
    "hotel_mapping", "hotel_price_daily", "hotel_quality", "hotel_facility", "roothotel_info",
    "province", "district", "street", "hotel_review", "hotel_logging", "cosine_hotel",
]

# Written table name -> build table it holds, per stage.
PREPROCESS_TABLES = {
    "hotel_mapping": "clean_listings",
    "hotel_service": "clean_services",
    "root_hotel": "resolve_hotel_location",
    "hotel_review": "clean_reviews",
    "hotel_logging": "clean_logs",
    "cosine_similar": "accept_matches",
}
# Source -> stage-one table built from it, for the load report.
SOURCE_FEEDS = {
    "hotel_mapping": "hotel_mapping",
    "hotel_price_daily": "hotel_mapping",
    "hotel_quality": "hotel_service",
    "hotel_facility": "hotel_service",
    "roothotel_info": "root_hotel",
    "province": "root_hotel",
    "district": "root_hotel",
    "street": "root_hotel",
    "hotel_review": "hotel_review",
    "hotel_logging": "hotel_logging",
    "cosine_hotel": "cosine_similar",
}
MAPPING_TABLES = {
    "mapping_domain_hotel": "listing_hotel_bridge",
    "mapping_service": "consolidate_services",
    "mapping_review": "map_reviews",
    "mapping_image_list": "top_images",
    "mapping_root": "consolidated_hotels",
    "mapping_logging": "map_logs",
}
CLUSTERING_TABLES = {
    "mapping_review_score": "review_score",
    "service_price_score": "service_price_score",
}
RANKING_TABLES = {"hotel_table": "rank_hotels"}


def _write_all(spark: SparkSession, out_dir: str, build_id: str,
               tables: list[tuple[str, Callable[[], DataFrame]]]) -> list[tuple[str, int]]:
    """Write the tables that are not complete yet for this build; return all row counts.

    The tables of one call do not depend on each other, so their writes are
    submitted as concurrent Spark jobs and share the executors.
    """
    prepare_markers(spark, out_dir)
    markers = read_markers(spark, out_dir, build_id)

    def one(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, int]:
        name, make = item
        done = markers.get(name)
        if done:
            return name, done["row_count"]
        return name, write_table(make(), out_dir, name, build_id)

    if len(tables) == 1:
        return [one(tables[0])]
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        return list(pool.map(one, tables))


def _stored(spark: SparkSession, out_dir: str, build_id: str, mapping: dict[str, str]) -> dict[str, DataFrame]:
    """The written tables of ``mapping``, each required to be complete for this build."""
    markers = read_markers(spark, out_dir, build_id)
    missing = [n for n in mapping if n not in markers]
    if missing:
        raise IncompleteTable(f"{missing} not complete for build {build_id}")
    return {attr: read_table(spark, out_dir, name, build_id) for name, attr in mapping.items()}


def preprocess_stage(spark: SparkSession, source_dir: str, out_dir: str, build_id: str,
                     cfg: RankConfig = DEFAULT, sources: dict[str, DataFrame] | None = None) -> DataFrame:
    """Stage one: check and read the sources, clean them, write six keyed tables.

    ``sources`` replaces source tables by name.  The price totals per listing
    are stored too, so that a refresh can add later crawls to them.
    """
    check_sources(spark, source_dir, [n for n in PREPROCESS_SOURCES if n not in (sources or {})])
    build = HotelBuild(spark, source_dir, cfg, sources)
    _write_all(spark, out_dir, build_id, [("price_totals", lambda: listing_price_totals(build.source("hotel_price_daily")))])
    build = HotelBuild(spark, source_dir, cfg, {
        **(sources or {}), "listing_mean_price": mean_of_totals(read_table(spark, out_dir, "price_totals", build_id))})
    counts = _write_all(spark, out_dir, build_id,
                        [(name, lambda a=attr: getattr(build, a)) for name, attr in PREPROCESS_TABLES.items()])
    written = dict(counts)
    report = None
    for src, table in SOURCE_FEEDS.items():
        part = build.source(src).agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(src).alias("source_name"), "rows_read", F.lit(table).alias("written_table"),
            F.lit(written[table]).cast("long").alias("rows_kept"))
        report = part if report is None else report.unionByName(part)
    _write_all(spark, out_dir, build_id, [("load_report", lambda: report)])
    return counts_frame(spark, counts)


def mapping_stage(spark: SparkSession, source_dir: str, out_dir: str, build_id: str,
                  cfg: RankConfig = DEFAULT, sources: dict[str, DataFrame] | None = None) -> DataFrame:
    """Stage two: link listings to hotels from the stored stage-one tables; write six tables."""
    images = {n: df for n, df in (sources or {}).items() if n == "hotel_image"}
    check_sources(spark, source_dir, [n for n in ("hotel_image",) if n not in images])
    stage_one = images | _stored(spark, out_dir, build_id, PREPROCESS_TABLES)
    counts = _write_all(spark, out_dir, build_id, [(
        "mapping_domain_hotel", lambda: HotelBuild(
            spark, source_dir, cfg, stage_one, materialize=False).listing_hotel_bridge)])
    # The rest of the stage reads the bridge as written; each table has one use here, so none is checkpointed first.
    tables = {**stage_one, "listing_hotel_bridge": read_table(spark, out_dir, "mapping_domain_hotel", build_id)}
    build = HotelBuild(spark, source_dir, cfg, tables, materialize=False)
    rest = [(n, lambda a=a: getattr(build, a)) for n, a in MAPPING_TABLES.items() if n != "mapping_domain_hotel"]
    counts += _write_all(spark, out_dir, build_id, rest)
    return counts_frame(spark, counts)


def clustering_stage(spark: SparkSession, out_dir: str, build_id: str, cfg: RankConfig = DEFAULT,
                     stored: dict[str, DataFrame] | None = None) -> DataFrame:
    """Stage three: cluster the stored hotels, keep the assignment, write the two score tables.

    ``stored`` gives the stage-two tables where they lie elsewhere than under ``out_dir``.
    """
    stored = stored or _stored(spark, out_dir, build_id, {
        "mapping_root": "consolidated_hotels", "mapping_review": "map_reviews",
        "mapping_service": "consolidate_services"})
    build = HotelBuild(spark, None, cfg, stored)
    run = spark.createDataFrame(
        [(cfg.seed, cfg.clusters, cfg.kmeans_restarts, build_id)],
        "seed long, clusters_requested int, restarts int, build_id string")
    _write_all(spark, out_dir, build_id, [
        ("hotel_cluster", lambda: build.cluster_assignment), ("cluster_run", lambda: run)])
    scored = HotelBuild(spark, None, cfg, {
        **stored, "cluster_assignment": read_table(spark, out_dir, "hotel_cluster", build_id)})
    counts = _write_all(spark, out_dir, build_id,
                        [(n, lambda a=a: getattr(scored, a)) for n, a in CLUSTERING_TABLES.items()])
    return counts_frame(spark, counts)


def ranking_stage(spark: SparkSession, out_dir: str, build_id: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Stage four: combine the stored scores into the ranked hotel table and write it."""
    stored = _stored(spark, out_dir, build_id, {
        "mapping_root": "consolidated_hotels", "mapping_review_score": "review_score",
        "service_price_score": "service_price_score"})
    build = HotelBuild(spark, None, cfg, stored)
    _write_all(spark, out_dir, build_id, [("hotel_table", lambda: build.rank_hotels)])
    return read_table(spark, out_dir, "hotel_table", build_id)


def full_build(spark: SparkSession, source_dir: str, out_dir: str, as_of: dt.date | None = None,
               seed: int | None = None, build_id: str | None = None, cfg: RankConfig = DEFAULT,
               sources: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run the four stages in order, from raw sources to the ranked hotel table.

    Passing the ``build_id`` of a stopped run resumes it: every table that
    run completed is kept and the first incomplete one is redone.
    """
    changes = {}
    if as_of is not None:
        changes["as_of"] = as_of
    if seed is not None:
        changes["seed"] = seed
    cfg = dataclasses.replace(cfg, **changes)
    build_id = build_id or uuid.uuid4().hex
    preprocess_stage(spark, source_dir, out_dir, build_id, cfg, sources)
    mapping_stage(spark, source_dir, out_dir, build_id, cfg, sources)
    clustering_stage(spark, out_dir, build_id, cfg)
    return ranking_stage(spark, out_dir, build_id, cfg)
