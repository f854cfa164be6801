"""Streaming jobs: mapped log, hourly actions, trending provinces, listing prices.

Each job runs until the available input is processed (``availableNow``),
keeps its progress in a checkpoint folder, and can be restarted from it
without losing or double counting an event, however late it arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.config import DEFAULT, RankConfig
from stayrank.functions.actions import folded_action
from stayrank.plans.pipeline import HotelBuild
from stayrank.session import new_run_folder
from stayrank.sources.sinks import prepare_markers, read_table, write_table
from stayrank.streaming.batches import (
    merge_sums, publish_batch, publish_new_events, read_batch, read_batches, read_sums)
from stayrank.streaming.sources import read_stream

MAPPED = ("logging_id long, user_id long, session_id long, action_name string, id long, rank_on_page int, "
          "reviews_number int, star_number int, rating_level int, overall_score double, price long")


def _run(stream: DataFrame, root: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Hand every new micro-batch of ``stream`` to ``handle`` and wait until the input is used up."""
    prepare_markers(stream.sparkSession, root)
    query = stream.writeStream.foreachBatch(handle).option(
        "checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def _run_events(spark: SparkSession, source_dir: str, root: str, table: str,
                added: Callable[[DataFrame], DataFrame], key: list[str] | None = None) -> None:
    """Add ``added(new events)`` to ``table`` for every micro-batch of the action log; as sums by ``key`` if given."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        publish_new_events(batch, root, batch_id)
        rows = added(read_batch(spark, root, "events", batch_id))
        if key:
            merge_sums(rows, root, table, key, batch_id)
        else:
            publish_batch(rows, root, table, batch_id)

    _run(read_stream(spark, source_dir, "hotel_logging"), root, handle)


def stream_mapped_logs(spark: SparkSession, source_dir: str, cfg: RankConfig = DEFAULT,
                       out_dir: str | None = None) -> DataFrame:
    """Append each event of a known hotel, once, to the mapped log table.

    The set of known hotels is computed once from the sources and stored, so
    every micro-batch joins against a static table instead of rebuilding it.
    """
    root = out_dir or new_run_folder(spark, "stream-mapped-logs")
    bridge = HotelBuild(spark, source_dir, cfg).listing_hotel_bridge
    write_table(bridge.select(F.col("id").alias("hotel_id")).distinct(), root, "known_hotels", "stream")
    known = read_table(spark, root, "known_hotels")

    def mapped(events: DataFrame) -> DataFrame:
        # An inner join with distinct ids, which adaptive execution can split at a hot hotel.
        return events.join(known, "hotel_id").select(
            F.col("id").alias("logging_id"), "user_id", "session_id", "action_name", F.col("hotel_id").alias("id"),
            "rank_on_page", "reviews_number", "star_number", "rating_level", "overall_score", "price")

    _run_events(spark, source_dir, root, "mapped", mapped)
    return read_batches(spark, root, "mapped", MAPPED)


def stream_hotel_actions_hourly(spark: SparkSession, source_dir: str, cfg: RankConfig = DEFAULT,
                                out_dir: str | None = None) -> DataFrame:
    """Hourly search, click and book counts per hotel by event time, late events included."""
    root = out_dir or new_run_folder(spark, "stream-hourly")
    actions = {"searches": "search", "clicks": "click", "books": "book"}

    def counted(events: DataFrame) -> DataFrame:
        acted = events.withColumn("action", folded_action(F.col("action_name"))).filter(F.col("action").isNotNull())
        return acted.groupBy(F.col("hotel_id").alias("id"), F.window("created_at", "1 hour")["start"].alias("hour")).agg(
            *[F.count(F.when(F.col("action") == action, 1)).alias(name) for name, action in actions.items()])

    _run_events(spark, source_dir, root, "hourly", counted, ["id", "hour"])
    return read_sums(spark, root, "hourly", "id long, hour timestamp, searches long, clicks long, books long")


def stream_trending_provinces(spark: SparkSession, source_dir: str, cfg: RankConfig = DEFAULT,
                              out_dir: str | None = None) -> DataFrame:
    """Running action count per province of the ranked hotels; each event counted once.

    The ranked table is built once and stored; a micro-batch adds one row per
    province it has actions for.
    """
    root = out_dir or new_run_folder(spark, "stream-provinces")
    ranked = HotelBuild(spark, source_dir, cfg).rank_hotels
    write_table(ranked.select(F.col("id").alias("hotel_id"), "province_name"), root, "hotel_provinces", "stream")
    provinces = read_table(spark, root, "hotel_provinces")

    def counted(events: DataFrame) -> DataFrame:
        # Counted per hotel first, so that a hot hotel is one row in the join.
        hotels = events.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("actions"))
        return hotels.join(provinces, "hotel_id").groupBy("province_name").agg(F.sum("actions").alias("action_count"))

    _run_events(spark, source_dir, root, "provinces", counted)
    parts = read_batches(spark, root, "provinces", "province_name string, action_count long")
    return parts.groupBy("province_name").agg(F.sum("action_count").alias("action_count")).orderBy(
        F.col("action_count").desc(), F.col("province_name").asc())


def stream_listing_mean_price(spark: SparkSession, source_dir: str, cfg: RankConfig = DEFAULT,
                              out_dir: str | None = None) -> DataFrame:
    """Keep each listing's mean crawled price current as price crawls arrive.

    A micro-batch merges the sum and number of its prices into the stored row of
    each listing it has.
    """
    root = out_dir or new_run_folder(spark, "stream-listing-price")
    keys = ["domain_id", "domain_hotel_id"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(*keys).agg(F.sum("final_amount_min").alias("total"), F.count("final_amount_min").alias("prices"))
        merge_sums(sums, root, "prices", keys, batch_id)

    _run(read_stream(spark, source_dir, "hotel_price_daily"), root, handle)
    sums = read_sums(spark, root, "prices", "domain_id long, domain_hotel_id long, total double, prices long")
    return sums.select(*keys, F.try_divide("total", "prices").alias("avg_price"))
