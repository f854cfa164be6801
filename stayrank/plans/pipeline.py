"""The ranking build as one lazily composed plan over the raw sources.

``HotelBuild`` exposes every intermediate table of the build as a property.
Each is a lazy DataFrame computed once per object, so a query that needs
several of them shares one plan and Spark can reuse exchanges between them.
Two tables that feed many others are materialised with reliable
checkpoints: the listing-to-hotel bridge (one row per listing, used by five
tables) and the consolidated hotels (one row per hotel, input of the
clustering and of every score).  Both are small next to the log and the
price crawl, and cutting their lineage keeps later plans short and avoids
recomputing the cleaning for each consumer.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.config import DEFAULT, RankConfig
from stayrank.operators import clean, clustering, mapping, scoring
from stayrank.session import ensure_checkpointing
from stayrank.sources.readers import read_source


class HotelBuild:
    """All tables of the ranking build, from the sources under ``source_dir``.

    ``tables`` may replace any source or intermediate table by name (for
    example a stored stage output), so the same wiring serves both the
    in-memory build and the staged build that reads from storage.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None, cfg: RankConfig = DEFAULT,
                 tables: dict[str, DataFrame] | None = None, materialize: bool = True):
        self.spark = spark
        self.source_dir = source_dir
        self.cfg = cfg
        self.materialize = materialize
        self._given = dict(tables or {})

    def _materialized(self, df: DataFrame, key: str) -> DataFrame:
        """``df`` hash-partitioned by ``key`` and checkpointed, when materialising.

        The partition count is left to adaptive execution, which sizes it
        from the data instead of the configured shuffle width.
        """
        if not self.materialize:
            return df
        ensure_checkpointing(self.spark)
        return df.repartition(key).checkpoint(eager=True)

    def source(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        return read_source(self.spark, self.source_dir, name)

    def _table(self, name: str, make) -> DataFrame:
        return self._given[name] if name in self._given else make()

    # Stage one: cleaned sources.
    @cached_property
    def listing_mean_price(self) -> DataFrame:
        return self._table("listing_mean_price", lambda: clean.listing_mean_price(self.source("hotel_price_daily")))

    @cached_property
    def clean_listings(self) -> DataFrame:
        return self._table("clean_listings", lambda: clean.clean_listings(
            self.source("hotel_mapping"), self.listing_mean_price))

    @cached_property
    def clean_services(self) -> DataFrame:
        return self._table("clean_services", lambda: clean.clean_services(
            self.source("hotel_quality"), self.source("hotel_facility")))

    @cached_property
    def resolve_hotel_location(self) -> DataFrame:
        return self._table("resolve_hotel_location", lambda: clean.resolve_hotel_location(
            self.source("roothotel_info"), self.source("province"), self.source("district"),
            self.source("street"), self.cfg))

    @cached_property
    def clean_reviews(self) -> DataFrame:
        return self._table("clean_reviews", lambda: clean.clean_reviews(self.source("hotel_review")))

    @cached_property
    def clean_logs(self) -> DataFrame:
        return self._table("clean_logs", lambda: clean.clean_logs(self.source("hotel_logging")))

    @cached_property
    def accept_matches(self) -> DataFrame:
        return self._table("accept_matches", lambda: clean.accept_matches(self.source("cosine_hotel"), self.cfg))

    # Stage two: linked and consolidated tables.
    @cached_property
    def listing_hotel_bridge(self) -> DataFrame:
        return self._table("listing_hotel_bridge", lambda: mapping.listing_hotel_bridge(self.linked_listings))

    @cached_property
    def linked_listings(self) -> DataFrame:
        """The bridge with its offers: the price crawl is read for this table only."""
        return self._materialized(mapping.linked_listings(
            self.accept_matches, self.clean_listings, self.resolve_hotel_location), "id")

    @cached_property
    def consolidate_offers(self) -> DataFrame:
        offers = (mapping.linked_offers(self.listing_hotel_bridge, self.clean_listings)
                  if "listing_hotel_bridge" in self._given else self.linked_listings)
        return mapping.consolidate_offers(offers, self.resolve_hotel_location)

    def only(self, hotels: DataFrame) -> HotelBuild:
        """The same build with the bridge cut to ``hotels`` (id), a page of them at most."""
        bridge = self.listing_hotel_bridge.join(F.broadcast(hotels.select("id").distinct()), "id", "left_semi")
        return HotelBuild(self.spark, self.source_dir, self.cfg, {**self._given, "listing_hotel_bridge": bridge})

    @cached_property
    def repair_coordinates(self) -> DataFrame:
        return mapping.repair_coordinates(self.consolidate_offers, self.cfg)

    @cached_property
    def map_reviews(self) -> DataFrame:
        return self._table("map_reviews", lambda: mapping.map_reviews(
            self.clean_reviews, self.listing_hotel_bridge))

    @cached_property
    def consolidated_hotels(self) -> DataFrame:
        return self._table("consolidated_hotels", lambda: self._materialized(mapping.consolidated_hotels(
            self.repair_coordinates, self.map_reviews), "id"))

    @cached_property
    def consolidate_services(self) -> DataFrame:
        return self._table("consolidate_services", lambda: mapping.consolidate_services(
            self.listing_hotel_bridge, self.clean_services))

    @cached_property
    def top_images(self) -> DataFrame:
        return self._table("top_images", lambda: mapping.top_images(
            self.source("hotel_image"), self.listing_hotel_bridge, self.cfg))

    @cached_property
    def map_logs(self) -> DataFrame:
        return self._table("map_logs", lambda: mapping.map_logs(
            self.clean_logs, self.listing_hotel_bridge, self.cfg))

    # Stage three: clusters and scores.
    @cached_property
    def cluster_assignment(self) -> DataFrame:
        return self._table("cluster_assignment", lambda: clustering.cluster_hotels_by_location(
            self.consolidated_hotels, self.cfg))

    @cached_property
    def cluster_stats(self) -> DataFrame:
        return clustering.cluster_stats(self.cluster_assignment, self.consolidated_hotels, self.cfg)

    @cached_property
    def review_score(self) -> DataFrame:
        return self._table("review_score", lambda: scoring.review_score(
            self.map_reviews, self.cluster_assignment, self.cfg))

    @cached_property
    def price_score(self) -> DataFrame:
        return scoring.price_score(self.cluster_assignment, self.consolidated_hotels, self.cfg)

    @cached_property
    def service_score(self) -> DataFrame:
        return scoring.service_score(self.consolidate_services, self.cfg)

    @cached_property
    def service_price_score(self) -> DataFrame:
        return self._table("service_price_score", lambda: scoring.service_price_score(
            self.price_score, self.service_score))

    # Stage four: the ranked hotel table.
    @cached_property
    def rank_hotels(self) -> DataFrame:
        return self._table("rank_hotels", lambda: scoring.rank_hotels(
            self.service_price_score, self.review_score, self.consolidated_hotels, self.cfg))
