"""Serving from a stored build: read the ranked table once, answer many requests.

A finished build leaves the ranked hotel table, the image lists and the
hotel services under its output folder.  ``ServingTables`` reads them (only
when their completion markers name the build, if a build id is given) and
answers location search, lowest price and top provinces, as DataFrames or as
JSON lines written by the executors.  Search filters on the stored table
reach the Parquet scan as pushed-down substring tests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.config import DEFAULT, RankConfig
from stayrank.operators import serving
from stayrank.sources.sinks import read_table, write_json_lines


@dataclass
class ServingTables:
    hotels: DataFrame
    images: DataFrame
    services: DataFrame
    cfg: RankConfig = DEFAULT

    @classmethod
    def load(cls, spark: SparkSession, build_dir: str, build_id: str | None = None,
             cfg: RankConfig = DEFAULT) -> "ServingTables":
        return cls(
            read_table(spark, build_dir, "hotel_table", build_id),
            read_table(spark, build_dir, "mapping_image_list", build_id),
            read_table(spark, build_dir, "mapping_service", build_id),
            cfg,
        )

    def keep_in_memory(self) -> "ServingTables":
        """Keep the tables cached for a session that answers many requests."""
        for df in (self.hotels, self.images, self.services):
            df.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def output_rows(self, ranked: DataFrame) -> DataFrame:
        """Output rows of the hotels on one result page."""
        ids = F.broadcast(ranked.select("id").distinct())
        return serving.hotel_output_rows(
            *[table.join(ids, "id", "left_semi") for table in (self.hotels, self.images, self.services)])

    def search(self, key: str, page: int = 1) -> DataFrame:
        return serving.search_hotels(self.hotels, key, page, self.cfg)

    def lowest_price(self, key: str, page: int = 1) -> DataFrame:
        return serving.lowest_price_hotels(self.hotels, key, page, self.cfg)

    def top_provinces(self, page: int = 1) -> DataFrame:
        return serving.top_provinces(self.hotels, page, self.cfg)

    def search_json(self, key: str, page: int = 1, out_dir: str | None = None) -> DataFrame:
        ranked = serving.search_ranked(self.hotels, key, page, self.cfg)
        records = serving.search_response_json(ranked, self.output_rows(ranked), self.cfg)
        if out_dir:
            write_json_lines(records, out_dir)
        return records

    def lowest_price_json(self, key: str, page: int = 1, out_dir: str | None = None) -> DataFrame:
        ranked = serving.lowest_price_ranked(self.hotels, key, page, self.cfg)
        records = serving.lowest_price_response_json(ranked, self.output_rows(ranked), self.cfg)
        if out_dir:
            write_json_lines(records, out_dir)
        return records

    def top_provinces_json(self, page: int = 1, out_dir: str | None = None) -> DataFrame:
        records = serving.top_provinces_json(self.top_provinces(page))
        if out_dir:
            write_json_lines(records, out_dir)
        return records
