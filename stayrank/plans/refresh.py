"""Bringing a stored build up to date with newly arrived prices, reviews and log rows.

The source rows of earlier loads are not read again.  Prices are added to the
stored totals per listing.  Reviews and log rows are cleaned and written as
further parts of their stored tables.  A first price can link a listing to its
hotel; only then are stored reviews and log rows looked up, for those links.
Hotels are then clustered, scored and ranked as in a full build.  All new
versions become visible at once, after the last of them is complete.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayrank.config import DEFAULT, RankConfig
from stayrank.operators import clean, mapping
from stayrank.plans import stages
from stayrank.plans.pipeline import HotelBuild
from stayrank.sources.sinks import IncompleteTable, publish, read_markers, read_table, read_version

#: Stored tables that only ever gain rows.
GROWING = ("hotel_review", "hotel_logging", "mapping_review", "mapping_logging")
REPORT = "refresh_report"


def same_value(a: Column, b: Column, kind: T.DataType) -> Column:
    """Whether two values are equal, doubles to 9 digits; nulls equal each other."""
    if isinstance(kind, T.DoubleType):
        near = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b))
        return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))
    if isinstance(kind, T.StructType):
        fields = [same_value(a[f.name], b[f.name], f.dataType) for f in kind.fields]
        return (a.isNull() == b.isNull()) & (a.isNull() | reduce(lambda x, y: x & y, fields))
    if isinstance(kind, T.ArrayType):
        pairs = F.zip_with(a, b, lambda x, y: same_value(x, y, kind.elementType))
        return a.eqNullSafe(b) | F.coalesce((F.size(a) == F.size(b)) & F.forall(pairs, lambda same: same), F.lit(False))
    return a.eqNullSafe(b)


def changes(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """How many keys (first column) only ``after`` has, and how many have other values there."""
    key = after.columns[0]
    joined = after.alias("a").join(before.alias("b"), F.col(f"a.{key}") == F.col(f"b.{key}"), "left")
    same = reduce(lambda x, y: x & y, [same_value(F.col(f"a.{f.name}"), F.col(f"b.{f.name}"), f.dataType) for f in after.schema])
    added = F.col(f"b.{key}").isNull()
    row = joined.agg(F.count_if(added), F.count_if(~added & ~same)).first()
    return row[0], row[1]


class _Refresh:
    """One refresh: reads the versions of ``base`` and writes new ones under ``work``, unseen by readers of ``root``."""

    def __init__(self, spark: SparkSession, root: str, base: str, build_id: str, max_parts: int):
        self.spark, self.root, self.build_id, self.max_parts = spark, root.rstrip("/"), build_id, max_parts
        self.place = f"refresh/{build_id}/{base}"
        self.work = f"{self.root}/{self.place}"
        self.old = read_markers(spark, root, base)

    def stored(self, name: str) -> DataFrame:
        return read_version(self.spark, self.root, self.old[name])

    def write(self, **tables) -> None:
        """Write tables (name = function that makes it), those already complete excepted."""
        stages._write_all(self.spark, self.work, self.build_id, list(tables.items()))

    def written(self, name: str) -> DataFrame:
        return read_table(self.spark, self.work, name, self.build_id)

    def merged(self, name: str) -> bool:
        """Whether a growing table has so many parts that it is written anew as one."""
        return len(self.old[name]["earlier"] or []) + 1 >= self.max_parts

    def grown(self, name: str, new: DataFrame) -> DataFrame:
        return self.stored(name).unionByName(new) if self.merged(name) else new

    def whole(self, name: str) -> DataFrame:
        return self.written(name) if self.merged(name) else self.stored(name).unionByName(self.written(name))

    def markers(self) -> dict[str, dict]:
        """The markers of the refreshed build: new versions, and the old ones of tables that stay as they are."""
        result = {name: {**m, "build_id": self.build_id} for name, m in self.old.items()}
        for name, marker in read_markers(self.spark, self.work, self.build_id).items():
            new = {**marker, "folder": f"{self.place}/{marker['folder']}"}
            if name in GROWING and not self.merged(name):
                old = self.old[name]
                new |= {"earlier": [*(old["earlier"] or []), old["folder"]], "row_count": old["row_count"] + marker["row_count"]}
            result[name] = new
        return result


def refresh_build(spark: SparkSession, source_dir: str, out_dir: str, arrived: dict[str, DataFrame], batch: str,
                  cfg: RankConfig = DEFAULT, max_parts: int = 30) -> DataFrame:
    """Add ``arrived`` rows to the latest build under ``out_dir``; one row per table with its changes.

    ``arrived`` holds new rows of ``hotel_price_daily``, ``hotel_review`` and
    ``hotel_logging``; copies of an event must arrive together.  ``source_dir``
    holds the tables without a history: listings and images.  ``batch`` names
    the arrived rows: a batch that was applied before changes nothing and gets
    its first report again, and one that was stopped goes on where it was.
    A table with ``max_parts`` parts is written anew as one.
    """
    build_id = f"refresh-{batch}"
    if REPORT in read_markers(spark, out_dir, build_id):
        return read_table(spark, out_dir, REPORT, build_id)
    latest = read_markers(spark, out_dir).get("hotel_table")
    if latest is None:
        raise IncompleteTable(f"no complete build under {out_dir}")
    run = _Refresh(spark, out_dir, latest["build_id"], build_id, max_parts)
    new = HotelBuild(spark, None, cfg, arrived)

    run.write(price_totals=lambda: clean.added_price_totals(
        run.stored("price_totals"), clean.listing_price_totals(new.source("hotel_price_daily"))))
    static = {"accept_matches": run.stored("cosine_similar"), "resolve_hotel_location": run.stored("root_hotel"),
              "clean_services": run.stored("hotel_service"), "listing_mean_price": clean.mean_of_totals(run.written("price_totals"))}
    run.write(hotel_mapping=lambda: HotelBuild(spark, source_dir, cfg, static).clean_listings,
              hotel_review=lambda: run.grown("hotel_review", new.clean_reviews),
              hotel_logging=lambda: run.grown("hotel_logging", new.clean_logs))
    static["clean_listings"] = run.written("hotel_mapping")
    run.write(mapping_domain_hotel=lambda: HotelBuild(spark, source_dir, cfg, static, materialize=False).listing_hotel_bridge)
    bridge, known = run.written("mapping_domain_hotel"), run.stored("mapping_domain_hotel")

    links = bridge.join(known, "table_id", "left_anti")
    reviews, logs = mapping.map_reviews(new.clean_reviews, bridge), mapping.map_logs(new.clean_logs, bridge, cfg)
    linked = not links.isEmpty()
    if linked:
        reviews = reviews.unionByName(mapping.map_reviews(run.stored("hotel_review"), links))
        logs = logs.unionByName(mapping.map_logs(run.stored("hotel_logging"), links.join(known, "id", "left_anti"), cfg))
    build = HotelBuild(spark, source_dir, cfg, {**static, "listing_hotel_bridge": bridge})
    run.write(mapping_review=lambda: run.grown("mapping_review", reviews), mapping_logging=lambda: run.grown("mapping_logging", logs),
              **({"mapping_service": lambda: build.consolidate_services, "mapping_image_list": lambda: build.top_images} if linked else {}))
    mapped = run.whole("mapping_review")
    run.write(mapping_root=lambda: HotelBuild(spark, source_dir, cfg, {
        **static, "listing_hotel_bridge": bridge, "map_reviews": mapped}, materialize=False).consolidated_hotels)
    stages.clustering_stage(spark, run.work, build_id, cfg, {
        "consolidated_hotels": run.written("mapping_root"), "map_reviews": mapped,
        "consolidate_services": run.written("mapping_service") if linked else run.stored("mapping_service")})
    stages.ranking_stage(spark, run.work, build_id, cfg)

    def report() -> DataFrame:
        names, versions = [*stages.PREPROCESS_TABLES, *stages.MAPPING_TABLES], run.markers()

        def row(name: str) -> tuple[str, int, int, int]:
            count, before = versions[name]["row_count"], run.old[name]
            if name in GROWING:
                return name, count - before["row_count"], 0, count
            if versions[name]["folder"] == before["folder"]:
                return name, 0, 0, count
            return name, *changes(run.stored(name), run.written(name)), count

        with ThreadPoolExecutor(max_workers=len(names)) as pool:  # the comparisons share the executors
            rows = list(pool.map(row, names))
        return spark.createDataFrame(rows, "table_name string, added long, changed long, row_count long")

    run.write(**{REPORT: report})
    publish(spark, out_dir, build_id, list(run.markers().values()))
    return read_table(spark, out_dir, REPORT, build_id)
