"""Location clustering of hotels with distributed k-means."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayrank.config import DEFAULT, RankConfig
from stayrank.session import ensure_checkpointing

logger = logging.getLogger(__name__)

ASSIGNMENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("hotel_cluster", T.IntegerType()),
    T.StructField("review_count", T.LongType()),
])


def point_partitions(rows: int, cfg: RankConfig = DEFAULT) -> int:
    """Partitions for ``rows`` points; the data alone sets them, so labels don't depend on the cluster."""
    return max(1, -(-rows // cfg.points_per_partition))


def stable_points(hotels: DataFrame, partitions: int | None = None, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Hotel coordinates in a fixed partitioning and order, with lineage cut.

    k-means samples its initial centres per partition, so the same input
    must always arrive in the same partitions and order for the same seed to
    give the same labels: the points are hash-partitioned by id into a
    number of partitions set by their count, and sorted by id.  The reliable
    checkpoint also means the iterative fit never recomputes the upstream
    build, and survives executor loss.
    """
    spark = hotels.sparkSession
    ensure_checkpointing(spark)
    points = hotels.select("id", "latitude", "longitude", "review_count")
    n = partitions or point_partitions(points.count(), cfg)
    return points.repartition(n, "id").sortWithinPartitions("id").checkpoint(eager=True)


def cluster_hotels_by_location(
    hotels: DataFrame, cfg: RankConfig = DEFAULT, partitions: int | None = None
) -> DataFrame:
    """Label each hotel with one of at most ``cfg.clusters`` location clusters.

    Plain k-means on (latitude, longitude) in degrees.  k is lowered to the
    number of distinct points when there are fewer.  Lloyd iterations run
    until no centre moves (or ``kmeans_max_iter``), so every hotel ends at
    its nearest centre and centres are their members' means.  The best of
    ``kmeans_restarts`` seeded runs (lowest total squared distance, then
    lowest seed) is kept.
    """
    points = stable_points(hotels, partitions, cfg)
    spark = points.sparkSession
    distinct_points = points.select("latitude", "longitude").distinct()
    k = min(cfg.clusters, distinct_points.limit(cfg.clusters).count())
    if k == 0:
        return spark.createDataFrame([], ASSIGNMENT_SCHEMA)
    if k == 1:
        return points.select("id", F.lit(0).alias("hotel_cluster"), "review_count")
    features = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(points)

    def fit(attempt: int):
        model = KMeans(
            k=k, seed=cfg.seed + attempt, maxIter=cfg.kmeans_max_iter, tol=0.0,
            featuresCol="features", predictionCol="hotel_cluster",
        ).fit(features)
        return model.summary.trainingCost, attempt, model

    # The seeded runs are independent jobs over the same points; they are
    # submitted together so their small iterations share the executors.  Each
    # keeps the points as vectors; were the frame cached here, k-means would
    # decode its rows again in every iteration.
    restarts = max(1, cfg.kmeans_restarts)
    with ThreadPoolExecutor(max_workers=restarts) as pool:
        runs = list(pool.map(fit, range(restarts)))
    best_model = min(runs, key=lambda r: (r[0], r[1]))[2]
    if best_model.summary.numIter >= cfg.kmeans_max_iter:
        logger.warning("location clusters had not settled after %d iterations", cfg.kmeans_max_iter)
    return best_model.transform(features).select(
        "id", F.col("hotel_cluster").cast("int").alias("hotel_cluster"), "review_count")


def cluster_quantity(assignment: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Review quantity baseline per cluster: 1.44 x mean review count over review rows.

    The mean over review rows equals sum(n^2) / sum(n) over the hotels.
    """
    n = F.col("review_count").cast("double")
    return assignment.groupBy("hotel_cluster").agg(
        (F.lit(cfg.quantity_factor) * F.sum(n * n) / F.sum(n)).alias("quantity"))


def cluster_price(assignment: DataFrame, hotels: DataFrame) -> DataFrame:
    """Mean hotel price per cluster, one value per hotel, nulls skipped."""
    priced = assignment.select("id", "hotel_cluster").join(hotels.select("id", "avg_price"), "id", "inner")
    return priced.groupBy("hotel_cluster").agg(F.avg("avg_price").alias("avg_price_cluster"))


def cluster_stats(assignment: DataFrame, hotels: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Per non-empty cluster: size, mean price, quantity baseline and centre."""
    members = assignment.select("id", "hotel_cluster", "review_count").join(
        hotels.select("id", "avg_price", "latitude", "longitude"), "id", "inner")
    n = F.col("review_count").cast("double")
    return members.groupBy("hotel_cluster").agg(
        F.count(F.lit(1)).alias("hotel_count"),
        F.avg("avg_price").alias("avg_price_cluster"),
        (F.lit(cfg.quantity_factor) * F.sum(n * n) / F.sum(n)).alias("quantity"),
        F.avg("latitude").alias("centre_latitude"),
        F.avg("longitude").alias("centre_longitude"),
    )
