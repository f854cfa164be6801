"""Location clustering: validity against the definition and a NumPy k-means baseline."""

from __future__ import annotations

import numpy as np
import pytest

from stayrank.config import RankConfig
from stayrank.operators.clustering import cluster_hotels_by_location
from stayrank.plans.pipeline import HotelBuild


def lloyd(points, k, rng, iters=300):
    """Standard k-means: k-means++ seeding, then Lloyd iterations to convergence."""
    centres = [points[rng.integers(len(points))]]
    for _ in range(1, k):
        d2 = np.min(((points[:, None, :] - np.array(centres)[None]) ** 2).sum(-1), axis=1)
        centres.append(points[rng.choice(len(points), p=d2 / d2.sum())])
    centres = np.array(centres)
    for _ in range(iters):
        labels = ((points[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
        new = np.array([points[labels == j].mean(0) if (labels == j).any() else centres[j] for j in range(k)])
        if np.allclose(new, centres):
            break
        centres = new
    labels = ((points[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
    return ((points - centres[labels]) ** 2).sum()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def clustered(request, spark, data_root):
    build = HotelBuild(spark, f"{data_root}/{request.param}")
    hotels = build.consolidated_hotels.select("id", "latitude", "longitude").toPandas()
    labels = build.cluster_assignment.toPandas()
    return hotels.merge(labels, on="id"), build


def test_assignment_is_valid(clustered):
    df, _ = clustered
    pts = df[["latitude", "longitude"]].to_numpy()
    lab = df["hotel_cluster"].to_numpy()
    assert len(np.unique(lab)) <= 70
    centres = {c: pts[lab == c].mean(0) for c in np.unique(lab)}
    cm = np.array([centres[c] for c in sorted(centres)])
    keys = sorted(centres)
    own = np.sqrt(((pts - np.array([centres[c] for c in lab])) ** 2).sum(1))
    nearest = np.sqrt(((pts[:, None, :] - cm[None]) ** 2).sum(-1)).min(1)
    assert (own <= nearest + 1e-4).all()
    seen = {}
    for p, c in zip(map(tuple, pts), lab):
        assert seen.setdefault(p, c) == c
    assert len(keys) == len(np.unique(lab))


def test_cost_close_to_best_of_ten_standard_runs(clustered):
    df, _ = clustered
    pts = df[["latitude", "longitude"]].to_numpy()
    lab = df["hotel_cluster"].to_numpy()
    cost = sum(((pts[lab == c] - pts[lab == c].mean(0)) ** 2).sum() for c in np.unique(lab))
    k = min(70, len(np.unique(pts, axis=0)))
    best = min(lloyd(pts, k, np.random.default_rng(s)) for s in range(10))
    assert cost <= 1.2 * best


def test_same_seed_gives_same_labels(spark, clustered):
    df, build = clustered
    again = cluster_hotels_by_location(build.consolidated_hotels, RankConfig()).toPandas()
    merged = df.merge(again, on="id", suffixes=("", "_again"))
    assert (merged["hotel_cluster"] == merged["hotel_cluster_again"]).all()


def test_fewer_points_than_clusters(spark):
    rows = [(i, 10.0 + (i % 3), 105.0, 1) for i in range(9)]
    hotels = spark.createDataFrame(rows, "id long, latitude double, longitude double, review_count long")
    got = {r.id: r.hotel_cluster for r in cluster_hotels_by_location(hotels).collect()}
    assert len(set(got.values())) == 3
    assert all(got[i] == got[i % 3] for i in range(9))


def test_many_points_are_spread_over_tasks():
    from stayrank.operators.clustering import point_partitions

    assert point_partitions(20_000) == 1
    assert point_partitions(400_000) == 8


def test_labels_do_not_depend_on_the_shuffle_width(spark, tiny):
    from dataclasses import replace

    from stayrank.config import DEFAULT
    from stayrank.operators.clustering import cluster_hotels_by_location
    from stayrank.plans.pipeline import HotelBuild

    hotels = HotelBuild(spark, tiny).consolidated_hotels
    few = replace(DEFAULT, points_per_partition=5, clusters=4)
    before, labels = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for width in ("2", "9"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            labels.append(sorted(map(tuple, cluster_hotels_by_location(hotels, few).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert labels[0] == labels[1]
