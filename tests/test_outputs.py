"""Output records by exact round trip; excerpts and distances against plain Python."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest

from stayrank.operators import serving
from stayrank.plans import jobs
from stayrank.plans.pipeline import HotelBuild


@pytest.fixture(scope="module")
def build(spark, sf001):
    return HotelBuild(spark, sf001)


@pytest.fixture(scope="module")
def hotels(build):
    return jobs.ranked_table(build)


def written_lines(spark, path):
    return [json.loads(r.value) for r in spark.read.text(path).collect()]


def test_search_json_round_trip(spark, build, hotels, scratch):
    key = jobs.busiest_province(hotels)
    records = jobs.search_response_json(spark, build.source_dir, key=key, page=3, out_dir=scratch)
    ranked = serving.search_ranked(hotels, key, 3).orderBy("position").collect()
    output = {r.id: r.asDict(recursive=True) for r in jobs._output_rows(build, hotels).collect()}
    got = [(r.rank, json.loads(r.json)) for r in records.collect()]
    assert [g[0] for g in got] == [r.position for r in ranked]
    lines = written_lines(spark, scratch)
    assert lines == [g[1] for g in got]
    for (rank, rec), row in zip(got, ranked):
        expected = dict(output[row.id])
        # The record carries the row's weighted score, rounded half-even with grouping.
        expected["final_score"] = f"{round(row.final_score):,}"
        assert list(rec) == serving.OUTPUT_FIELDS
        for field in serving.OUTPUT_FIELDS:
            if isinstance(expected[field], float):
                assert math.isclose(rec[field], expected[field], rel_tol=1e-12), field
            else:
                assert rec[field] == expected[field], field


def test_lowest_price_json_round_trip(spark, build, hotels, scratch):
    key = jobs.busiest_province(hotels)
    records = jobs.lowest_price_response_json(spark, build.source_dir, key=key, page=2, out_dir=scratch)
    ranked = serving.lowest_price_ranked(hotels, key, 2).orderBy("position").collect()
    got = [(r.rank, json.loads(r.json)) for r in records.collect()]
    assert [(g[0], g[1]["id"]) for g in got] == [(r.position, r.id) for r in ranked]
    assert written_lines(spark, scratch) == [g[1] for g in got]


def test_top_provinces_json_round_trip(spark, build, scratch):
    records = jobs.top_provinces_json(spark, build.source_dir, page=2, out_dir=scratch).collect()
    top = serving.top_provinces(build.rank_hotels, 2).collect()
    assert [(r.rank, json.loads(r.json)) for r in records] == [
        (i + 1, {"province_name": t.province_name, "count": t.hotel_count}) for i, t in enumerate(top)]


def test_review_excerpts_against_pandas(spark, build, sf001):
    got = {r.id: r.review_list for r in jobs.review_excerpts(spark, sf001).collect()}
    reviews = pd.read_parquet(f"{sf001}/hotel_review.parquet")
    bridge = build.listing_hotel_bridge.select("id", "domain_id", "domain_hotel_id").toPandas()
    linked = reviews.rename(columns={"id": "row_id"}).merge(bridge, on=["domain_id", "domain_hotel_id"])
    linked = linked[linked.text.map(lambda t: t is not None and len(t.split(" ")) > 20)]
    expected = {}
    for hid, g in linked.groupby("id"):
        g = g.sort_values(["review_datetime", "row_id"], ascending=[False, True]).head(3)
        expected[hid] = [{
            "username": "" if u is None else u, "domain_id": str(d), "text": t,
            "score": "" if s is None or (isinstance(s, float) and math.isnan(s)) else str(s),
            "review_datetime": ts.strftime("%Y-%m-%d"),
        } for u, d, t, s, ts in zip(g.username, g.domain_id, g.text, g.score, g.review_datetime)]
    assert got == expected


def test_location_distances_against_numpy(spark, build, sf001):
    got = jobs.location_distances(spark, sf001).toPandas()
    hotels = build.consolidated_hotels.select("id", "province_name", "district_name", "latitude", "longitude").toPandas()
    for level, keys in [("province", ["province_name"]), ("district", ["province_name", "district_name"])]:
        h = hotels.dropna(subset=[keys[-1]])
        centres = h.groupby(keys)[["latitude", "longitude"]].mean().rename(columns=lambda c: "c_" + c)
        m = h.join(centres, on=keys)
        lat1, lon1, lat2, lon2 = map(np.radians, [m.latitude, m.longitude, m.c_latitude, m.c_longitude])
        a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
        expected = dict(zip(m.id, 2 * 6371.0088 * np.arcsin(np.minimum(1, np.sqrt(a)))))
        part = got[got.location_type == level]
        assert len(part) == len(expected)
        for i, dist in zip(part.id, part.distance):
            assert math.isclose(dist, expected[i], rel_tol=1e-9, abs_tol=1e-9)
