"""Location search, lowest price and province rankings."""

from __future__ import annotations

import pytest

from stayrank.operators import serving
from stayrank.plans import jobs
from stayrank.plans.pipeline import HotelBuild

# Made-up hotels for the test: four hotels in two clusters.
HOTELS = [
    (1, 1, "a", "Ha Noi", "Hoan Kiem", "Ha Noi street", 100.0, 10.0),
    (2, 1, "b", "Ha Noi", "Tay Ho", None, 80.0, 9.0),
    (3, 1, "c", "Bac Ninh", "Tu Son", "X", 300.0, 20.0),
    (4, 2, "d", "Da Nang", "Son Tra", "Y", 50.0, 8.0),
]
SCHEMA = ("id long, hotel_cluster int, name string, province_name string, district_name string, "
          "street_name string, avg_price double, final_score double")


@pytest.fixture(scope="module")
def hotels(spark):
    return spark.createDataFrame(HOTELS, SCHEMA)


def pairs(df, col="final_score"):
    return [(r.id, round(r[col], 4)) for r in df.collect()]


def test_search(hotels):
    assert pairs(serving.search_hotels(hotels, "Ha Noi", 2)) == [
        (3, 13.8), (1, 10.5), (1, 8.0), (2, 7.2), (1, 6.9), (2, 6.21)]
    assert pairs(serving.search_hotels(hotels, "Ha Noi", 1)) == [(3, 13.8), (1, 10.5), (1, 8.0), (2, 7.2), (1, 6.9)]


def test_search_is_exact_and_paged(hotels):
    assert serving.search_hotels(hotels, "ha noi", 1).count() == 0
    assert serving.search_hotels(hotels, "Ha Noi", 0).count() == 0
    with pytest.raises(ValueError):
        serving.search_hotels(hotels, "Ha Noi", -1)


def test_lowest_price(hotels):
    assert [(r.id, r.avg_price) for r in serving.lowest_price_hotels(hotels, "Ha Noi", 1).collect()] == [
        (2, 80.0), (2, 80.0), (1, 100.0), (1, 100.0), (1, 100.0)]


def test_top_provinces(hotels):
    got = [(r.province_name, r.hotel_count) for r in serving.top_provinces(hotels, 1).collect()]
    assert got == [("Ha Noi", 2), ("Bac Ninh", 1), ("Da Nang", 1)]


def test_search_folded_keeps_best_row_per_hotel(hotels):
    for key in ["Ha Noi", "  ha   NOI ", "HÀ NỘI"]:
        assert pairs(serving.search_folded(hotels, key, 2)) == [(3, 13.8), (1, 10.5), (2, 7.2)]


def test_json_records_follow_search_order(spark, hotels):
    ranked = serving.search_ranked(hotels, "Ha Noi", 2)
    assert [(r.position, r.id) for r in ranked.orderBy("position").collect()] == [
        (1, 3), (2, 1), (3, 1), (4, 2), (5, 1), (6, 2)]


def brute_force_search(rows, key, page, lowest=False):
    """Plain Python search over collected hotel rows, for comparison."""
    weights = {"province_name": 0.8, "district_name": 0.9, "street_name": 1.05}
    matches = []
    for h in rows:
        for col, w in weights.items():
            if h[col] is not None and key in h[col]:
                score = h["final_score"] if lowest else (
                    h["final_score"] * w if h["final_score"] is not None else None)
                matches.append((h, score, w))
    counts = {}
    for h, _, _ in matches:
        counts[h["hotel_cluster"]] = counts.get(h["hotel_cluster"], 0) + 1
    top = sorted(counts, key=lambda c: (-counts[c], c))[: 1 if lowest else 2]
    members = [h for h in rows if h["hotel_cluster"] in top]
    if lowest:
        members.sort(key=lambda h: (h["avg_price"] is None, -(h["avg_price"] or 0), h["id"]))
        expansion = [(h, h["final_score"], 0.0) for h in members[:10]] if matches else []
        out = [(m[0], m[1], 0.0) for m in matches] + expansion
        out.sort(key=lambda t: (t[0]["avg_price"] is not None, t[0]["avg_price"] or 0, t[0]["id"]))
    else:
        members.sort(key=lambda h: (h["final_score"] is None, -(h["final_score"] or 0), h["id"]))
        out = matches + [(h, h["final_score"] * 0.69 if h["final_score"] is not None else None, 0.69)
                         for h in members[:10]]
        out.sort(key=lambda t: (t[1] is None, -(t[1] or 0), t[0]["id"], -t[2]))
    return [(t[0]["id"], None if t[1] is None else round(t[1], 6)) for t in out[: 5 * page]]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def ranked(spark, folder):
    return jobs.ranked_table(HotelBuild(spark, folder))


@pytest.fixture(scope="module")
def all_keys(spark, folder):
    return jobs._keys(spark, folder)


def batch_results(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.key, []).append((r.position, r.id, None if r.final_score is None else round(r.final_score, 6)))
    return {k: [(i, s) for _, i, s in sorted(v)] for k, v in out.items()}


def test_search_batch_equals_brute_force_for_every_key(ranked, all_keys):
    rows = [r.asDict() for r in ranked.collect()]
    keys = [r.key for r in all_keys.collect()]
    got = batch_results(serving.search_batch(ranked, all_keys, 2))
    expected = {k: brute_force_search(rows, k, 2) for k in keys}
    assert got == {k: v for k, v in expected.items() if v}


def test_lowest_price_batch_equals_brute_force_for_every_key(ranked, all_keys):
    rows = [r.asDict() for r in ranked.collect()]
    keys = [r.key for r in all_keys.collect()]
    got = {k: [i for i, _ in v] for k, v in batch_results(serving.lowest_price_batch(ranked, all_keys, 2)).items()}
    expected = {k: [i for i, _ in brute_force_search(rows, k, 2, lowest=True)] for k in keys}
    assert got == {k: v for k, v in expected.items() if v}


def test_single_key_search_equals_batch(ranked, all_keys):
    batch = batch_results(serving.search_batch(ranked, all_keys, 2))
    busiest = jobs.busiest_province(ranked)
    single = [(r.id, round(r.final_score, 6)) for r in serving.search_hotels(ranked, busiest, 2).collect()]
    assert single == batch[busiest]


def test_search_batch_written_partitioned_by_key(spark, tiny, scratch):
    result = jobs.search_batch(spark, tiny, out_dir=f"{scratch}/batch")
    stored = spark.read.parquet(f"{scratch}/batch")
    assert sorted(map(tuple, stored.select("key", "position", "id").collect())) == sorted(
        map(tuple, result.select("key", "position", "id").collect()))
    keys = {r.key for r in result.select("key").distinct().collect()}
    files = spark.read.parquet(f"{scratch}/batch").inputFiles()
    assert len({f.split("key=")[1].split("/")[0] for f in files}) == len(keys)


def test_search_folded_equals_brute_force(spark, ranked):
    from tests.test_functions import python_fold

    rows = [r.asDict() for r in ranked.collect()]
    folded = [{**h, **{c: python_fold(h[c]) for c in ("province_name", "district_name", "street_name")}}
              for h in rows]
    names = sorted({h["province_name"] for h in rows if h["province_name"]})
    for name in names:
        key = python_fold(name).upper()
        candidates = {}
        for h, score, weight in _candidates(folded, python_fold(key)):
            best = candidates.get(h["id"])
            rank = (score is not None, score or 0, weight)
            if best is None or rank > best[0]:
                candidates[h["id"]] = (rank, score)
        expected = sorted(((i, s) for i, (_, s) in candidates.items()),
                          key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))[:10]
        got = [(r.id, r.final_score) for r in serving.search_folded(ranked, key, 2).collect()]
        assert [(i, None if s is None else round(s, 6)) for i, s in got] == [
            (i, None if s is None else round(s, 6)) for i, s in expected], name


def _candidates(rows, key):
    """Weighted match rows plus the cluster expansion, as in the search rules."""
    weights = {"province_name": 0.8, "district_name": 0.9, "street_name": 1.05}
    matches = [(h, None if h["final_score"] is None else h["final_score"] * w, w)
               for h in rows for c, w in weights.items() if h[c] is not None and key in h[c]]
    counts = {}
    for h, _, _ in matches:
        counts[h["hotel_cluster"]] = counts.get(h["hotel_cluster"], 0) + 1
    top = sorted(counts, key=lambda c: (-counts[c], c))[:2]
    members = sorted((h for h in rows if h["hotel_cluster"] in top),
                     key=lambda h: (h["final_score"] is None, -(h["final_score"] or 0), h["id"]))[:10]
    return matches + [(h, None if h["final_score"] is None else h["final_score"] * 0.69, 0.69) for h in members]
