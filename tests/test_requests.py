"""Answers to logged requests and failed keys, against plain Python over the collected hotels."""

from __future__ import annotations

import pytest

from stayrank.operators.containment import names_containing
from stayrank.operators.recommend import search_keys_from_log
from stayrank.operators.requests import answer_search_requests, failed_search_keys
from stayrank.plans import jobs
from stayrank.plans.pipeline import HotelBuild
from tests.test_functions import python_fold
from tests.test_serving import brute_force_search

LEVELS = ("province_name", "district_name", "street_name")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def ranked(spark, folder):
    return jobs.ranked_table(HotelBuild(spark, folder))


@pytest.fixture(scope="module")
def requests(spark, folder):
    # Made up for the test: the stored log, all of it once more, and keys that match everything, one letter, or nothing.
    stored = jobs._requests(spark, folder)
    extra = [(-1, "search_query", "", 3), (-2, "lowest_price", "", 1), (-3, "search_query", "n", 10), (-4, "lowest_price", "n", 2),
             (-5, "search_query", "x" * 5000, 1), (-6, "top_province", None, 1), (-7, "search_query", None, 1), (-8, "search_query", "n", 0)]
    made = spark.createDataFrame(extra, "id long, endpoint string, search_key string, page int")
    return stored.unionByName(stored).unionByName(made, allowMissingColumns=True)


def test_every_answer_equals_a_single_search(ranked, requests):
    hotels = [r.asDict() for r in ranked.collect()]
    asked = {(r.id, r.endpoint, r.search_key, r.page) for r in requests.collect()
             if r.endpoint in ("search_query", "lowest_price") and r.search_key is not None and r.page >= 1}
    got = answer_search_requests(ranked, requests).collect()
    assert {tuple(r)[:4] for r in got} == asked and len(got) == len(asked)
    known = {}
    for r in got:
        if (key := (r.endpoint, r.search_key)) not in known:
            known[key] = ([i for i, _ in brute_force_search(hotels, r.search_key, 10, r.endpoint == "lowest_price")],
                          sum(any(h[c] is not None and r.search_key in h[c] for c in LEVELS) for h in hotels))
        ids, matched = known[key]
        assert (r.hotel_ids, r.matched_hotels) == (ids[:5 * r.page], matched), key


def test_failed_keys_equal_a_plain_check(ranked, requests):
    hotels = [[r[c] for c in LEVELS if r[c] is not None] for r in ranked.select(*LEVELS).collect()]
    folded = [[python_fold(name) for name in names] for names in hotels]
    keys = search_keys_from_log(requests)
    want = {(r.search_key, r.requests, sum(any(python_fold(r.search_key) in n for n in names) for names in folded))
            for r in keys.collect() if not any(r.search_key in n for names in hotels for n in names)}
    got = [tuple(r) for r in failed_search_keys(ranked, keys).collect()]
    assert set(got) == want and len(got) == len(want)


def test_containment_of_short_long_and_odd_keys(spark):
    texts = ["", "a", "ab", "abc", "bca", "abcabc", "Đà Nẵng", "à N", "😀x", "😀", "a" * 3000, " ", None, "a", "%_", "%"]
    frames = [spark.createDataFrame([(t,) for t in texts], f"{name} string") for name in ("name", "key")]
    got = [tuple(r) for r in names_containing(*frames).collect()]
    want = {(k, n) for k in texts for n in texts if k is not None and n is not None and k in n}
    assert set(got) == want and len(got) == len(want)


def test_serves_from_a_stored_build(spark, tiny, scratch):
    # Made up for the test: one stored hotel, which no build of the sources would give.
    from stayrank.sources.sinks import write_table

    row = [(1, 0, "h", "Nowhere", None, None, 1.0, 2.0)]
    stored = spark.createDataFrame(row, "id long, hotel_cluster int, name string, province_name string, district_name string, "
                                        "street_name string, avg_price double, final_score double")
    write_table(stored, scratch, "hotel_table", "b")
    served = jobs.served_hotels(spark, tiny, build_dir=scratch)
    assert [r.province_name for r in served.collect()] == ["Nowhere"]
    keys = jobs.failed_search_keys(spark, tiny, build_dir=scratch)
    assert keys.count() > 0
