"""Cleaning, mapping, scoring and output operators on small hand-made frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stayrank.config import RankConfig
from stayrank.operators import clean, mapping, scoring, serving

# All frames below are made up for the tests.
AS_OF = dt.date(2020, 9, 8)
REVIEW_SCHEMA = "table_review_id long, domain_id long, domain_hotel_id long, id long, review_datetime date, score double"


def days_before(n: int) -> dt.date:
    return AS_OF - dt.timedelta(days=n)


def review_frame(spark, rows):
    data = [(i, 1, 1, hotel, days_before(age), score) for i, (hotel, score, age) in enumerate(rows)]
    return spark.createDataFrame(data, REVIEW_SCHEMA)


def assignment(spark, counts):
    return spark.createDataFrame([(h, 0, n) for h, n in counts.items()],
                                 "id long, hotel_cluster int, review_count long")


def scores(df):
    return {r["id"]: r["final_review_score"] for r in df.collect()}


def test_review_score_examples(spark):
    reviews = review_frame(spark, [(1, 8.0, 10), (1, 6.0, 20), (2, 9.0, 5)])
    got = scores(scoring.review_score(reviews, assignment(spark, {1: 2, 2: 1})))
    assert round(got[1], 4) == 6.4937
    assert round(got[2], 4) == 6.2038


def test_review_score_null_score_counts_as_zero(spark):
    reviews = review_frame(spark, [(1, 8.0, 10), (1, 6.0, 20), (2, 9.0, 5), (2, None, 10)])
    got = scores(scoring.review_score(reviews, assignment(spark, {1: 2, 2: 2})))
    assert round(got[2], 4) == 5.5032


def test_review_score_same_day_reviews(spark):
    reviews = review_frame(spark, [(1, 8.0, 0), (1, 6.0, 20), (2, 8.0, 0)])
    got = scores(scoring.review_score(reviews, assignment(spark, {1: 2, 2: 1})))
    quantity = 1.44 * (4 + 1) / 3
    import math
    assert abs(got[1] - (3.0 + 5 * (1 - math.exp(-2 / quantity)))) < 1e-9
    assert got[2] is None


def test_rank_score_example(spark):
    reviews = review_frame(spark, [(1, 8.0, 10), (1, 6.0, 20), (2, 9.0, 5)])
    assign = assignment(spark, {1: 2, 2: 1})
    hotels = spark.createDataFrame([(1, 100.0), (2, 100.0)], "id long, avg_price double")
    services = spark.createDataFrame([(1, 8.0, 8.0, 8.0, 8.0, 8.0)],
                                     "id long, location_score double, service_score double, "
                                     "sleep_quality_score double, cleanliness_score double, meal_score double")
    spp = scoring.service_price_score(scoring.price_score(assign, hotels), scoring.service_score(services))
    row = spp.join(scoring.review_score(reviews, assign), "id").collect()[0]
    final = row["final_review_score"] + 7 * row["service_per_price_score"]
    assert round(final, 4) == 13.3169


def test_accept_matches_threshold_and_rank(spark):
    cos = spark.createDataFrame([
        (1, 10, 1, 1, 0.0, 0.0, 0.0, 0.85, 1), (2, 11, 1, 1, 0.0, 0.0, 0.0, 0.86, 1),
        (3, 12, 1, 1, 0.0, 0.0, 0.0, 0.99, 2), (4, 13, 2, 2, 0.0, 0.0, 0.0, None, 1),
        (5, 14, 3, 3, 0.0, 0.0, 0.0, 0.9, 1), (6, 15, 3, 3, 0.0, 0.0, 0.0, 0.9, 1),
    ], "id long, hotel_id long, domain_id long, domain_hotel_id long, cosine_name double, "
       "cosine_address double, distance double, similar_point double, rank_point int")
    got = {(r.domain_id, r.domain_hotel_id): (r.table_id, r.id) for r in clean.accept_matches(cos).collect()}
    assert got == {(1, 1): (2, 11), (3, 3): (5, 14)}


OFFER_SCHEMA = ("id long, longitude double, latitude double, longitude_mapping double, "
                "latitude_mapping double")


def test_repair_coordinates_cases(spark):
    rows = [
        (1, 120.0, 21.0, 106.0, 21.0),   # bad longitude is never repaired
        (2, 106.0, 30.0, 106.0, 21.0),   # latitude repaired
        (3, 106.0, 24.5, 106.0, 21.0),   # latitude above 24 repaired
        (4, 106.0, 24.5, 106.0, 30.0),   # repaired to a value outside the box
        (5, 106.0, 21.0, None, None),    # missing provider coordinates
        (6, 102.0, 21.0, 106.0, 21.0),   # box edges are excluded
        (7, 115.0, 21.0, 106.0, 21.0),
        (8, 106.0, 8.0, 106.0, 8.0),
        (9, 106.0, 21.0, 106.0, 21.0),
    ]
    df = spark.createDataFrame(rows, OFFER_SCHEMA)
    got = {r.id: r.latitude for r in mapping.repair_coordinates(df).collect()}
    assert got == {2: 21.0, 3: 21.0, 9: 21.0}


def test_clean_listings_drops_invalid_and_keeps_smallest_id(spark):
    listings = spark.createDataFrame([
        (1, 1, 100, "n", "", "a"), (2, 1, 101, "n", None, "a"), (3, 1, 102, "n", "u", None),
        (4, 1, 103, "n", "u", "a"), (5, 1, 104, "n", "u", "a"), (6, 1, 104, "n ", "u2", "a"),
        (7, 1, 105, "n", "   ", "a"),
    ], "id long, domain_id long, domain_hotel_id long, name string, url string, address string")
    listings = listings.select("*", *[F.lit(None).cast(t).alias(c) for c, t in [
        ("longitude", "double"), ("latitude", "double"), ("star_number", "int"), ("overall_score", "double"),
        ("checkin_time", "string"), ("checkout_time", "string")]])
    prices = spark.createDataFrame([(1, 100, 5.0), (1, 101, 5.0), (1, 102, 5.0), (1, 104, 100.0),
                                    (1, 104, 200.0), (1, 105, None)],
                                   "domain_id long, domain_hotel_id long, final_amount_min double")
    got = {r.domain_hotel_id: (r.hotel_id, r.avg_price) for r in clean.clean_listings(listings, clean.listing_mean_price(prices)).collect()}
    assert got == {104: (5, 150.0), 105: (7, None)}


def test_mean_of_listing_means(spark):
    bridge = spark.createDataFrame([(1, 1, 10, 1, 1), (2, 1, 11, 2, 2)],
                                   "table_id long, id long, hotel_id long, domain_id long, domain_hotel_id long")
    listings = spark.createDataFrame([(1, 1, 150.0, "u1", 106.0, 21.0), (2, 2, 300.0, "u2", 107.0, 20.0)],
                                     "domain_id long, domain_hotel_id long, avg_price double, url string, "
                                     "longitude_mapping double, latitude_mapping double")
    hotels = spark.createDataFrame([(1,)], "id long").select(
        "id", *[F.lit(None).cast("string").alias(c) for c in mapping.HOTEL_FIELDS
                if c not in ("star_number", "overall_score")],
        F.lit(None).cast("int").alias("star_number"), F.lit(None).cast("double").alias("overall_score"),
        F.lit(106.0).alias("longitude"), F.lit(21.0).alias("latitude"))
    row = mapping.consolidate_offers(mapping.linked_offers(bridge, listings), hotels).collect()[0]
    assert row.avg_price == 225.0
    assert (row.longitude_mapping, row.latitude_mapping) == (107.0, 21.0)
    assert [(o.provider, o.url) for o in row.suggest] == [(1, "u1"), (2, "u2")]


def test_top_images(spark):
    bridge = spark.createDataFrame([(1, 1, 10, 1, 1), (2, 2, 11, 1, 2), (3, 3, 12, 1, 3)],
                                   "table_id long, id long, hotel_id long, domain_id long, domain_hotel_id long")
    rows = [(1, 1, f"u{i:02d}") for i in range(12)] + [(1, 2, "b"), (1, 2, "a"), (1, 2, None), (1, 3, None)]
    images = spark.createDataFrame(rows, "domain_id long, domain_hotel_id long, provider_url string")
    got = {r.id: r.image_list for r in mapping.top_images(images, bridge).collect()}
    assert got == {1: [f"u{i:02d}" for i in range(10)], 2: ["a", "b"], 3: []}


def test_output_rows_fill_and_drop(spark):
    hotels = spark.createDataFrame(
        [(1, 0, None, None, None, 1234567.5, None, 3, None, 2.5),
         (2, 0, "x", None, None, 10.0, [(1, 5.0, "u")], 3, None, 1.0)],
        "id long, hotel_cluster int, name string, address string, logo string, avg_price double, "
        "suggest array<struct<provider:bigint,price:double,url:string>>, review_count long, "
        "overall_score double, final_score double")
    for c, t in [("star_number", "int"), ("checkin_time", "string"), ("checkout_time", "string"),
                 ("description", "string"), ("longitude", "double"), ("latitude", "double")]:
        hotels = hotels.withColumn(c, F.lit(None).cast(t))
    images = spark.createDataFrame([], "id long, image_list array<string>")
    services = spark.createDataFrame([(2, 7.0)], "id long, cleanliness_score double")
    for c in serving.OUTPUT_SERVICES[1:]:
        services = services.withColumn(c, F.lit(None).cast("int" if c not in (
            "meal_score", "location_score", "service_score", "sleep_quality_score") else "double"))
    rows = serving.hotel_output_rows(hotels, images, services).collect()
    assert [r.id for r in rows] == [2]
    r = rows[0]
    assert r.avg_price == "10" and r.final_score == "1" and r.address == " " and r.star_number == 0
    assert r.image_list == [] and r.cleanliness_score == 7.0 and r.meal_score == 0.0
    assert r.suggest == [{"provider": "1", "price": "5.0", "url": "u"}]


def test_corrected_coordinate_rules(spark):
    cfg = RankConfig(repair_longitude=True, keep_without_provider_coordinates=True)
    rows = [(1, 120.0, 21.0, 106.0, 21.0), (5, 106.0, 21.0, None, None), (9, 106.0, 30.0, None, None)]
    df = spark.createDataFrame(rows, OFFER_SCHEMA)
    got = {r.id: (r.longitude, r.latitude) for r in mapping.repair_coordinates(df, cfg).collect()}
    assert got == {1: (106.0, 21.0), 5: (106.0, 21.0)}


def test_future_reviews_can_be_left_out(spark):
    reviews = review_frame(spark, [(1, 8.0, 10), (1, 6.0, 20), (1, 2.0, -5)])
    with_future = scores(scoring.review_score(reviews, assignment(spark, {1: 3})))
    without = scores(scoring.review_score(reviews, assignment(spark, {1: 3}), RankConfig(drop_future_reviews=True)))
    assert with_future[1] != without[1]
    import math
    assert abs(without[1] - (5 * 1.1 / 1.5 + 5 * (1 - math.exp(-2 / (1.44 * 3))))) < 1e-9


def test_the_log_stays_in_place_when_many_hotels_are_known(spark):
    bridge = spark.range(300_000)
    logs = spark.range(3_000).selectExpr("id * 200 AS id", "id AS logging_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mapped = mapping.map_logs(logs, bridge)
        assert mapped.count() == 1_500
        assert "SortMergeJoin" not in mapped._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
