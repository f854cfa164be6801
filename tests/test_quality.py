"""Data-quality reports, approximate statistics and the booking model."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from stayrank.plans import jobs
from stayrank.sources.schemas import SOURCE_NAMES


def test_validation_report_counts(spark, odd):
    report = {(r.table_name, r.rule): r.bad_rows for r in jobs.source_validation_report(spark, odd).collect()}
    for name in SOURCE_NAMES:
        pdf = pd.read_parquet(f"{odd}/{name}.parquet")
        assert report[(name, "rows")] == len(pdf)
        assert report[(name, "repeated_rows")] == len(pdf) - len(pdf.drop_duplicates())
        for c in pdf.columns:
            assert report[(name, f"null_{c}")] == int(pdf[c].isna().sum()), (name, c)
    logs = pd.read_parquet(f"{odd}/hotel_logging.parquet")
    assert report[("hotel_logging", "repeated_id")] == len(logs) - logs["id"].nunique()
    mapping = pd.read_parquet(f"{odd}/hotel_mapping.parquet")
    assert report[("hotel_mapping", "bad_url")] == int((mapping.url.isna() | (mapping.url == "")).sum())


def test_missing_source_fails(spark, scratch):
    import pytest
    from stayrank.sources.readers import SourceError
    with pytest.raises(SourceError):
        jobs.source_validation_report(spark, scratch)


def test_approx_unique_users_within_five_percent(spark, sf001):
    got = jobs.approx_unique_users_per_hotel(spark, sf001).toPandas().set_index("id")
    logs = pd.read_parquet(f"{sf001}/hotel_logging.parquet")
    exact = logs.groupby("hotel_id").agg(users=("user_id", "nunique"), rows=("id", "size"))
    assert set(got.index) == set(exact.index)
    joined = got.join(exact, rsuffix="_exact")
    assert (joined["rows"] == joined["rows_exact"]).all()
    assert ((joined["users"] - joined["users_exact"]).abs() <= 0.05 * joined["users_exact"]).all()


def test_price_quantiles_rank_within_tolerance(spark, sf001):
    got = jobs.approx_price_quantiles_by_province(spark, sf001).collect()
    offers = jobs.consolidate_offers(spark, sf001).filter("avg_price is not null").toPandas()
    for r in got:
        values = np.sort(offers.loc[offers.province_name == r.province_name, "avg_price"].to_numpy())
        n = len(values)
        assert n == r.hotels
        for q, v in [(0.5, r.p50), (0.9, r.p90)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-9)]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def auc(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_click_model_held_out_auc(spark, sf001, scratch):
    out = jobs.click_through_model(spark, sf001, model_path=f"{scratch}/model").toPandas()
    assert (out.logging_id % 10 == 0).all()
    assert out.p_book.between(0, 1).all()
    assert auc(out.label.to_numpy(), out.p_book.to_numpy()) >= 0.55
    from pyspark.ml import PipelineModel
    model = PipelineModel.load(f"{scratch}/model")
    assert model.stages[1].getInputCols()[0].startswith("rank_on_page")


def test_booking_propensity_scores_every_ranked_hotel(spark, sf001):
    got = jobs.hotel_booking_propensity(spark, sf001)
    assert got.count() == jobs.rank_hotels(spark, sf001).count()
    assert got.filter("p_book < 0 or p_book > 1 or p_book is null").count() == 0


def test_price_unit_anomalies_against_pandas(spark, odd):
    got = {(r.domain_id, r.domain_hotel_id): (r.crawls, r.null_prices, r.zero_prices, r.tiny_prices)
           for r in jobs.price_unit_anomalies(spark, odd).collect()}
    prices = pd.read_parquet(f"{odd}/hotel_price_daily.parquet")
    expected = {}
    for key, g in prices.groupby(["domain_id", "domain_hotel_id"]):
        p = g.final_amount_min
        positive = np.sort(p[p > 0].to_numpy())
        median = positive[math.ceil(0.5 * len(positive)) - 1] if len(positive) else None
        tiny = int(((p > 0) & (p < median / 100)).sum()) if median is not None else 0
        zero = int((p == 0).sum())
        if zero or tiny:
            expected[key] = (len(g), int(p.isna().sum()), zero, tiny)
    assert got == expected


def test_stale_listing_prices_against_pandas(spark, odd):
    got = {(r.domain_id, r.domain_hotel_id): r.days_since_crawl for r in jobs.stale_listing_prices(spark, odd).collect()}
    prices = pd.read_parquet(f"{odd}/hotel_price_daily.parquet")
    last = prices.groupby(["domain_id", "domain_hotel_id"]).crawled_at.max()
    ages = (pd.Timestamp("2020-09-08") - last.dt.normalize()).dt.days
    assert got == {k: int(v) for k, v in ages.items() if v > 7}


def test_review_velocity_against_pandas(spark, sf001):
    got = {r.id: (r.reviews_30d, r.reviews_90d, r.reviews_before) for r in
           jobs.hotel_review_velocity(spark, sf001).collect()}
    mapped = jobs.map_reviews(spark, sf001).toPandas()
    age = (pd.Timestamp("2020-09-08") - pd.to_datetime(mapped.review_datetime)).dt.days
    mapped = mapped.assign(age=age)
    expected = {}
    for hid, g in mapped.groupby("id"):
        expected[hid] = (int(((g.age >= 1) & (g.age <= 30)).sum()), int(((g.age >= 1) & (g.age <= 90)).sum()),
                         int((g.age >= 1).sum()))
    assert got == expected
