"""Rank correlation of scores and bookings against pandas ranks."""

from __future__ import annotations

import math
import random

import pytest

from stayrank.operators.evaluation import SCORES, evaluate_ranking
from stayrank.plans import jobs


def plain(scores, funnel):
    frame = scores.toPandas().merge(funnel.select("id", "books").toPandas(), on="id", how="left").fillna({"books": 0})
    want = {}
    for name in SCORES:
        part = frame[frame[name].notna()]
        x, y = part[name].astype(float).round(9).rank(), part["books"].rank()
        constant = len(part) < 2 or x.nunique() < 2 or y.nunique() < 2
        want[name] = (len(part), None if constant else x.corr(y))
    return want


def check(scores, funnel):
    got = {r.score_name: (r.hotels, r.correlation) for r in evaluate_ranking(scores, funnel).collect()}
    want = plain(scores, funnel)
    assert got.keys() == want.keys()
    for name, (hotels, correlation) in want.items():
        assert got[name][0] == hotels, name
        assert (got[name][1] is None) == (correlation is None), name
        assert correlation is None or math.isclose(got[name][1], correlation, abs_tol=1e-9), name


@pytest.mark.parametrize("count", [0, 1, 2, 3000])
def test_ties_nulls_and_constant_scores(spark, count):
    # Made up for the test: a perfect, a tied, a constant, a random and a mostly missing score.
    rng = random.Random(count)
    books = [rng.choice([0, 0, 0, 1, 2, 50]) for _ in range(count)]
    rows = [(i, float(b), float(b > 0), 1.0, rng.random(), rng.random() if i % 9 == 0 else None) for i, b in enumerate(books)]
    scores = spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} double" for c in SCORES))
    funnel = spark.createDataFrame([(i, b) for i, b in enumerate(books) if b or i % 2], "id long, books long")
    check(scores, funnel)


def test_scores_of_a_build(spark, sf001):
    scores, funnel = jobs.scored_hotels(spark, sf001), jobs.hotel_action_funnel(spark, sf001)
    check(scores.checkpoint(), funnel)
