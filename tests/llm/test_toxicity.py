"""Toxicity scores on invented text: held-out accuracy and odd rows."""

from __future__ import annotations

import random

from stayrank.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, toxic int, score string"
# Harmless stand-ins for insults, made up for the test.
INSULTS = ["zorgwit", "blumpkopf", "quarxler", "fnordling"]


def invented(rng: random.Random, count: int, start: int) -> list[tuple]:
    parts = ["the", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha"]
    rows = []
    for i in range(start, start + count):
        words = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(20, 200))]
        toxic = i % 4 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), int(toxic), "clash"))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    examples, unseen = invented(rng, 800, 0), invented(rng, 400, 10_000)
    odd = [(-1, None, None, None), (-2, "", None, None), (-3, "the er " * 30_000, None, None), (-4, "x", None, None)]
    known = spark.createDataFrame(examples + odd, SCHEMA)
    model = fit_toxicity(known, known, max_examples=300)
    got = [(r.doc_id, r.score) for r in score_toxicity(spark.createDataFrame(unseen + odd + unseen[:1], SCHEMA), model).collect()]
    assert len(got) == len(unseen) + len(odd) + 1
    scores = dict(got)
    assert all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == bool(y) for i, _, y, _ in unseen) >= 0.95 * len(unseen)
    assert scores[-1] == scores[-2] < 0.5 and scores[-3] < 0.5


def test_without_examples_every_text_scores_one_half(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    model = fit_toxicity(nothing, nothing)
    frame = spark.createDataFrame([(1, "a", None, None), (2, None, None, None)], SCHEMA)
    assert [r.score for r in score_toxicity(frame, model).collect()] == [0.5, 0.5]
    assert score_toxicity(frame.limit(0), model).count() == 0
