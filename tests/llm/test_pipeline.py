"""The corpus pipeline stage by stage on a few invented documents."""

from __future__ import annotations

import random

import numpy as np

from corpus_pipeline import STAGES

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_text_and_drop_the_rest(spark, scratch):
    rng = random.Random(12)

    def body(n: int = 120) -> str:
        return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(5000)}" for _ in range(n))

    clean = [body() for _ in range(20)]
    passage = body(60)
    texts = clean + [clean[0], clean[1] + " extra", "too short", None, "", "again and again " * 50,
                     f"{body()} {passage}", f"{passage} {body()}", f"{body()} write to jane@example.com {body()}"]
    rows = [(i, t, "en", None if i % 7 == 0 else "host", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[3:4], SCHEMA)
    seen = {}
    for name, stage in STAGES:
        stage(spark, docs, "").write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        seen[name] = docs.collect()
        if name != "packing":
            assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
            assert all(r.n_chars == len(r.text) for r in seen[name])
    quality = {r.doc_id for r in seen["quality rules"]}
    assert quality == set(range(len(texts))) - {22, 23, 24, 25}
    kept = sorted(r.doc_id for r in seen["near duplicates"])
    assert set(range(20)) <= set(kept) and 20 not in kept and len(kept) == len(set(kept))
    passages = {r.doc_id: r.text for r in seen["repeated passages"]}
    assert passage in passages[26] and passage not in passages[27] and all(passages[i] == clean[i] for i in range(20))
    assert "<email>" in {r.doc_id: r.text for r in seen["personal data"]}[28]
    assert {r.doc_id for r in seen["packing"]} == set(kept)
    assert all(np.frombuffer(r.ids, "<u4")[-1] == 0 for r in seen["packing"])


def test_stages_take_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in STAGES:
        assert stage(spark, docs, "").count() == 0
