"""Fill-in-the-middle texts: an exact round trip, and the parts where the form says they are."""

from __future__ import annotations

import hashlib
import random

from stayrank.llm.infilling import fill_in_middle, restore_texts

SCHEMA = "doc_id long, text string, n string, form string"


def invented() -> list[tuple]:
    rng = random.Random(12)
    texts = ["".join(rng.choice("ab <PSM>é字😀\n") for _ in range(rng.randint(1, 80))) for _ in range(600)]
    odd = [None, "", "x", "a<P>b", "<S>", "half <M", "<P" * 9, "long é " * 100_000]
    return [(i, text, "clash", None) for i, text in enumerate(texts + odd)] + [(3, texts[3], None, None), (None, "no id", None, None)]


def test_round_trip_and_forms(spark):
    rows = invented()
    texts = {row[0]: row[1] or "" for row in rows}
    made = fill_in_middle(spark.createDataFrame(rows, SCHEMA), plain_percent=10, spm_percent=40)
    restored = restore_texts(made).collect()
    assert len(restored) == len(rows)
    assert all(r.text == texts[r.doc_id] for r in restored)
    forms = set()
    for r in made.collect():
        text = texts[r.doc_id]
        forms.add(r.form)
        assert r.n == len(text)
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None and r.middle_chars is None
            continue
        assert not any(mark in text for mark in ("<P>", "<S>", "<M>"))
        end = r.prefix_chars + r.middle_chars
        prefix, middle, suffix = text[:r.prefix_chars], text[r.prefix_chars:end], text[end:]
        assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    assert forms == {"plain", "psm", "spm"}


def test_digests_are_those_of_the_texts(spark):
    docs = spark.createDataFrame(invented(), SCHEMA)
    texts = {(r.doc_id, r.output) for r in fill_in_middle(docs).collect()}
    digests = fill_in_middle(docs, write_text=False).collect()
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    assert {(r.doc_id, r.output_sha256) for r in digests} == {(i, sha(text)) for i, text in texts}
    assert {(r.doc_id, r.restored_sha256) for r in digests} == {(row[0], sha(row[1])) for row in invented()}


def test_seed_and_empty_table(spark):
    docs = spark.createDataFrame(invented(), SCHEMA)
    cuts = [[(r.doc_id, r.prefix_chars) for r in fill_in_middle(docs, seed=seed).collect()] for seed in (1, 1, 2)]
    assert cuts[0] == cuts[1] != cuts[2]
    assert restore_texts(fill_in_middle(docs.limit(0))).count() == 0
