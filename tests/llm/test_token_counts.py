"""Token totals after inserts, deletes and revisions, with repeated and stopped batches."""

from __future__ import annotations

import os

from stayrank.llm.encoding import text_encoder
from stayrank.llm.token_counts import apply_changes, count_tokens, token_totals

COUNT = "struct<source:string,lang:string,tokenizer:string,tokens:bigint>"
CHANGES = f"before {COUNT}, after {COUNT}"


def totals(spark, folder) -> set[tuple]:
    return {tuple(r) for r in token_totals(spark, folder).collect()}


def test_totals_follow_the_changes_once(spark, scratch):
    a, b, odd = ("s1", "en", "v1", 10), ("s1", "en", "v1", 5), (None, None, "v1", None)
    first = spark.createDataFrame([(None, a), (None, b), (None, odd), (None, None)], CHANGES)
    assert apply_changes(first, scratch, "one")
    assert totals(spark, scratch) == {("s1", "en", "v1", 2, 15), (None, None, "v1", 1, 0)}
    assert not apply_changes(first, scratch, "one")
    second = spark.createDataFrame([(a, ("s1", "en", "v2", 7)), (odd, None), (b, (*b[:3], 6))], CHANGES)
    assert apply_changes(second, scratch, "two")
    expected = {("s1", "en", "v1", 1, 6), ("s1", "en", "v2", 1, 7)}
    assert totals(spark, scratch) == expected
    # A run that stopped before its commit, and one whose batch was committed by two writers at a time.
    spark.createDataFrame([("s1", "en", "v1", 100, 100, "three", "x")], "source string, lang string, tokenizer string, "
                          "documents long, tokens long, batch_id string, attempt string").write.mode("append").parquet(f"{scratch}/deltas")
    spark.createDataFrame([("two", "zzz")], "batch_id string, attempt string").write.mode("append").parquet(f"{scratch}/commits")
    assert totals(spark, scratch) == expected
    assert apply_changes(spark.createDataFrame([], CHANGES), scratch, "four")
    assert totals(spark, scratch) == expected


def test_counts_equal_the_tokenizer(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    rows = [(1, None, "s", None, "x"), (2, "", None, "en", "x"), (3, "two words\n  here", "s", "en", "x"), (3, "two words\n  here", "s", "en", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, tokens string")
    whole = text_encoder(path, False).whole
    got = sorted((r.doc_id, r.tokens, r.tokenizer) for r in count_tokens(frame, path, "v").collect())
    assert got == sorted((i, len(whole.encode(t or "").ids), "v") for i, t, *_ in rows)
