"""Merging rows into a stored table by key."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stayrank.sources.sinks import IncompleteTable, merge_table, read_table

PRICES = "a long, b string, price double"


def test_rows_replace_their_key_and_other_parts_stay(spark, scratch):
    def merge(rows: list[tuple], build: str) -> None:
        merge_table(spark.createDataFrame(rows, PRICES), scratch, "prices", build, ["a", "b"], parts=8)

    def stored() -> dict:
        rows = read_table(spark, scratch, "prices").collect()
        assert len(rows) == len({(r.a, r.b) for r in rows})
        return {(r.a, r.b): r.price for r in rows}

    merge([], "none")
    with pytest.raises(IncompleteTable):
        stored()
    merge([(n, "x", float(n)) for n in range(100)], "one")
    before = read_table(spark, scratch, "prices")
    files = set(before.inputFiles())
    merge([(5, "x", -1.0), (5, "x", -1.0), (5, "y", None)], "two")
    want = {(n, "x"): float(n) for n in range(100)} | {(5, "x"): -1.0, (5, "y"): None}
    assert stored() == want
    assert before.count() == 100  # a reader of the old version is not disturbed
    assert len(files & set(read_table(spark, scratch, "prices").inputFiles())) >= len(files) - 2
    written = len(list(Path(scratch).rglob("*.parquet")))
    merge([(5, "x", 7.0)], "two")  # the same merge again
    assert stored() == want and len(list(Path(scratch).rglob("*.parquet"))) == written


def test_sums_are_added_to_the_stored_ones(spark, scratch):
    for build, rows in enumerate([[(1, "x", 2.0), (2, "x", 3.0)], [(1, "x", 5.0), (3, "x", None)], []]):
        merge_table(spark.createDataFrame(rows, PRICES), scratch, "sums", str(build), ["a", "b"],
                    lambda df: df.groupBy("a", "b").agg(F.sum("price").alias("price")))
    assert {tuple(r) for r in read_table(spark, scratch, "sums").collect()} == {(1, "x", 7.0), (2, "x", 3.0), (3, "x", None)}
