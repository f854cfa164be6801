"""Source reading: declared schemas, lenient casts, schema checks; keyed replacement."""

from __future__ import annotations

import pytest

from stayrank.sources.readers import SourceError, check_sources, read_source
from stayrank.sources.sinks import dedup_by_key


def test_text_sources_are_cast_leniently(spark, scratch):
    # Made-up rows for the test: one id is not a number, one is written as a decimal.
    with open(f"{scratch}/province.csv", "w") as f:
        f.write("id,name,extra\n1,Alpha,x\nabc,Beta,y\n4.0,Gamma,z\n9223372036854775807,Delta,w\n")
    rows = read_source(spark, scratch, "province", fmt="csv").collect()
    assert [tuple(r) for r in rows] == [(1, "Alpha"), (None, "Beta"), (4, "Gamma"), (9223372036854775807, "Delta")]


def test_schema_check_names_the_difference(spark, scratch):
    spark.createDataFrame([("1", "a")], "id string, name string").write.parquet(f"{scratch}/province.parquet")
    with pytest.raises(SourceError, match="province.id: string != bigint"):
        check_sources(spark, scratch, ["province"])
    with pytest.raises(SourceError, match="district: cannot read"):
        check_sources(spark, scratch, ["district"])


def test_schema_check_accepts_the_given_tables(spark, sf001):
    check_sources(spark, sf001)


def test_dedup_by_key_keeps_one_row_per_key(spark):
    df = spark.createDataFrame([(1, "b", 2.0), (1, "a", 3.0), (2, "c", None)], "k long, s string, v double")
    assert sorted(tuple(r) for r in dedup_by_key(df, ["k"]).collect()) == [(1, "a", 3.0), (2, "c", None)]
