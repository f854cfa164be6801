"""Tables as text: every value survives, malformed records are set apart, and a build from text equals one from Parquet."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayrank.plans import jobs
from stayrank.plans.pipeline import HotelBuild
from stayrank.sources.readers import SourceError, read_source
from stayrank.sources.schemas import SOURCE_NAMES
from stayrank.sources.sinks import read_table
from stayrank.sources.text import TextTable, text_path, write_text
from tests.compare import spark_rows

SCHEMA = T.StructType([T.StructField(n, t()) for n, t in (
    ("id", T.LongType), ("name", T.StringType), ("x", T.DoubleType), ("at", T.TimestampType), ("day", T.DateType))])


def test_every_value_survives(spark, scratch):
    # Made up for the test: text that would break a careless format.
    texts = [None, "", " ", "  a ", "\\", "\\N", "\\E", "\\\\s", "\\t", "a\tb\nc\r\nd\\", '"q",;', "Đà Nẵng 😀", "\x00\x01 \x85", "id\tname"]
    numbers = [None, 0.1, -0.0, 1e-320, 1.7976931348623157e308, float("inf"), 1 / 3]
    at = dt.datetime(2020, 9, 8, 1, 2, 3, 456789)
    rows = [(i, t, numbers[i % 7], at if i % 2 else None, at.date() if i % 3 else None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    write_text(df, f"{scratch}/t")
    table = TextTable(spark, f"{scratch}/t", SCHEMA)
    assert sorted(map(repr, table.rows().collect())) == sorted(map(repr, df.collect()))
    assert table.malformed().count() == 0
    write_text(df.limit(0), f"{scratch}/none")
    assert TextTable(spark, f"{scratch}/none", SCHEMA).rows().count() == 0


def test_numbers_are_written_and_read_without_undoing_marks(spark, scratch):
    from stayrank.sources.text import _field, _value

    numbers = spark.range(3).select(_field(F.col("id"), T.LongType()).alias("field"))
    assert "replace(" not in numbers._jdf.queryExecution().toString()
    # A backslash mark in a number's field is still undone before the cast: made up for the test.
    fields = spark.createDataFrame([("7",), ("\\t8",), ("\\N",), ("\\E",), ("4.0",)], "field string")
    assert [r[0] for r in fields.select(_value(F.col("field"), T.LongType())).collect()] == [7, 8, None, None, 4]


def test_files_from_elsewhere(spark, scratch):
    path = Path(scratch, "t.tsv")
    path.write_text("id\tname\tx\tat\tday\n1\ta\tno number\t2020-01-01 00:00:00\tnever\n2\ttoo few\n\n3\ta\t1\t\\N\t\\N\tmore\n")
    table = TextTable(spark, str(path), SCHEMA)
    assert [tuple(r) for r in table.rows().collect()] == [(1, "a", None, dt.datetime(2020, 1, 1), None)]
    assert sorted(r.record for r in table.malformed().collect()) == ["", "2\ttoo few", "3\ta\t1\t\\N\t\\N\tmore"]
    path.write_text("id\tother\n1\ta\n")
    with pytest.raises(SourceError):
        TextTable(spark, str(path), SCHEMA)
    with pytest.raises(SourceError):
        TextTable(spark, f"{scratch}/absent", SCHEMA)


def test_build_from_text_equals_build_from_tables(spark, tiny, scratch):
    hotels = jobs.full_build_from_text(spark, tiny, text_dir=None, out_dir=scratch)
    clusters = read_table(spark, scratch, "hotel_cluster")
    assert spark_rows(hotels) == spark_rows(HotelBuild(spark, tiny, tables={"cluster_assignment": clusters}).rank_hotels)
    assert read_table(spark, scratch, "quarantine").count() == 0


def test_sources_survive_as_text(spark, odd, scratch):
    for name in SOURCE_NAMES:
        df = read_source(spark, odd, name)
        write_text(df, text_path(scratch, name))
        assert spark_rows(TextTable(spark, text_path(scratch, name), df.schema).rows()) == spark_rows(df), name
