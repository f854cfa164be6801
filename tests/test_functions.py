"""Column functions on hand-made values."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from stayrank.functions import format_amount, price_sigmoid, service_sigmoid


def one_column(spark, values, expr, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_price_sigmoid(spark):
    df = spark.createDataFrame([(100.0, 100.0), (50.0, 100.0), (200.0, 100.0), (0.0, 100.0),
                                (None, 100.0), (100.0, 0.0), (100.0, None)], "p double, c double")
    got = [r[0] for r in df.select(price_sigmoid(F.col("p"), F.col("c"))).collect()]
    assert [round(x, 4) if x is not None else None for x in got] == [0.75, 0.634, 0.9, 0.5, None, None, None]


def test_service_sigmoid(spark):
    rows = [(8.0,) * 5, (-1.0,) * 5, (10.0,) * 5, (-1.0, 8.0, 8.0, 8.0, 8.0), (8.0, None, 8.0, 8.0, 8.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double")
    got = [r[0] for r in df.select(service_sigmoid([F.col(c) for c in "abcde"])).collect()]
    assert [round(x, 4) if x is not None else None for x in got] == [0.7311, 0.5, 0.7773, 0.69, None]


def test_format_amount_rounds_half_even_with_grouping(spark):
    got = one_column(spark, [1234567.5, 0.5, 1.5, 2.5, -0.4, None], format_amount)
    assert got == ["1,234,568", "0", "2", "2", "-0", None]


def test_dates_are_utc_whatever_the_session_zone(spark):
    import datetime as dt
    from stayrank.functions.time import utc_date
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.sql("SELECT TIMESTAMP_LTZ'2020-06-01 00:30:00 UTC' AS ts")
        assert df.select(utc_date(F.col("ts"))).first()[0] == dt.date(2020, 6, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def python_fold(text):
    import re
    if text is None:
        return None
    base = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))
    base = base.replace("đ", "d").replace("Đ", "D").lower()
    return re.sub(r"\s+", " ", base).strip()


def test_settings_parse_by_field_type():
    import datetime as dt
    from stayrank.config import RankConfig

    cfg = RankConfig().with_settings({"clusters": "50", "min_similarity": "0.9", "as_of": "2021-01-02",
                                      "repair_longitude": "true"})
    assert (cfg.clusters, cfg.min_similarity, cfg.as_of, cfg.repair_longitude) == (
        50, 0.9, dt.date(2021, 1, 2), True)
    with pytest.raises(KeyError):
        RankConfig().with_settings({"no_such_field": "1"})
