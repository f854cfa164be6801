"""Streaming jobs end with the same tables as their batch counterparts, and restart cleanly."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq

from stayrank import streaming
from stayrank.operators import serving
from stayrank.plans.pipeline import HotelBuild
from tests.compare import spark_rows


def test_mapped_logs_stream_equals_batch_and_restarts(spark, tiny, scratch):
    first = spark_rows(streaming.stream_mapped_logs(spark, tiny, out_dir=scratch))
    assert first == spark_rows(HotelBuild(spark, tiny).map_logs)
    again = spark_rows(streaming.stream_mapped_logs(spark, tiny, out_dir=scratch))
    assert again == first


def test_trending_provinces_stream_equals_batch(spark, tiny, scratch):
    got = [tuple(r) for r in streaming.stream_trending_provinces(spark, tiny, out_dir=scratch).collect()]
    build = HotelBuild(spark, tiny)
    expected = serving.trending_provinces_by_logs(build.rank_hotels, build.clean_logs, page=None)
    assert got == [tuple(r) for r in expected.collect()]


def test_listing_mean_price_stream_equals_batch(spark, tiny, scratch):
    got = streaming.stream_listing_mean_price(spark, tiny, out_dir=scratch)
    assert spark_rows(got) == spark_rows(HotelBuild(spark, tiny).listing_mean_price)
    assert spark_rows(streaming.stream_listing_mean_price(spark, tiny, out_dir=scratch)) == spark_rows(got)


def test_late_events_over_many_micro_batches_are_kept(spark, odd, scratch):
    """The log arrives in many files over two runs; repeats and late events lie far apart."""
    sources = Path(scratch) / "sources"
    (sources / "hotel_logging.parquet").mkdir(parents=True)
    for file in Path(odd).glob("*.parquet"):
        if file.name != "hotel_logging.parquet":
            os.symlink(file, sources / file.name)
    log, parts = pq.read_table(f"{odd}/hotel_logging.parquet"), 150
    size = -(-len(log) // parts)

    def deliver(numbers: range) -> None:
        for n in numbers:
            pq.write_table(log.slice(n * size, size), sources / "hotel_logging.parquet" / f"part-{n:04d}.parquet")

    deliver(range(80))
    streaming.stream_mapped_logs(spark, str(sources), out_dir=f"{scratch}/out")
    deliver(range(80, parts))
    got = streaming.stream_mapped_logs(spark, str(sources), out_dir=f"{scratch}/out")
    assert spark_rows(got) == spark_rows(HotelBuild(spark, odd).map_logs)
