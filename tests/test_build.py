"""The staged build: stored tables equal the in-memory operators; reruns resume."""

from __future__ import annotations

import uuid

from stayrank.plans import jobs, stages
from stayrank.plans.pipeline import HotelBuild
from stayrank.sources.sinks import read_table
from tests.compare import spark_rows


def test_full_build_equals_in_memory_ranking(spark, tiny, scratch):
    staged = jobs.full_build(spark, tiny, out_dir=scratch, build_id="b1")
    in_memory = HotelBuild(spark, tiny).rank_hotels
    assert staged.columns == in_memory.columns
    assert spark_rows(staged) == spark_rows(in_memory)


def test_stage_tables_equal_their_operators(spark, tiny, scratch):
    build_id = uuid.uuid4().hex
    counts = {r.table_name: r.row_count for r in
              stages.preprocess_stage(spark, tiny, scratch, build_id).collect()}
    build = HotelBuild(spark, tiny)
    for table, attr in stages.PREPROCESS_TABLES.items():
        stored = read_table(spark, scratch, table, build_id)
        assert spark_rows(stored) == spark_rows(getattr(build, attr)), table
        assert counts[table] == stored.count()
    counts = {r.table_name: r.row_count for r in stages.mapping_stage(spark, tiny, scratch, build_id).collect()}
    for table, attr in stages.MAPPING_TABLES.items():
        stored = read_table(spark, scratch, table, build_id)
        assert spark_rows(stored) == spark_rows(getattr(build, attr)), table
        assert counts[table] == stored.count()


def test_rerun_with_same_build_skips_complete_tables(spark, tiny, scratch):
    first = stages.preprocess_stage(spark, tiny, scratch, "same").collect()
    marker_before = spark.read.json(f"{scratch}/_complete/hotel_mapping").inputFiles()
    second = stages.preprocess_stage(spark, tiny, scratch, "same").collect()
    assert first == second
    assert spark.read.json(f"{scratch}/_complete/hotel_mapping").inputFiles() == marker_before


def test_new_build_refreshes_every_table(spark, tiny, scratch):
    stages.preprocess_stage(spark, tiny, scratch, "one").collect()
    again = {r.table_name: r.row_count for r in stages.preprocess_stage(spark, tiny, scratch, "two").collect()}
    assert again["hotel_logging"] == read_table(spark, scratch, "hotel_logging", "two").count()


def test_serving_from_the_stored_build(spark, tiny, scratch):
    from stayrank.operators import serving
    from stayrank.plans.serve import ServingTables

    hotels = jobs.full_build(spark, tiny, out_dir=scratch, build_id="served")
    tables = ServingTables.load(spark, scratch, "served")
    key = jobs.busiest_province(hotels)
    assert [tuple(r) for r in tables.search(key, 2).collect()] == [
        tuple(r) for r in serving.search_hotels(hotels, key, 2).collect()]
    records = tables.search_json(key, 2, out_dir=f"{scratch}/json").collect()
    assert [r.value for r in spark.read.text(f"{scratch}/json").collect()] == [r.json for r in records]
    assert tables.top_provinces(1).count() <= 5


def test_rerun_after_a_stop_writes_only_missing_tables(spark, tiny, scratch):
    from stayrank.plans.stages import PREPROCESS_TABLES, _write_all

    build = HotelBuild(spark, tiny)
    # A stopped run: only the first two stage-one tables were completed.
    done = list(PREPROCESS_TABLES.items())[:2]
    _write_all(spark, scratch, "resumed", [(n, lambda a=a: getattr(build, a)) for n, a in done])
    before = {n: spark.read.json(f"{scratch}/_complete/{n}").inputFiles() for n, _ in done}
    counts = {r.table_name: r.row_count for r in stages.preprocess_stage(spark, tiny, scratch, "resumed").collect()}
    assert set(counts) == set(PREPROCESS_TABLES)
    for n, _ in done:
        assert spark.read.json(f"{scratch}/_complete/{n}").inputFiles() == before[n]
    for n in PREPROCESS_TABLES:
        assert read_table(spark, scratch, n, "resumed").count() == counts[n]


def test_load_report_counts_rows_read_and_kept(spark, tiny, scratch):
    import pandas as pd

    counts = {r.table_name: r.row_count for r in stages.preprocess_stage(spark, tiny, scratch, "report").collect()}
    report = {r.source_name: r for r in read_table(spark, scratch, "load_report", "report").collect()}
    assert set(report) == set(stages.SOURCE_FEEDS)
    for source, row in report.items():
        assert row.rows_read == len(pd.read_parquet(f"{tiny}/{source}.parquet"))
        assert row.rows_kept == counts[row.written_table]


def test_stored_build_answers_lowest_price_and_provinces(spark, tiny, scratch):
    import json

    from stayrank.operators import serving
    from stayrank.plans.serve import ServingTables

    hotels = jobs.full_build(spark, tiny, out_dir=scratch, build_id="served2")
    tables = ServingTables.load(spark, scratch, "served2").keep_in_memory()
    key = jobs.busiest_province(hotels)
    records = tables.lowest_price_json(key, 1, out_dir=f"{scratch}/lp").collect()
    assert [json.loads(r.json)["id"] for r in records] == [
        r.id for r in serving.lowest_price_hotels(hotels, key, 1).collect()]
    provinces = [json.loads(r.json) for r in tables.top_provinces_json(1, out_dir=f"{scratch}/tp").collect()]
    assert [(p["province_name"], p["count"]) for p in provinces] == [
        tuple(r) for r in serving.top_provinces(hotels, 1).collect()]


def test_a_failed_rebuild_leaves_the_earlier_build_complete(spark, scratch):
    import pytest
    from pyspark.sql import functions as F

    from stayrank.sources.sinks import IncompleteTable, read_markers, write_table

    write_table(spark.range(10), scratch, "t", "first")
    with pytest.raises(Exception, match="stopped"):
        write_table(spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("id")), scratch, "t", "second")
    assert read_table(spark, scratch, "t").count() == 10
    assert read_markers(spark, scratch, "first")["t"]["row_count"] == 10
    with pytest.raises(IncompleteTable):
        read_table(spark, scratch, "t", "second")
    write_table(spark.range(7), scratch, "t", "second")
    assert read_table(spark, scratch, "t").count() == 7
    assert read_table(spark, scratch, "t", "first").count() == 10
