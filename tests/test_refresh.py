"""A refreshed build equals a full one, from new rows alone; a repeated refresh changes nothing."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stayrank.plans import jobs, stages
from stayrank.plans.pipeline import HotelBuild
from stayrank.plans.refresh import changes, refresh_build
from stayrank.sources.readers import read_source
from stayrank.sources.sinks import IncompleteTable, read_markers, read_table
from tests.compare import spark_rows

STAGE_TABLES = {**stages.PREPROCESS_TABLES, **stages.MAPPING_TABLES}


def between(spark, folder, start, end):
    return {n: read_source(spark, folder, n).filter((F.col(c) >= F.lit(start).cast("timestamp")) & (F.col(c) < F.lit(end).cast("timestamp")))
            for n, c in jobs.ARRIVING.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_two_refreshes_equal_one_full_build(spark, data_root, folder, scratch):
    source = f"{data_root}/{folder}"
    out, static = f"{scratch}/build", Path(scratch, "static")
    static.mkdir()
    for name in ("hotel_mapping", "hotel_image"):  # the refreshes see no price, review or log row of the first load
        shutil.copy(f"{source}/{name}.parquet", static)
    stages.full_build(spark, source, out, build_id="first", sources=between(spark, source, "1900-01-01", "2020-08-01"))
    before = {n: read_table(spark, out, n) for n in STAGE_TABLES}
    refresh_build(spark, str(static), out, between(spark, source, "2020-08-01", "2020-09-01"), "august").collect()
    # The second one also merges the parts of the growing tables.
    last = between(spark, source, "2020-09-01", "2999-01-01")
    second = refresh_build(spark, str(static), out, last, "september", max_parts=2)

    build = HotelBuild(spark, source)
    counts = {r.table_name: r.row_count for r in second.collect()}
    assert set(counts) == set(STAGE_TABLES)
    for table, attr in STAGE_TABLES.items():
        now = read_table(spark, out, table)
        assert spark_rows(now) == spark_rows(getattr(build, attr)), table
        assert now.count() == counts[table]
    ranked = HotelBuild(spark, source, tables={"cluster_assignment": read_table(spark, out, "hotel_cluster")}).rank_hotels
    assert spark_rows(read_table(spark, out, "hotel_table")) == spark_rows(ranked)
    # Readers of the first build keep what they had.
    assert before["hotel_logging"].count() <= counts["hotel_logging"]

    markers = read_markers(spark, out)
    assert {m["build_id"] for m in markers.values()} == {"refresh-september"}
    assert refresh_build(spark, str(static), out, last, "september").collect() == second.collect()
    assert read_markers(spark, out) == markers


def test_report_counts_new_and_changed_keys(spark, tiny, scratch):
    report = {r.table_name: r for r in jobs.refresh_build(spark, tiny, out_dir=scratch).collect()}
    for name in STAGE_TABLES:
        first, last = ({r[0]: r for r in read_table(spark, scratch, name, build).collect()} for build in (
            next(m["build_id"] for m in all_markers(spark, scratch) if not m["build_id"].startswith("refresh")), "refresh-20200901T000000Z"))
        if name != "hotel_service":  # its key is the whole row
            assert report[name].added == len(last.keys() - first.keys()), name
    assert report["hotel_service"].added == report["hotel_service"].changed == 0
    assert report["hotel_mapping"].changed > 0 and report["hotel_logging"].added > 0


def all_markers(spark, root):
    return [r.asDict() for r in spark.read.option("recursiveFileLookup", "true").json(f"{root}/_complete").collect()]


def test_changes_ignore_the_last_digits(spark):
    schema = "id long, x double, offers array<struct<price:double,url:string>>"
    before = [(1, 1.0, [(2.0, "a")]), (2, 1.0, None), (3, None, []), (4, 5.0, [(1.0, None)]), (5, 1.0, [(1.0, "a")])]
    after = [(1, 1.0 + 1e-13, [(2.0 + 1e-13, "a")]), (2, 1.0, []), (3, None, []), (4, 5.0, [(1.0, None)]), (5, 1.0, [(1.1, "a")]), (6, None, None)]
    assert changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)) == (1, 2)


def test_a_refresh_needs_a_build(spark, tiny, scratch):
    with pytest.raises(IncompleteTable):
        refresh_build(spark, tiny, scratch, {}, "b")
