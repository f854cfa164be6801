"""Physical plans keep the properties the library relies on at scale."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from stayrank.plans import jobs

# Jobs that write, train or stream run actions of their own; the plan checks
# below cover the lazily returned DataFrames of every other job.
EAGER = {"preprocess_stage", "mapping_stage", "clustering_stage", "ranking_stage", "full_build",
         "search_response_json", "lowest_price_response_json", "top_provinces_json",
         "click_through_model", "hotel_booking_propensity", "search_batch"}
LAZY_JOBS = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in EAGER
    and list(inspect.signature(f).parameters)[:2] == ["spark", "source_dir"])


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def plans(spark, tiny):
    return {name: plan_of(getattr(jobs, name)(spark, tiny)) for name in LAZY_JOBS}


def test_no_pair_forming_joins_and_no_python_in_any_plan(plans):
    for name, plan in plans.items():
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert node not in plan, (name, node)


def test_cleaning_filters_reach_the_scan(plans):
    assert "PushedFilters: [IsNotNull(url), Not(EqualTo(url,)), IsNotNull(address)" in plans["clean_listings"]
    assert "GreaterThan(similar_point,0.85), EqualTo(rank_point,1)" in plans["accept_matches"]


def test_columns_are_pruned_at_the_scan(plans):
    assert "ReadSchema: struct<id:bigint,action_name:string,hotel_id:bigint>" in plans["hotel_action_funnel"]


def node_numbers(plan: str, node: str, detail: str = "") -> list[int]:
    """Numbers of the plan nodes named ``node`` whose details mention ``detail``."""
    found = []
    for block in re.split(r"\n(?=\(\d+\) )", plan):
        m = re.match(r"\((\d+)\) (\w+)", block)
        if m and m.group(2) == node and detail in block:
            found.append(int(m.group(1)))
    return found


def test_first_row_per_key_is_limited_before_the_shuffle(plans):
    plan = plans["clean_listings"]
    partial = node_numbers(plan, "WindowGroupLimit", "row_number(), 1, Partial")
    shuffles = node_numbers(plan, "Exchange", "hashpartitioning(domain_id")
    assert partial and shuffles and partial[0] + 1 == shuffles[0]


def test_log_aggregations_combine_on_the_map_side(plans):
    for name in ("hotel_action_funnel", "click_position_bias", "session_conversion",
                 "approx_unique_users_per_hotel"):
        assert "SortAggregate" not in plans[name], name
        assert "partial_" in plans[name], name


def test_batch_search_limits_each_key_before_the_shuffle(spark, tiny):
    from stayrank.operators import serving
    from stayrank.plans.pipeline import HotelBuild
    hotels = HotelBuild(spark, tiny).rank_hotels
    plan = plan_of(serving.search_batch(hotels, jobs._keys(spark, tiny), 2))
    assert "row_number(), 10, Partial" in plan
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_offers_do_not_read_the_price_crawl_again(spark, tiny):
    from stayrank.plans.pipeline import HotelBuild

    build = HotelBuild(spark, tiny)
    build.linked_listings.count()
    assert not [f for f in build.consolidate_offers.inputFiles() if "hotel_price_daily" in f or "hotel_mapping" in f]
