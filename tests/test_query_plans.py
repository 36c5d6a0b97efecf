"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from keyfold.jobs import audits, estimates, loads, measurements, views
from keyfold.jobs.catalog import JOBS
from keyfold.jobs.common import EXTRACT_RUN, ORDERS, read_raw_tables
from keyfold.shop import domains
from tests.support import (
    assert_same_rows,
    collect_plan_nodes,
    get_physical_plan,
    settings,
    count_shuffled_rows,
)

REPORT_MODULES = [
    module.__name__ for module in (audits, estimates, measurements, views)
]
REPORT_JOBS = [job for job in JOBS.values() if job.__module__ in REPORT_MODULES] + [
    loads.csv_type_inference
]


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def test_window_and_landing_time_filters_are_pushed_down(sources):
    [filters] = re.findall(
        r"PushedFilters: \[.*?\]",
        get_physical_plan(domains.orders(EXTRACT_RUN.visible(sources), EXTRACT_RUN)),
    )
    assert (
        "GreaterThanOrEqual(order_date,2026-04-02)" in filters
        and "LessThan(landed_at,2026-07-01T02:00)" in filters
    )


def test_unused_columns_are_pruned(sources):
    plan = get_physical_plan(domains.customer_support(sources, EXTRACT_RUN))
    assert (
        "ReadSchema: struct<order_id:string,ticket_status:string,created_at:timestamp_ntz>"
        in plan
    )
    assert "landed_at" not in get_physical_plan(ORDERS.assemble(sources, EXTRACT_RUN))


@pytest.mark.parametrize("name", ORDERS.domains)
def test_domains_partially_aggregate_before_every_shuffle(sources, name):
    shuffle_inputs = re.findall(
        r"Exchange.*\n(.*)",
        get_physical_plan(ORDERS.domains[name].query(sources, EXTRACT_RUN)),
    )
    assert shuffle_inputs and all("partial_" in node for node in shuffle_inputs)


def test_joins_on_order_id_share_one_shuffle(sources, as_if_large):
    plan = "\n".join(
        f"- {node.simpleString(99)}"
        for node in collect_plan_nodes(ORDERS.assemble(sources, EXTRACT_RUN))
    )
    # One shuffle for each of the three enrichments grouped by order_id, plus one shared by the joins.
    assert len(re.findall(r"- Exchange hashpartitioning\(order_id#\d+, 8\)", plan)) == 4


def test_large_sources_are_prefiltered_by_driving_keys_before_shuffle(spark, data_dir):
    sources = read_raw_tables(spark, data_dir)
    run = EXTRACT_RUN.with_window(7)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        prefiltered_df = ORDERS.assemble(sources, run)
        baseline_df = ORDERS.lookup(ORDERS.domain_rows(sources, run), run)
        assert (
            count_shuffled_rows(prefiltered_df) < count_shuffled_rows(baseline_df) / 4
        )
    assert_same_rows(prefiltered_df, baseline_df)


def test_preview_filters_enrichments_before_aggregation(spark, awkward_dir):
    plan = (
        views.newest_orders_preview(spark, awkward_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert len(re.findall(r"Aggregate.*\n(?:.*Project.*\n)?.*Join LeftSemi", plan)) == 4


@pytest.mark.parametrize("job", REPORT_JOBS, ids=lambda job: job.__name__)
def test_reports_avoid_cross_joins_nested_loop_joins_and_python_udfs(
    spark, awkward_dir, as_if_large, job
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        get_physical_plan(job(spark, awkward_dir)),
    )
