"""Tests that each deterministic job matches its DuckDB reference query."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date

import pytest

from keyfold.errors import QualityError
from keyfold.jobs import (
    audits,
    audits_sql,
    builds,
    builds_sql,
    drills,
    drills_sql,
    loads,
    loads_sql,
    measurements,
    measurements_sql,
    merges,
    merges_sql,
    publishing,
    publishing_sql,
    views,
    views_sql,
)
from keyfold.jobs.common import ORDERS
from keyfold.jobs.shared_sql import lookup_sql
from tests.awkward import write_edge_case_tables
from tests.support import LARGE_DATA_CONF, assert_matches_sql, settings

pytestmark = pytest.mark.filterwarnings("ignore::keyfold.errors.ReconciliationWarning")

EXPECTED_SQL = {
    builds.domain_orders: builds_sql.ORDERS_DOMAIN_SQL,
    builds.domain_customer_attributes: builds_sql.CUSTOMER_DOMAIN_SQL,
    builds.domain_order_items: builds_sql.ITEMS_DOMAIN_SQL,
    builds.domain_shipment: builds_sql.SHIPMENT_DOMAIN_SQL,
    builds.domain_customer_support: builds_sql.SUPPORT_DOMAIN_SQL,
    builds.order_lookup_build: builds_sql.ORDER_LOOKUP_SQL,
    builds.customer_lookup_build: builds_sql.CUSTOMER_LOOKUP_SQL,
    builds.product_lookup_build: builds_sql.PRODUCT_LOOKUP_SQL,
    builds.ticket_lookup_build: builds_sql.TICKET_LOOKUP_SQL,
    builds.added_domain_lookup: builds_sql.LOOKUP_WITH_DELIVERY_TIMING_SQL,
    builds.integer_key_order_lookup: builds_sql.WHOLESALE_LOOKUP_SQL,
    loads.load_raw_sources: loads_sql.LOAD_COUNTS_SQL,
    loads.csv_rejected_lines: loads_sql.REJECTED_LINES_SQL,
    loads.csv_type_inference: loads_sql.INFERRED_TYPES_SQL,
    loads.append_order_delivery: loads_sql.COMBINED_ORDERS_SQL,
    loads.quarantine_replay: loads_sql.REPLAYED_LINES_SQL,
    publishing.serving_database_delta_load: publishing_sql.DATABASE_AFTER_DELTA_SQL,
    publishing.order_lookup_serve: publishing_sql.SERVED_LOOKUP_SQL,
    publishing.serving_database_load: publishing_sql.DATABASE_ROWS_SQL,
    publishing.scheduled_daily_runs: publishing_sql.RUN_LOG_SQL,
    publishing.export_csv_shards: publishing_sql.EXPORTED_LOOKUP_SQL,
    publishing.order_point_lookup: publishing_sql.ORDER_RESPONSES_SQL,
    publishing.customer_orders_lookup: publishing_sql.REQUESTED_CUSTOMERS_ORDERS_SQL,
    drills.refresh_resume_after_stop: drills_sql.GENERATIONS_WHILE_RESUMING_SQL,
    drills.multi_division_run: drills_sql.DIVISION_OUTCOMES_SQL,
    drills.publish_retained_generations: drills_sql.RETAINED_GENERATIONS_SQL,
    drills.rollback_to_previous: drills_sql.PREVIOUS_NIGHT_LOOKUP_SQL,
    drills.live_lookup_by_name: drills_sql.CATALOG_READS_SQL,
    drills.blocked_build_keeps_lookup: drills_sql.LOOKUP_AFTER_LATE_BUILD_SQL,
    drills.dated_run_snapshots: drills_sql.DATED_SNAPSHOTS_SQL,
    drills.reconcile_row_counts: drills_sql.RECONCILIATION_SQL,
    drills.reconcile_served_values: drills_sql.SERVED_VALUES_SQL,
    views.orders_window_from_latest_date: views_sql.ORDERS_FROM_LATEST_DATE_SQL,
    views.latest_scan_per_parcel: views_sql.LATEST_PARCEL_SCANS_SQL,
    views.newest_orders_preview: views_sql.NEWEST_ORDERS_SQL,
    views.order_detail_lookup: views_sql.ORDER_DETAILS_SQL,
    views.orders_with_tier_at_order_date: views_sql.TIERS_THEN_AND_NOW_SQL,
    views.customer_profile_history: views_sql.PROFILE_HISTORY_SQL,
    views.customer_identity_groups: views_sql.IDENTITY_GROUPS_SQL,
    audits.enrichment_misses: audits_sql.ENRICHMENT_MISSES_SQL,
    audits.serving_type_audit: audits_sql.SERVING_TYPE_VIOLATIONS_SQL,
    audits.contract_audit: audits_sql.DECLARATION_AUDIT_SQL,
    audits.source_row_accounting: audits_sql.ROW_ACCOUNTING_SQL,
    audits.orphan_keys_audit: audits_sql.ORPHAN_KEYS_SQL,
    audits.ambiguous_latest_rows: audits_sql.AMBIGUOUS_KEYS_SQL,
    audits.source_column_profile: audits_sql.COLUMN_PROFILE_SQL,
    audits.source_grain_profile: audits_sql.GRAIN_PROFILE_SQL,
    audits.lookup_generation_diff: audits_sql.OVERNIGHT_CHANGES_SQL,
    audits.lookup_fill_rate_gate: audits_sql.FILL_RATES_SQL,
    audits.open_ticket_overcount: audits_sql.OVERCOUNTED_TICKETS_SQL,
    audits.mistyped_key_suggestions: audits_sql.KEY_SUGGESTIONS_SQL,
    measurements.volume_drop_gate: measurements_sql.VOLUME_DROPS_SQL,
    measurements.driving_rows_backfill: measurements_sql.DRIVING_ROWS_HISTORY_SQL,
    measurements.daily_landing_volume: measurements_sql.LANDING_VOLUME_SQL,
    measurements.late_rows_by_day: measurements_sql.LATE_ROWS_SQL,
    measurements.lookup_miss_reasons: measurements_sql.MISS_REASONS_SQL,
    measurements.window_length_tradeoff: measurements_sql.WINDOW_TRADEOFF_SQL,
    measurements.stale_shipment_answers: measurements_sql.STALE_RESPONSES_SQL,
    measurements.lookup_decay_by_night: measurements_sql.NIGHTLY_DRIFT_SQL,
    merges.lookup_incremental_merge: merges_sql.LOOKUP_STAMPED_BY_LAST_CHANGE_SQL,
    merges.customer_attributes_upsert: merges_sql.UPSERTED_PROFILES_SQL,
}
REPORT_JOBS = [
    job
    for job in EXPECTED_SQL
    if job.__module__ in (views.__name__, audits.__name__, measurements.__name__)
]


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_edge_case_tables(
        tmp_path_factory.mktemp("empty"), empty=(*ORDERS.sources, "lookup_requests")
    )


def _compare_jobs_concurrently(
    request, spark, source_dir: str
) -> dict[Callable, Future]:
    """Check the selected jobs against their reference SQL concurrently, since one job leaves most cores idle."""

    def check_job(job: Callable) -> None:
        assert_matches_sql(job(spark, source_dir), EXPECTED_SQL[job], source_dir)

    jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {job: pool.submit(check_job, job) for job in jobs}


@pytest.fixture(scope="module")
def compared_on_shop_tables(request, spark, data_dir):
    return _compare_jobs_concurrently(request, spark, data_dir)


@pytest.fixture(scope="module")
def compared_on_awkward_rows(request, spark, awkward_dir):
    with settings(spark, LARGE_DATA_CONF):
        return _compare_jobs_concurrently(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def compared_on_empty_tables(request, spark, empty_dir):
    return _compare_jobs_concurrently(request, spark, empty_dir)


@parametrize_jobs(EXPECTED_SQL)
def test_job_on_shop_tables(compared_on_shop_tables, job):
    compared_on_shop_tables[job].result()


@parametrize_jobs(EXPECTED_SQL)
def test_job_on_edge_cases_with_large_table_plans(compared_on_awkward_rows, job):
    compared_on_awkward_rows[job].result()


@parametrize_jobs(REPORT_JOBS)
def test_report_on_empty_tables(compared_on_empty_tables, job):
    compared_on_empty_tables[job].result()


@parametrize_jobs(
    [
        builds.order_lookup_build,
        publishing.export_csv_shards,
        publishing.order_point_lookup,
    ]
)
def test_lookup_build_fails_on_empty_tables(spark, empty_dir, job):
    with pytest.raises(QualityError, match="fewer than min_rows"):
        job(spark, empty_dir)


def test_orders_are_preserved_when_all_enrichments_are_empty(spark, tmp_path):
    source_dir = write_edge_case_tables(
        tmp_path, empty=tuple(name for name in ORDERS.sources if name != "raw_orders")
    )
    assert_matches_sql(
        builds.order_lookup_build(spark, source_dir),
        builds_sql.ORDER_LOOKUP_SQL,
        source_dir,
    )


def test_empty_preview_preserves_columns(spark, awkward_dir):
    empty_df = views.newest_orders_preview(spark, awkward_dir, count=0)
    assert_matches_sql(empty_df, f"{views_sql.NEWEST_ORDERS_SQL} LIMIT 0", awkward_dir)


def test_later_build_replaces_lookup_when_quality_gate_passes(spark, awkward_dir):
    rebuilt_df = drills.blocked_build_keeps_lookup(
        spark, awkward_dir, later_date=date(2026, 8, 1)
    )
    assert_matches_sql(
        rebuilt_df,
        f"SELECT *, false AS blocked FROM ({lookup_sql('2026-08-01')})",
        awkward_dir,
    )


def test_reloading_same_database_serves_new_rows(spark, awkward_dir, tmp_path):
    url = f"sqlite:{tmp_path}/serving.db"
    other_dir = write_edge_case_tables(tmp_path, seed=1)
    publishing.serving_database_load(spark, awkward_dir, url=url)
    reloaded_df = publishing.serving_database_load(spark, other_dir, url=url)
    assert_matches_sql(reloaded_df, publishing_sql.DATABASE_ROWS_SQL, other_dir)
