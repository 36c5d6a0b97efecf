"""Jobs that compute exact volume, lateness and request metrics to tune quality gates, the schedule and the window."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from keyfold.insights import arrivals
from keyfold.insights.decay import measure_nightly_drift
from keyfold.insights.window import DrivingSource
from keyfold.jobs.common import (
    COLLAPSE_SHARE,
    EXTRACT_RUN,
    EVENT_TIME_COLUMNS,
    SHOP,
    read_raw_tables,
)
from keyfold.operators.rows import LANDED_AT, union_labelled
from keyfold.quality.gates import gate_volume_drop
from keyfold.run import Run
from keyfold.shop import domains
from keyfold.shop.collapse import ORDER_VALUES, SCAN_VALUES
from keyfold.sources.tables import read_table, read_tables


def volume_drop_gate(
    spark: SparkSession,
    data_dir: str,
    run: Run = EXTRACT_RUN,
    windows: Sequence[int] = (90, 30, 7, 1),
) -> DataFrame:
    """Report which window lengths would cause the current run to fail the volume drop gate."""
    candidate_runs = [run.with_window(window_days) for window_days in windows]
    return gate_volume_drop(
        _read_orders_source(spark, data_dir).sizes_against(
            run.nights_before(1), candidate_runs
        ),
        COLLAPSE_SHARE,
    )


def driving_rows_backfill(
    spark: SparkSession,
    data_dir: str,
    run: Run = EXTRACT_RUN,
    first_date: date | None = None,
) -> DataFrame:
    """Backfill the driving domain's nightly row counts as a quality gate baseline (year to date by default)."""
    first_date = first_date or run.run_date.replace(month=1, day=1)
    return _read_orders_source(spark, data_dir).size_history(
        first_date, run.run_date, run.window_days
    )


def daily_landing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sharp drops in daily ingestion volume per source, which a gate on orders alone would miss."""
    return arrivals.detect_volume_drops(
        read_raw_tables(spark, data_dir), COLLAPSE_SHARE
    )


def late_rows_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving source rows that missed their scheduled nightly run."""
    time_columns = {"raw_orders": "order_date", **EVENT_TIME_COLUMNS}
    raw_tables = read_tables(spark, data_dir, time_columns)
    return union_labelled(
        "table_name",
        {
            name: arrivals.count_late_rows(raw_tables[name], time_column)
            for name, time_column in time_columns.items()
        },
    )


def lookup_miss_reasons(
    spark: SparkSession, data_dir: str, window_days: int = SHOP.window_days
) -> DataFrame:
    """Classify each request as a hit or miss against the lookup at request time, with a reason for each miss."""
    return _read_orders_source(spark, data_dir).miss_reasons(
        read_table(spark, data_dir, "lookup_requests"), window_days
    )


def window_length_tradeoff(
    spark: SparkSession,
    data_dir: str,
    run: Run = EXTRACT_RUN,
    windows: Sequence[int] = (7, 30, 60, 90, 180, 365),
) -> DataFrame:
    """Compare window lengths by table size and hit rate on logged requests."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return _read_orders_source(spark, data_dir).window_tradeoff(
        requests, run.run_date, windows
    )


def stale_shipment_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the nightly refresh serves a stale delivery status."""
    tables = read_tables(spark, data_dir, ["lookup_requests", "raw_shipment_events"])
    scans = tables["raw_shipment_events"].select(
        "order_id", *SCAN_VALUES, "event_timestamp", LANDED_AT
    )
    return arrivals.count_stale_responses(
        tables["lookup_requests"],
        scans,
        "order_id",
        "event_timestamp",
        "delivery_status",
    )


def lookup_decay_by_night(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Measure nightly drift of the served orders from the source to assess how long a build can stay blocked."""
    tables = read_tables(spark, data_dir, ["raw_orders", "order_changes"])
    first_date = run.run_date + timedelta(1)
    return measure_nightly_drift(
        domains.orders(tables, run),
        tables["order_changes"],
        "order_id",
        ORDER_VALUES,
        first_date,
    )


def _read_orders_source(spark: SparkSession, data_dir: str) -> DrivingSource:
    return DrivingSource(
        read_table(spark, data_dir, "raw_orders"), "order_id", "order_date"
    )
