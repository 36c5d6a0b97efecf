"""Configuration and inputs shared by most jobs."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keyfold.operators.rows import rolling_window
from keyfold.run import Run
from keyfold.session import materialize
from keyfold.shop import shop_config
from keyfold.sources.tables import read_tables

SHOP = shop_config()
ORDERS = SHOP.division("orders")

# For drills that do not test the drop gates, where only the minimum row count should block a run.
ORDERS_WITHOUT_DROP_GATES = replace(ORDERS, max_drop=None, max_fill_drop=None)

# The run for which the shop data was extracted. Every job that defaults to it accepts an override.
EXTRACT_RUN = SHOP.run(date(2026, 7, 1))

# A row count drop of at least this fraction is treated as a collapse.
COLLAPSE_SHARE = 0.9

# Each table's event time column, as opposed to its ingestion time.
EVENT_TIME_COLUMNS = {
    "raw_customers": "updated_at",
    "raw_shipment_events": "event_timestamp",
    "raw_support_tickets": "created_at",
}


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five raw source tables for the order lookup."""
    return read_tables(spark, data_dir, ORDERS.sources)


def build_order_lookups(
    spark: SparkSession, data_dir: str, run: Run, windows: Sequence[int]
) -> dict[Run, DataFrame]:
    """Return the run's order lookup for each window length, using a single build.

    Deduplication keeps each order's latest-dated version, so shorter windows can be filtered from the longest.
    """
    base_df = materialize(
        ORDERS.assemble(
            read_raw_tables(spark, data_dir), run.with_window(max(windows))
        ),
        "lookup",
    )
    return {
        run.with_window(days): rolling_window(base_df, "order_date", days, run.run_date)
        for days in windows
    }
