"""Jobs that build order, parcel and customer views to complement the flat lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.jobs.common import EXTRACT_RUN, ORDERS, SHOP, read_raw_tables
from keyfold.operators.collapse import latest_per_key
from keyfold.operators.rows import drop_null_keys, rolling_window_from_max
from keyfold.plans.preview import preview
from keyfold.run import Run
from keyfold.shop import domains, views
from keyfold.shop.collapse import ORDER_VALUES
from keyfold.sources.tables import read_table, read_tables


def orders_window_from_latest_date(
    spark: SparkSession, data_dir: str, window_days: int = SHOP.window_days
) -> DataFrame:
    """Return the driving domain with its window anchored on the latest order date, so an old extract cannot age out."""
    orders = read_table(spark, data_dir, "raw_orders").select("order_id", *ORDER_VALUES)
    recent_orders = rolling_window_from_max(orders, "order_date", window_days)
    return latest_per_key(
        drop_null_keys(recent_orders, "order_id"), ["order_id"], ["order_date"]
    )


def latest_scan_per_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scan for each parcel, for lookups by carrier and tracking number."""
    return views.latest_scan_of_parcels(
        read_table(spark, data_dir, "raw_shipment_events")
    )


def newest_orders_preview(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN, count: int = 100
) -> DataFrame:
    """Return a deterministic preview of the latest lookup rows for inspection before building or publishing."""
    return preview(
        ORDERS,
        read_raw_tables(spark, data_dir),
        run,
        count,
        [F.desc("order_date"), F.desc("order_id")],
    )


def order_detail_lookup(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Return recent orders with arrays of their top products and latest scans, so a detail page needs only one read."""
    sources = read_tables(
        spark, data_dir, ["raw_orders", "raw_order_items", "raw_shipment_events"]
    )
    orders = domains.orders(sources, run).select("order_id", "order_date")
    return views.with_order_details(
        orders, sources["raw_order_items"], sources["raw_shipment_events"]
    )


def orders_with_tier_at_order_date(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Return recent orders with the customer's current loyalty tier and their tier as of the order date."""
    sources = read_tables(spark, data_dir, ["raw_orders", "raw_customers"])
    orders = domains.orders(sources, run).select(
        "order_id", "customer_id", "order_date"
    )
    return views.with_loyalty_tiers(orders, sources["raw_customers"])


def customer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer profile versions with validity intervals (SCD Type 2) for point-in-time queries."""
    return views.profile_history(read_table(spark, data_dir, "raw_customers"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared email addresses, so customer lookups can find related accounts."""
    return views.identity_groups(read_table(spark, data_dir, "raw_customers"))
