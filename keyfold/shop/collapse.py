"""Deduplication and aggregation rules that reduce each shop source to one row per key.

Full builds, incremental merges and streaming jobs share these rules to keep their results consistent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.values import try_sum_as_long, decimal_sum
from keyfold.operators.collapse import latest_per_key
from keyfold.operators.rows import LANDED_AT, drop_null_keys, exclude_status

# Value columns for each source, in tie-breaking order.
ORDER_VALUES = ("customer_id", "order_date", "order_status", "total_amount")
PROFILE_VALUES = ("customer_name", "customer_email", "loyalty_tier", "signup_date")
SCAN_VALUES = ("carrier", "tracking_number", "ship_date", "delivery_status")
TICKET_VALUES = ("order_id", "customer_id", "ticket_status", "created_at")

CLOSED = "closed"


def latest_orders(orders: DataFrame) -> DataFrame:
    """Return the latest version of each order by ``order_date``."""
    versions = drop_null_keys(orders, "order_id").select("order_id", *ORDER_VALUES)
    return latest_per_key(versions, ["order_id"], ["order_date"])


def latest_profiles(customers: DataFrame) -> DataFrame:
    """Return the most recently updated profile for each customer."""
    versions = drop_null_keys(customers, "customer_id").select(
        "customer_id", *PROFILE_VALUES, "updated_at"
    )
    return latest_per_key(versions, ["customer_id"], ["updated_at"])


def latest_scans(events: DataFrame, **totals: Column) -> DataFrame:
    """Return each order's latest shipment scan by event time, since a later scan may have an earlier ship date."""
    scans = drop_null_keys(events, "order_id").select(
        "order_id", *SCAN_VALUES, "event_timestamp"
    )
    return latest_per_key(scans, ["order_id"], ["event_timestamp"], **totals)


def latest_tickets(tickets: DataFrame) -> DataFrame:
    """Return the latest version of each ticket by ingestion time, since versions have no update timestamp."""
    versions = drop_null_keys(tickets, "ticket_id").select(
        "ticket_id", *TICKET_VALUES, LANDED_AT
    )
    return latest_per_key(versions, ["ticket_id"], [LANDED_AT])


def product_totals(items: DataFrame) -> DataFrame:
    """Aggregate line item count and quantity per order and product. Null product IDs form their own group."""
    line_items = drop_null_keys(items, "order_id")
    return line_items.groupBy("order_id", "product_id").agg(
        F.count("*").alias("item_count"), decimal_sum("quantity").alias("quantity")
    )


def item_totals(items: DataFrame) -> DataFrame:
    """Aggregate line item count, total quantity and distinct product count per order."""
    return (
        product_totals(items)
        .groupBy("order_id")
        .agg(
            F.sum("item_count").alias("item_count"),
            try_sum_as_long("quantity").alias("total_quantity"),
            F.count("product_id").alias("distinct_products"),
        )
    )


def open_ticket_totals(tickets: DataFrame, key: str = "order_id") -> DataFrame:
    """Return the count and latest creation time of non-closed ticket rows per ``key``."""
    open_tickets = exclude_status(drop_null_keys(tickets, key), "ticket_status", CLOSED)
    return open_tickets.groupBy(key).agg(
        F.count("*").alias("open_ticket_count"),
        F.max("created_at").alias("last_ticket_date"),
    )
