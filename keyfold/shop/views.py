"""Order and customer views for support tools, in addition to the flat lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.values import normalize_email
from keyfold.operators.collapse import latest_per_key, top_per_key
from keyfold.operators.components import group_linked_members
from keyfold.operators.joins import (
    enrich_by_entity_key,
    enrich_by_foreign_key,
    prefilter_by_keys,
)
from keyfold.operators.rows import LANDED_AT, drop_null_keys
from keyfold.operators.sizes import materialize_if_large
from keyfold.operators.timeline import as_of_join, validity_periods
from keyfold.shop.collapse import (
    PROFILE_VALUES,
    latest_profiles,
    latest_tickets,
    open_ticket_totals,
    product_totals,
)

PARCEL_KEY = ("carrier", "tracking_number")


def latest_scan_of_parcels(events: DataFrame) -> DataFrame:
    """Return each parcel's latest scan. The key includes the carrier, as tracking numbers repeat across carriers."""
    scans = drop_null_keys(events, *PARCEL_KEY).select(
        *PARCEL_KEY,
        "order_id",
        "ship_date",
        "delivery_status",
        "event_timestamp",
        LANDED_AT
    )
    return latest_per_key(scans, PARCEL_KEY, ["event_timestamp", LANDED_AT])


def with_order_details(
    orders: DataFrame,
    items: DataFrame,
    events: DataFrame,
    max_products: int = 5,
    max_scans: int = 3,
) -> DataFrame:
    """Add each order's ``top_products`` by quantity and its ``recent_scans`` as arrays, or null if there are none."""
    orders = materialize_if_large(orders, "orders")
    items, events = (
        prefilter_by_keys(df, orders, "order_id") for df in (items, events)
    )
    quantities = product_totals(drop_null_keys(items, "product_id")).select(
        "order_id", "product_id", F.col("quantity").try_cast("bigint").alias("quantity")
    )
    sort_order = [F.desc("quantity"), F.asc("product_id")]
    top_products = top_per_key(
        quantities, "order_id", sort_order, max_products, "top_products"
    )

    scan_columns = ["event_timestamp", "carrier", "delivery_status"]
    scans = (
        drop_null_keys(events, "order_id").select("order_id", *scan_columns).distinct()
    )
    recent_scans = top_per_key(
        scans,
        "order_id",
        [F.desc(name) for name in scan_columns],
        max_scans,
        "recent_scans",
    )
    return enrich_by_entity_key(
        enrich_by_entity_key(orders, top_products, "order_id"), recent_scans, "order_id"
    )


def with_loyalty_tiers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's tier as of the end of the order date (``tier_then``) and their current tier (``tier_now``)."""
    profiles = customers.select("customer_id", *PROFILE_VALUES, "updated_at")
    day_end = F.date_add("order_date", 1).cast("timestamp_ntz")
    orders_df = materialize_if_large(orders, "orders").withColumn("day_end", day_end)
    as_of_df = as_of_join(
        orders_df,
        profiles,
        "customer_id",
        "day_end",
        "updated_at",
        spread_by="order_id",
    ).select(
        *orders.columns,
        F.col("loyalty_tier").alias("tier_then"),
        F.col("updated_at").alias("profile_updated_at")
    )
    current_tiers = latest_profiles(customers).select(
        "customer_id", F.col("loyalty_tier").alias("tier_now")
    )
    return enrich_by_foreign_key(
        as_of_df, current_tiers, ["customer_id"], "order_id", skewed_like=orders_df
    )


def miscounted_open_tickets(tickets: DataFrame) -> DataFrame:
    """Return orders whose ticket row count in the support domain differs from the number of currently open tickets."""
    served = open_ticket_totals(tickets).selectExpr(
        "order_id", "open_ticket_count AS served_count"
    )
    actual = open_ticket_totals(latest_tickets(tickets)).selectExpr(
        "order_id", "open_ticket_count AS open_now"
    )
    return (
        served.join(actual, "order_id", "left")
        .fillna({"open_now": 0})
        .filter("served_count != open_now")
    )


def profile_history(customers: DataFrame) -> DataFrame:
    """Return each customer's profile versions with their validity periods (SCD Type 2)."""
    return validity_periods(customers, "customer_id", "updated_at", PROFILE_VALUES)


def identity_groups(customers: DataFrame) -> DataFrame:
    """Group accounts into connected components linked by shared current or past email addresses."""
    emails = customers.select(
        "customer_id", normalize_email("customer_email").alias("address")
    )
    return group_linked_members(emails, "customer_id", "address")
