"""Mergeable definitions of the order division's domains, for incremental and streaming updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.values import decimal_sum
from keyfold.incremental.domain import MergeableDomain
from keyfold.operators.rows import LANDED_AT, drop_null_keys, union_all
from keyfold.shop import collapse

ORDERED_PRODUCT = ("order_id", "product_id")


def item_increments(line_items: DataFrame, new_products: DataFrame) -> DataFrame:
    """Return the increments to each order's totals: one row per line item and one per product new to the order."""
    increment_exprs = [
        "1L AS item_count",
        "quantity",
        "0L AS distinct_products",
        f"{LANDED_AT} AS last_landed_at",
    ]
    line_increments = drop_null_keys(line_items, "order_id").selectExpr(
        "order_id", *increment_exprs
    )
    return union_all(
        [
            new_products.selectExpr("order_id", "1L AS distinct_products"),
            line_increments,
        ]
    )


def add_item_increments(increments: DataFrame) -> DataFrame:
    return increments.groupBy("order_id").agg(
        F.sum("item_count").alias("item_count"),
        decimal_sum("quantity").alias("quantity"),
        F.sum("distinct_products").alias("distinct_products"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def finish_item_totals(totals: DataFrame) -> DataFrame:
    cast_df = totals.withColumn("quantity", F.col("quantity").try_cast("bigint"))
    return cast_df.withColumnRenamed("quantity", "total_quantity")


def add_ticket_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("order_id").agg(
        F.sum("open_ticket_count").alias("open_ticket_count"),
        F.max("last_ticket_date").alias("last_ticket_date"),
    )


ORDER_DOMAINS = {
    "orders": MergeableDomain(
        "raw_orders",
        collapse.latest_orders,
        collapse.latest_orders,
        window_column="order_date",
    ),
    "customer_attributes": MergeableDomain(
        "raw_customers", collapse.latest_profiles, collapse.latest_profiles
    ),
    "order_items": MergeableDomain(
        "raw_order_items",
        reduce=lambda line_items, new_products: add_item_increments(
            item_increments(line_items, new_products)
        ),
        combine=add_item_increments,
        finish=finish_item_totals,
        first_sightings_of=ORDERED_PRODUCT,
    ),
    "shipment": MergeableDomain(
        "raw_shipment_events", collapse.latest_scans, collapse.latest_scans
    ),
    "customer_support": MergeableDomain(
        "raw_support_tickets", collapse.open_ticket_totals, add_ticket_totals
    ),
}
