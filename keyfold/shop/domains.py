"""The shop's domain queries. Each takes the raw tables and a run, and returns one row per key with a load timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.values import try_sum_as_long
from keyfold.operators.collapse import latest_per_key
from keyfold.operators.joins import enrich_by_entity_key, enrich_by_foreign_key
from keyfold.operators.rows import drop_null_keys, select_with_load_time, rolling_window
from keyfold.run import Run, Tables
from keyfold.shop import collapse


def orders(sources: Tables, run: Run) -> DataFrame:
    """Return the latest version of each order in the rolling window."""
    recent_orders = rolling_window(
        sources["raw_orders"], "order_date", run.window_days, run.run_date
    )
    return _with_load_time(collapse.latest_orders(recent_orders), run)


def customer_attributes(sources: Tables, run: Run) -> DataFrame:
    """Return the latest profile for each customer."""
    return _with_load_time(
        collapse.latest_profiles(sources["raw_customers"]).drop("updated_at"), run
    )


def order_items(sources: Tables, run: Run) -> DataFrame:
    """Return the line item count, total quantity and distinct product count for each order."""
    return _with_load_time(collapse.item_totals(sources["raw_order_items"]), run)


def shipment(sources: Tables, run: Run) -> DataFrame:
    """Return the latest shipment scan for each order."""
    return _with_load_time(
        collapse.latest_scans(sources["raw_shipment_events"]).drop("event_timestamp"),
        run,
    )


def customer_support(sources: Tables, run: Run) -> DataFrame:
    """Aggregate non-closed tickets per order. Orders with only closed tickets are omitted."""
    return _with_load_time(
        collapse.open_ticket_totals(sources["raw_support_tickets"]), run
    )


def customer_orders(sources: Tables, run: Run) -> DataFrame:
    """Return each customer's order count in the rolling window and the status of their latest order."""
    orders_df = drop_null_keys(orders(sources, run), "customer_id")
    latest_df = latest_per_key(
        orders_df.select("customer_id", "order_id", "order_date", "order_status"),
        ["customer_id"],
        ["order_date", "order_id"],
        order_count=F.count("*"),
    )
    enriched = enrich_by_entity_key(
        latest_df,
        shipment(sources, run).select("order_id", "delivery_status"),
        "order_id",
    )
    renames = {
        name: f"last_{name}"
        for name in ("order_id", "order_date", "order_status", "delivery_status")
    }
    return _with_load_time(enriched.withColumnsRenamed(renames), run)


def customer_tickets(sources: Tables, run: Run) -> DataFrame:
    """Count non-closed tickets per customer, including tickets not linked to an order."""
    totals = collapse.open_ticket_totals(sources["raw_support_tickets"], "customer_id")
    return _with_load_time(totals.drop("last_ticket_date"), run)


def products(sources: Tables, run: Run) -> DataFrame:
    """Return the distinct IDs of all products ever ordered."""
    return _with_load_time(
        drop_null_keys(sources["raw_order_items"], "product_id")
        .select("product_id")
        .distinct(),
        run,
    )


def product_sales(sources: Tables, run: Run) -> DataFrame:
    """Aggregate line items, customers and orders with open tickets per product over the rolling window."""
    recent_orders = enrich_by_entity_key(
        orders(sources, run).select("order_id", "customer_id", "order_date"),
        customer_support(sources, run).select("order_id", "open_ticket_count"),
        "order_id",
    )
    totals = collapse.product_totals(
        drop_null_keys(sources["raw_order_items"], "product_id")
    )
    order_products = enrich_by_foreign_key(
        totals, recent_orders, ["order_id"], spread_by="product_id", how="inner"
    )
    sales = order_products.groupBy("product_id").agg(
        F.sum("item_count").alias("item_count"),
        try_sum_as_long("quantity").alias("total_quantity"),
        F.count("*").alias("distinct_orders"),
        F.count_distinct("customer_id").alias("distinct_customers"),
        F.max("order_date").alias("last_order_date"),
        F.count("open_ticket_count").alias("orders_with_open_tickets"),
    )
    return _with_load_time(sales, run)


def tickets(sources: Tables, run: Run) -> DataFrame:
    """Return the latest version of each ticket created in the rolling window, including closed tickets."""
    recent = rolling_window(
        sources["raw_support_tickets"], "created_at", run.window_days, run.run_date
    )
    return select_with_load_time(
        collapse.latest_tickets(recent),
        ["ticket_id", *collapse.TICKET_VALUES],
        run.loaded_at,
    )


def customer_brief(sources: Tables, run: Run) -> DataFrame:
    """Return the customer summary shown to support agents alongside a ticket."""
    return customer_attributes(sources, run).drop("customer_email", "signup_date")


def order_brief(sources: Tables, run: Run) -> DataFrame:
    """Return the order summary shown to support agents alongside a ticket."""
    return orders(sources, run).drop("customer_id", "total_amount")


def shipment_brief(sources: Tables, run: Run) -> DataFrame:
    """Return the shipment summary shown to support agents alongside a ticket."""
    return shipment(sources, run).drop("tracking_number", "ship_date")


def _with_load_time(df: DataFrame, run: Run) -> DataFrame:
    return select_with_load_time(df, ["*"], run.loaded_at)
