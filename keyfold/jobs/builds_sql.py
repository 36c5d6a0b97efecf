"""DuckDB reference queries for the build jobs."""

from keyfold.jobs.shared_sql import (
    ITEMS_SQL,
    LOADED_AT_SQL,
    LOOKUP_SQL,
    ORDERS_SQL,
    PROFILES_SQL,
    SCANS_SQL,
    SUPPORT_SQL,
    deduplicate_sql,
    lookup_sql,
    support_sql,
    tickets_sql,
)

ORDERS_DOMAIN_SQL = f"""
SELECT order_id, customer_id, order_date, order_status, total_amount, {LOADED_AT_SQL} FROM ({ORDERS_SQL})"""

CUSTOMER_DOMAIN_SQL = (
    f"SELECT * EXCLUDE (updated_at), {LOADED_AT_SQL} FROM ({PROFILES_SQL})"
)

ITEMS_DOMAIN_SQL = f"SELECT *, {LOADED_AT_SQL} FROM ({ITEMS_SQL})"

SHIPMENT_DOMAIN_SQL = (
    f"SELECT * EXCLUDE (event_timestamp), {LOADED_AT_SQL} FROM ({SCANS_SQL})"
)

SUPPORT_DOMAIN_SQL = f"SELECT *, {LOADED_AT_SQL} FROM ({SUPPORT_SQL})"

ORDER_LOOKUP_SQL = LOOKUP_SQL

CUSTOMER_LOOKUP_SQL = f"""
WITH recent AS ({ORDERS_SQL})
SELECT customer_id, customer_name, customer_email, loyalty_tier, signup_date, order_count,
       order_id AS last_order_id, order_date AS last_order_date, order_status AS last_order_status,
       delivery_status AS last_delivery_status, open_ticket_count, {LOADED_AT_SQL}
FROM ({PROFILES_SQL})
LEFT JOIN (SELECT customer_id, count(*) AS order_count FROM recent GROUP BY ALL) USING (customer_id)
LEFT JOIN ({deduplicate_sql("recent", "customer_id", "order_date order_id order_status")}) USING (customer_id)
LEFT JOIN ({SCANS_SQL}) USING (order_id)
LEFT JOIN ({support_sql(key="customer_id")}) USING (customer_id)"""

PRODUCT_LOOKUP_SQL = f"""
SELECT *, {LOADED_AT_SQL}
FROM (SELECT DISTINCT product_id FROM raw_order_items WHERE product_id IS NOT NULL)
LEFT JOIN (
    SELECT product_id, count(*) AS item_count, TRY_CAST(sum(quantity) AS BIGINT) AS total_quantity,
           count(DISTINCT order_id) AS distinct_orders, count(DISTINCT customer_id) AS distinct_customers,
           max(order_date) AS last_order_date,
           count(DISTINCT order_id) FILTER (open_ticket_count > 0) AS orders_with_open_tickets
    FROM raw_order_items JOIN ({ORDERS_SQL}) USING (order_id) LEFT JOIN ({SUPPORT_SQL}) USING (order_id)
    GROUP BY product_id
) USING (product_id)"""

TICKET_LOOKUP_SQL = f"""
SELECT ticket_id, order_id, customer_id, ticket_status, created_at, customer_name, loyalty_tier,
       order_date, order_status, carrier, delivery_status, {LOADED_AT_SQL}
FROM ({tickets_sql("created_at >= TIMESTAMP '2026-04-02'")})
LEFT JOIN ({PROFILES_SQL}) USING (customer_id)
LEFT JOIN (SELECT order_id, order_date, order_status FROM ({ORDERS_SQL})) USING (order_id)
LEFT JOIN ({SCANS_SQL}) USING (order_id)"""

LOOKUP_WITH_DELIVERY_TIMING_SQL = f"""
SELECT * EXCLUDE (_loaded_at), _loaded_at
FROM ({lookup_sql(window_days=30)})
LEFT JOIN (
    SELECT order_id, count(*) AS scan_count,
           count(DISTINCT (carrier, tracking_number))
               FILTER (carrier IS NOT NULL AND tracking_number IS NOT NULL) AS parcel_count,
           min(event_timestamp) AS first_scan_at,
           max(event_timestamp) FILTER (delivery_status = 'delivered') AS delivered_at
    FROM raw_shipment_events GROUP BY order_id
) USING (order_id)"""

WHOLESALE_LOOKUP_SQL = f"""
SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderdate::DATE AS order_date,
       o_orderstatus AS order_status, o_totalprice AS total_amount, c_name AS customer_name,
       item_count, total_quantity, distinct_products, l_shipdate::DATE AS ship_date, l_returnflag AS return_flag
FROM orders
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN (
    SELECT l_orderkey, count(*) AS item_count, sum(l_quantity) AS total_quantity,
           count(DISTINCT l_partkey) AS distinct_products
    FROM lineitem GROUP BY ALL
) totals ON totals.l_orderkey = o_orderkey
LEFT JOIN ({deduplicate_sql("lineitem", "l_orderkey", "l_shipdate l_returnflag")}) newest
    ON newest.l_orderkey = o_orderkey
WHERE o_orderdate >= TIMESTAMP '2001-05-03'"""
