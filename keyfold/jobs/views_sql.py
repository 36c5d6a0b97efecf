"""DuckDB SQL equivalents of the view jobs."""

from keyfold.jobs.shared_sql import (
    LOOKUP_SQL,
    ORDERS_SQL,
    PROFILES_SQL,
    deduplicate_sql,
)

_ANCHOR = "(SELECT max(order_date) FROM raw_orders)"
_ANCHORED_ORDERS = deduplicate_sql(
    "raw_orders",
    "order_id",
    "order_date customer_id order_status total_amount",
    f"order_date >= {_ANCHOR} - 90",
)
ORDERS_FROM_LATEST_DATE_SQL = f"""
SELECT order_id, customer_id, order_date, order_status, total_amount, {_ANCHOR} AS anchor_date
FROM ({_ANCHORED_ORDERS})"""

_PARCEL_SCANS = deduplicate_sql(
    "raw_shipment_events",
    "carrier tracking_number",
    "event_timestamp landed_at order_id ship_date delivery_status",
)
LATEST_PARCEL_SCANS_SQL = f"""
SELECT carrier, tracking_number, order_id, ship_date, delivery_status, event_timestamp, landed_at
FROM ({_PARCEL_SCANS})"""

NEWEST_ORDERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY order_date DESC, order_id DESC))::INTEGER AS row_no, *
FROM ({LOOKUP_SQL}) QUALIFY row_no <= 100"""

ORDER_DETAILS_SQL = f"""
SELECT order_id, order_date, top_products, recent_scans
FROM ({ORDERS_SQL})
LEFT JOIN (
    SELECT order_id,
           list(struct_pack(product_id, quantity) ORDER BY quantity DESC NULLS LAST, product_id)[:5] AS top_products
    FROM (
        SELECT order_id, product_id, TRY_CAST(sum(quantity) AS BIGINT) AS quantity
        FROM raw_order_items WHERE product_id IS NOT NULL GROUP BY order_id, product_id
    ) GROUP BY order_id
) USING (order_id)
LEFT JOIN (
    SELECT order_id,
           list(struct_pack(event_timestamp, carrier, delivery_status) ORDER BY event_timestamp DESC NULLS LAST,
                carrier DESC NULLS LAST, delivery_status DESC NULLS LAST)[:3] AS recent_scans
    FROM (SELECT DISTINCT order_id, event_timestamp, carrier, delivery_status FROM raw_shipment_events)
    GROUP BY order_id
) USING (order_id)"""

_PROFILE_VERSIONS = deduplicate_sql(
    "raw_customers",
    "customer_id updated_at",
    "customer_name customer_email loyalty_tier signup_date",
)

TIERS_THEN_AND_NOW_SQL = f"""
SELECT order_id, o.customer_id, order_date, past.loyalty_tier AS tier_then,
       past.updated_at AS profile_updated_at, today.loyalty_tier AS tier_now
FROM ({ORDERS_SQL}) o
LEFT JOIN ({PROFILES_SQL}) today ON today.customer_id = o.customer_id
LEFT JOIN ({_PROFILE_VERSIONS}) past ON past.customer_id = o.customer_id AND past.updated_at::DATE <= order_date
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY past.updated_at DESC) = 1"""

PROFILE_HISTORY_SQL = f"""
WITH versions AS (
    SELECT *, struct_pack(customer_name, customer_email, loyalty_tier, signup_date) AS profile
    FROM ({_PROFILE_VERSIONS})
), changes AS (
    FROM versions QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY customer_id ORDER BY updated_at)
)
SELECT customer_id, (row_number() OVER in_order)::INTEGER AS version_no, updated_at AS valid_from,
       lead(updated_at) OVER in_order AS valid_to, customer_name, customer_email, loyalty_tier, signup_date
FROM changes WINDOW in_order AS (PARTITION BY customer_id ORDER BY updated_at)"""

IDENTITY_GROUPS_SQL = """
WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id,
           translate(trim(customer_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM raw_customers WHERE customer_id IS NOT NULL AND contains(customer_email, '@')
), links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there FROM addresses a JOIN addresses b USING (address)
), reachable(customer_id, other) AS (
    SELECT DISTINCT customer_id, customer_id FROM raw_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, there FROM reachable JOIN links ON here = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id"""
