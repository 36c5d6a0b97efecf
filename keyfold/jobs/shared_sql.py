"""DuckDB SQL for the order lookup and its domains, shared by the other ``_sql`` modules."""

from collections.abc import Callable

RUN_DATE = "2026-07-01"
LOADED_AT_SQL = f"TIMESTAMP '{RUN_DATE} 02:00:00' AS _loaded_at"

# Raw table columns, excluding landed_at.
RAW_COLUMNS = {
    "raw_orders": [
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        "total_amount",
    ],
    "raw_customers": [
        "customer_id",
        "customer_name",
        "customer_email",
        "loyalty_tier",
        "signup_date",
        "updated_at",
    ],
    "raw_order_items": ["order_id", "product_id", "quantity"],
    "raw_shipment_events": [
        "order_id",
        "carrier",
        "tracking_number",
        "ship_date",
        "delivery_status",
        "event_timestamp",
    ],
    "raw_support_tickets": [
        "ticket_id",
        "order_id",
        "customer_id",
        "ticket_status",
        "created_at",
    ],
}

# Data types of the non-string raw columns.
RAW_TYPES = {
    "order_date": "date",
    "total_amount": "double",
    "signup_date": "date",
    "updated_at": "timestamp",
    "quantity": "bigint",
    "ship_date": "date",
    "event_timestamp": "timestamp",
    "created_at": "timestamp",
    "landed_at": "timestamp",
}

# Lookup columns, excluding the key and the load timestamp.
LOOKUP_VALUES = """customer_id order_date order_status total_amount customer_name customer_email loyalty_tier
    signup_date item_count total_quantity distinct_products carrier tracking_number ship_date delivery_status
    open_ticket_count last_ticket_date""".split()

# Serving schema limits: maximum string lengths in code points, and count columns served as 32-bit integers.
MAX_LENGTHS = {
    "order_id": 255,
    "customer_id": 255,
    "order_status": 50,
    "customer_name": 500,
    "customer_email": 500,
    "loyalty_tier": 50,
    "carrier": 100,
    "tracking_number": 100,
    "delivery_status": 50,
}
COUNT_COLUMNS = [
    "item_count",
    "total_quantity",
    "distinct_products",
    "open_ticket_count",
]


def union_sql(statements) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def normalize_key_sql(key: str) -> str:
    return f"translate(trim({key}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


def run_date_sql(timestamp_expr: str) -> str:
    return f"({timestamp_expr} - INTERVAL 2 HOUR)::DATE"


def deduplicate_sql(table: str, keys: str, order_by: str, where: str = "true") -> str:
    """Build SQL that keeps the first row per ``keys`` by descending ``order_by`` (both space-separated column names)."""
    keys, order_by = keys.split(), order_by.split()
    return f"""
    SELECT DISTINCT ON ({", ".join(keys)}) {", ".join(keys + order_by)} FROM {table}
    WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)} AND {where}
    ORDER BY {", ".join(f"{column} DESC NULLS LAST" for column in keys + order_by)}"""


def orders_sql(
    table: str = "raw_orders", run_date: str = RUN_DATE, window_days: int = 90
) -> str:
    in_window = f"order_date >= DATE '{run_date}' - {window_days}"
    return deduplicate_sql(
        table, "order_id", "order_date customer_id order_status total_amount", in_window
    )


def profiles_sql(table: str = "raw_customers") -> str:
    return deduplicate_sql(
        table,
        "customer_id",
        "updated_at customer_name customer_email loyalty_tier signup_date",
    )


def scans_sql(table: str = "raw_shipment_events") -> str:
    return deduplicate_sql(
        table,
        "order_id",
        "event_timestamp carrier tracking_number ship_date delivery_status",
    )


def tickets_sql(where: str = "true") -> str:
    order_by = "landed_at order_id customer_id ticket_status created_at"
    return deduplicate_sql("raw_support_tickets", "ticket_id", order_by, where)


def items_sql(table: str = "raw_order_items") -> str:
    return f"""
    SELECT order_id, count(*) AS item_count, TRY_CAST(sum(quantity) AS BIGINT) AS total_quantity,
           count(DISTINCT product_id) AS distinct_products
    FROM {table} WHERE order_id IS NOT NULL GROUP BY ALL"""


def support_sql(table: str = "raw_support_tickets", key: str = "order_id") -> str:
    return f"""
    SELECT {key}, count(*) AS open_ticket_count, max(created_at) AS last_ticket_date
    FROM {table} WHERE {key} IS NOT NULL AND ticket_status <> 'closed' GROUP BY ALL"""


def lookup_sql(
    run_date: str = RUN_DATE, window_days: int = 90, table: Callable[[str], str] = str
) -> str:
    """Build SQL for the order lookup. ``table`` maps a raw table name to the table or subquery to read."""
    return f"""
    SELECT order_id, {", ".join(LOOKUP_VALUES)}, TIMESTAMP '{run_date} 02:00:00' AS _loaded_at
    FROM ({orders_sql(table("raw_orders"), run_date, window_days)})
    LEFT JOIN ({profiles_sql(table("raw_customers"))}) USING (customer_id)
    LEFT JOIN ({items_sql(table("raw_order_items"))}) USING (order_id)
    LEFT JOIN ({scans_sql(table("raw_shipment_events"))}) USING (order_id)
    LEFT JOIN ({support_sql(table("raw_support_tickets"))}) USING (order_id)"""


def landed_sql(table: str, run_date: str) -> str:
    return f"(FROM {table} WHERE landed_at < TIMESTAMP '{run_date} 02:00:00')"


def lookup_as_of_sql(run_date: str) -> str:
    """Build SQL for the lookup as of ``run_date``, using only rows that landed before that run's cutoff."""
    return lookup_sql(run_date, table=lambda name: landed_sql(name, run_date))


def served_sql(lookup_query: str) -> str:
    count_casts = ", ".join(
        f"TRY_CAST({name} AS INTEGER) AS {name}" for name in COUNT_COLUMNS
    )
    amount_cast = "TRY_CAST(total_amount::VARCHAR AS DECIMAL(18, 2)) AS total_amount"
    return f"SELECT * REPLACE ({amount_cast}, {count_casts}) FROM ({lookup_query})"


ORDERS_SQL = orders_sql()
PROFILES_SQL = profiles_sql()
ITEMS_SQL = items_sql()
SCANS_SQL = scans_sql()
SUPPORT_SQL = support_sql()
LOOKUP_SQL = lookup_sql()

DOMAIN_TABLES_SQL = f"""
    orders_rows AS ({ORDERS_SQL}), customer_attributes_rows AS ({PROFILES_SQL}), order_items_rows AS ({ITEMS_SQL}),
    shipment_rows AS ({SCANS_SQL}), customer_support_rows AS ({SUPPORT_SQL})"""

ORDER_REQUESTS_SQL = f"""
    SELECT DISTINCT request_id, order_id, requested_at, {run_date_sql("requested_at")} AS run_date
    FROM lookup_requests WHERE order_id IS NOT NULL"""

LATEST_CHANGES_SQL = deduplicate_sql(
    "order_changes",
    "order_id",
    "change_id change_type customer_id order_date order_status total_amount",
    "change_type IN ('insert', 'update', 'delete')",
)
