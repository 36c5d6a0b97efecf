"""DuckDB reference queries for the audit jobs."""

from keyfold.jobs.shared_sql import (
    COUNT_COLUMNS,
    DOMAIN_TABLES_SQL,
    LOOKUP_SQL,
    LOOKUP_VALUES,
    MAX_LENGTHS,
    ORDERS_SQL,
    RAW_COLUMNS,
    RAW_TYPES,
    normalize_key_sql,
    lookup_as_of_sql,
    support_sql,
    tickets_sql,
    union_sql,
)

_MISSES = union_sql(
    f"""SELECT '{domain}' AS domain_name, count(*) AS lookup_rows, count(*) - count(d.{key}) AS missing_rows,
               count(*) - count({marker}) AS null_marker_rows, missing_rows / nullif(lookup_rows, 0) AS missing_share
        FROM orders_rows o LEFT JOIN {domain}_rows d ON d.{key} = o.{key}"""
    for domain, key, marker in [
        ("customer_attributes", "customer_id", "customer_name"),
        ("order_items", "order_id", "item_count"),
        ("shipment", "order_id", "carrier"),
        ("customer_support", "order_id", "open_ticket_count"),
    ]
)
ENRICHMENT_MISSES_SQL = f"WITH {DOMAIN_TABLES_SQL} {_MISSES}"

_SERVING_TYPE_VIOLATIONS = {
    **{name: f"length({name}) > {limit}" for name, limit in MAX_LENGTHS.items()},
    **{
        name: f"{name} NOT BETWEEN -2147483648 AND 2147483647" for name in COUNT_COLUMNS
    },
    "total_amount": "NOT isfinite(total_amount) OR abs(total_amount) >= 1e16",
}
SERVING_TYPE_VIOLATIONS_SQL = f"WITH lookup AS ({LOOKUP_SQL}) " + union_sql(
    f"""SELECT '{name}' AS column_name, count({name}) AS checked_values, count(*) FILTER ({violation}) AS bad_rows,
               min(order_id) FILTER ({violation}) AS first_bad_order_id, bad_rows = 0 AS passed
        FROM lookup"""
    for name, violation in _SERVING_TYPE_VIOLATIONS.items()
)

ROW_ACCOUNTING_SQL = f"WITH driving AS ({ORDERS_SQL}) " + union_sql(
    f"""SELECT '{domain}' AS domain_name, count(*) AS raw_rows, count(*) - count({key}) AS null_key_rows,
               count({key}) - count(kept) AS filtered_rows, count(kept) - count(DISTINCT kept) AS collapsed_rows,
               count(DISTINCT kept) AS domain_rows,
               count(DISTINCT kept) FILTER (kept NOT IN (SELECT {key} FROM driving WHERE {key} NOTNULL)) AS unused_rows
        FROM (SELECT {key}, CASE WHEN {predicate} THEN {key} END AS kept FROM {table})"""
    for domain, table, key, predicate in [
        ("orders", "raw_orders", "order_id", "order_date >= DATE '2026-04-02'"),
        ("customer_attributes", "raw_customers", "customer_id", "true"),
        ("order_items", "raw_order_items", "order_id", "true"),
        ("shipment", "raw_shipment_events", "order_id", "true"),
        (
            "customer_support",
            "raw_support_tickets",
            "order_id",
            "ticket_status <> 'closed'",
        ),
    ]
)

ORPHAN_KEYS_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, '{key}' AS column_name, {key} AS key_value, count(*) AS orphan_rows,
               min(landed_at) AS first_landed_at,
               {normalize_key_sql(key)} IN (SELECT {normalize_key_sql(key)} FROM {parent_table} WHERE {key} NOTNULL) AS near_match
        FROM {table} ANTI JOIN {parent_table} USING ({key}) WHERE {key} NOTNULL GROUP BY {key}"""
    for table, key, parent_table in [
        ("raw_order_items", "order_id", "raw_orders"),
        ("raw_shipment_events", "order_id", "raw_orders"),
        ("raw_support_tickets", "order_id", "raw_orders"),
        ("raw_orders", "customer_id", "raw_customers"),
        ("raw_support_tickets", "customer_id", "raw_customers"),
    ]
)


def _name_if_varying(name: str) -> str:
    return f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"


AMBIGUOUS_KEYS_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS tied_rows,
               count(DISTINCT struct_pack({", ".join(RAW_COLUMNS[table])})) AS variants,
               concat_ws(',', {", ".join(map(_name_if_varying, RAW_COLUMNS[table]))}) AS differing_columns
        FROM (FROM {table} QUALIFY rank() OVER (PARTITION BY {key} ORDER BY {sort_column} DESC NULLS LAST) = 1)
        WHERE {key} NOTNULL GROUP BY {key} HAVING variants > 1"""
    for table, key, sort_column in [
        ("raw_orders", "order_id", "order_date"),
        ("raw_customers", "customer_id", "updated_at"),
        ("raw_shipment_events", "order_id", "event_timestamp"),
    ]
)


def _text_metrics_sql(name: str) -> str:
    if name in RAW_TYPES:
        return "NULL::BIGINT AS empty_rows, NULL::BIGINT AS padded_rows, NULL::INTEGER AS max_length"
    return f"""count(*) FILTER ({name} = '') AS empty_rows,
               count(*) FILTER ({name} <> trim({name}, ' ')) AS padded_rows,
               max(length({name}))::INTEGER AS max_length"""


COLUMN_PROFILE_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_rows, count(DISTINCT {name}) AS distinct_values, {_text_metrics_sql(name)}
        FROM {table}"""
    for table, columns in RAW_COLUMNS.items()
    for name in (*columns, "landed_at")
)

GRAIN_PROFILE_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, '{key}' AS column_name, (SELECT count(*) FROM {table}) AS row_count,
               (SELECT count(*) - count({key}) FROM {table}) AS null_key_rows, count(*) AS distinct_keys,
               count(*) FILTER (size > 1) AS repeated_keys, min(size) FILTER (2 * place >= keys) AS median_rows,
               min(size) FILTER (100 * place >= 99 * keys) AS p99_rows, max(size) AS max_rows,
               first({key} ORDER BY size DESC, {key}) AS top_key
        FROM (
            SELECT {key}, count(*) AS size, row_number() OVER (ORDER BY count(*)) AS place, count(*) OVER () AS keys
            FROM {table} WHERE {key} NOTNULL GROUP BY {key}
        )"""
    for table, columns in RAW_COLUMNS.items()
    for key in columns
    if key.endswith("_id")
)

_CHANGED_NAMES = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)" for name in LOOKUP_VALUES
)
OVERNIGHT_CHANGES_SQL = f"""
FROM (
    SELECT coalesce(a.order_id, b.order_id) AS order_id,
           CASE WHEN a.order_id IS NULL THEN 'added' WHEN b.order_id IS NULL THEN 'removed' ELSE 'changed' END
               AS change_kind,
           CASE WHEN change_kind = 'changed' THEN concat_ws(',', {_CHANGED_NAMES}) END AS changed_columns
    FROM ({lookup_as_of_sql("2026-06-30")}) a FULL JOIN ({lookup_as_of_sql("2026-07-01")}) b ON a.order_id = b.order_id
) WHERE changed_columns IS DISTINCT FROM ''"""

_FILL_RATES = union_sql(
    f"""SELECT '{name}' AS column_name, (SELECT count({name}) / nullif(count(*), 0) FROM eve) AS previous_share,
               (SELECT count({name}) / nullif(count(*), 0) FROM tonight) AS current_share"""
    for name in ("order_id", *LOOKUP_VALUES, "_loaded_at")
)
FILL_RATES_SQL = f"""
WITH eve AS ({lookup_as_of_sql("2026-06-30")}), tonight AS ({lookup_as_of_sql("2026-07-01")})
SELECT *, (previous_share > 0 AND current_share <= 0.9 * previous_share) IS NOT TRUE AS passed FROM ({_FILL_RATES})"""

OVERCOUNTED_TICKETS_SQL = f"""
SELECT order_id, served.open_ticket_count AS served_count, coalesce(actual.open_ticket_count, 0) AS open_now
FROM ({support_sql()}) served LEFT JOIN ({support_sql(f"({tickets_sql()})")}) actual USING (order_id)
WHERE served_count <> open_now"""

KEY_SUGGESTIONS_SQL = f"""
SELECT asked.order_id, count(DISTINCT request_id) AS request_count,
       coalesce(min(live.order_id) FILTER (live.order_id = {normalize_key_sql("live.order_id")}), min(live.order_id))
           AS suggested_order_id,
       count(DISTINCT live.order_id) AS candidates
FROM lookup_requests asked
JOIN ({ORDERS_SQL}) live ON {normalize_key_sql("asked.order_id")} = {normalize_key_sql("live.order_id")}
GROUP BY asked.order_id HAVING bool_and(asked.order_id <> live.order_id)"""

_DOMAIN_COLUMNS = {
    "orders": "order_id customer_id order_date order_status total_amount",
    "customer_attributes": "customer_id customer_name customer_email loyalty_tier signup_date",
    "order_items": "order_id item_count total_quantity distinct_products",
    "shipment": "order_id carrier tracking_number ship_date delivery_status",
    "customer_support": "order_id open_ticket_count last_ticket_date",
}
_CHANGED_BY_EDITED_TYPE = {
    "total_amount": "TRY_CAST(total_amount AS BIGINT)::DOUBLE IS DISTINCT FROM total_amount",
    "tracking_number": "TRY_CAST(tracking_number AS BIGINT)::VARCHAR IS DISTINCT FROM tracking_number",
    "item_count": _SERVING_TYPE_VIOLATIONS["item_count"],
    "total_quantity": _SERVING_TYPE_VIOLATIONS["total_quantity"],
    "signup_date": "false",
    "last_ticket_date": "last_ticket_date <> date_trunc('day', last_ticket_date)",
}
_CHECKED_COLUMNS = union_sql(
    f"""SELECT '{declaration}' AS declaration, '{domain}' AS domain_name, '{name}' AS column_name,
               if(count(*) FILTER (bad) > 0, 'lossy', '{"convertible" if name in cast_checks else "ok"}') AS status,
               count({name}) AS checked_values, count(*) FILTER (bad) AS bad_rows,
               min({columns.split()[0]}) FILTER (bad) AS first_bad_key
        FROM (SELECT *, 0 AS _loaded_at, {cast_checks.get(name, "false")} AS bad FROM {domain}_rows)"""
    for declaration, cast_checks in {
        "shipped": {},
        "edited": _CHANGED_BY_EDITED_TYPE,
    }.items()
    for domain, columns in _DOMAIN_COLUMNS.items()
    for name in (*columns.split(), "_loaded_at")
    if (declaration, name) != ("edited", "loyalty_tier")
)
DECLARATION_AUDIT_SQL = f"""
WITH {DOMAIN_TABLES_SQL} {_CHECKED_COLUMNS}
UNION ALL VALUES ('edited', 'customer_attributes', 'loyalty_tier', 'extra', NULL, NULL, NULL),
                 ('edited', 'customer_attributes', 'customer_phone', 'missing', NULL, NULL, NULL)"""
