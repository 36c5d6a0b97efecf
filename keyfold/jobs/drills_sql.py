"""DuckDB reference queries for the failure and recovery drills."""

from keyfold.jobs.shared_sql import (
    LOOKUP_SQL,
    LOOKUP_VALUES,
    ORDERS_SQL,
    PROFILES_SQL,
    landed_sql,
    lookup_sql,
    lookup_as_of_sql,
    orders_sql,
    served_sql,
    union_sql,
)

_ITEM_ROWS = "coalesce(sum(item_count), 0)::BIGINT AS item_rows"

GENERATIONS_WHILE_RESUMING_SQL = union_sql(
    f"""SELECT '{stage}' AS moment, '{generation}' AS generation, DATE '{run_date}' AS run_date,
               count(*) AS row_count, {_ITEM_ROWS}
        FROM ({lookup_as_of_sql(run_date)})"""
    for stage, generation, run_date in [
        ("import_stopped", "live", "2026-06-30"),
        ("swap_stopped", "live", "2026-07-01"),
        ("swap_stopped", "old", "2026-06-30"),
        ("finished", "live", "2026-07-01"),
        ("finished", "old", "2026-06-30"),
    ]
)

_GATES = union_sql(
    f"""SELECT {position} AS place, '{division}' AS division, count(*) AS row_count,
               count(*) >= 10 AND count(*) = count(DISTINCT {key}) AS passed
        FROM ({source_sql})"""
    for position, (division, key, source_sql) in enumerate(
        [
            ("orders", "order_id", ORDERS_SQL),
            ("customers", "customer_id", PROFILES_SQL),
            ("tickets", "ticket_id", "FROM raw_support_tickets"),
            (
                "products",
                "product_id",
                "SELECT DISTINCT product_id FROM raw_order_items WHERE product_id NOTNULL",
            ),
        ]
    )
)
DIVISION_OUTCOMES_SQL = f"""
SELECT division, CASE WHEN skipped THEN 'skipped' WHEN passed THEN 'published' ELSE 'gate_failed' END AS status,
       CASE WHEN NOT skipped THEN row_count END AS built_rows,
       CASE WHEN passed AND NOT skipped THEN row_count END AS served_rows
FROM (SELECT *, place > min(if(passed, 99, place)) OVER () AS skipped FROM ({_GATES}))"""

RETAINED_GENERATIONS_SQL = union_sql(
    f"""SELECT '{generation}' AS generation, date_trunc('month', order_date)::DATE AS order_month,
               count(*) AS row_count, count(carrier) AS rows_with_carrier, {_ITEM_ROWS}
        FROM ({lookup_sql(window_days=window_days)}) GROUP BY order_month"""
    for generation, window_days in {"live": 120, "old": 90, "old_old": 60}.items()
)

PREVIOUS_NIGHT_LOOKUP_SQL = lookup_as_of_sql("2026-06-30")

LOOKUP_AFTER_LATE_BUILD_SQL = f"""
WITH later AS ({lookup_sql("2027-01-01")})
SELECT *, true AS blocked FROM ({LOOKUP_SQL}) WHERE (SELECT count(*) FROM later) < 10
UNION ALL
SELECT *, false FROM later WHERE (SELECT count(*) FROM later) >= 10"""

DATED_SNAPSHOTS_SQL = union_sql(
    f"SELECT DATE '{day}' AS run_date, * FROM ({lookup_as_of_sql(day)})"
    for day in ("2026-06-30", "2026-07-01")
)

RECONCILIATION_SQL = f"""
SELECT coalesce(order_date::VARCHAR, 'all') AS scope,
       count(*) FILTER (NOT served) AS expected_rows, count(*) FILTER (served) AS served_rows,
       abs(served_rows - expected_rows) / nullif(expected_rows, 0) AS diff_ratio,
       expected_rows = 0 OR 100 * abs(served_rows - expected_rows) <= expected_rows AS passed
FROM (
    SELECT order_date, false AS served FROM ({ORDERS_SQL})
    UNION ALL
    SELECT order_date, true FROM ({orders_sql(landed_sql("raw_orders", "2026-06-30"), "2026-06-30")})
) GROUP BY ROLLUP (order_date)"""

SERVED_VALUES_SQL = f"WITH served AS ({served_sql(LOOKUP_SQL)}) " + union_sql(
    f"""SELECT '{name}' AS column_name, count({name}) AS expected_values, count({name}) AS served_values,
               true AS passed
        FROM served"""
    for name in ("order_id", *LOOKUP_VALUES, "_loaded_at")
)

CATALOG_READS_SQL = union_sql(
    f"""SELECT '{stage}' AS moment, max(_loaded_at)::DATE AS run_date, count(*) AS row_count,
               count(carrier) AS rows_with_carrier, {_ITEM_ROWS}
        FROM ({lookup_as_of_sql("2026-07-01" if stage == "swapped" else "2026-06-30")}) WHERE '{stage}' <> 'created'"""
    for stage in ("created", "published", "staged", "swapped", "rolled_back")
)
