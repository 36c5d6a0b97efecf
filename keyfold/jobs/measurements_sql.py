"""Brute-force DuckDB reference queries for the measurement jobs."""

from keyfold.jobs.shared_sql import (
    ORDER_REQUESTS_SQL,
    ORDERS_SQL,
    RAW_COLUMNS,
    normalize_key_sql,
    run_date_sql,
    union_sql,
)


def _held(run_date: str, window_days: str) -> str:
    return f"o.order_id NOTNULL AND o.landed_at < {run_date} + INTERVAL 2 HOUR AND o.order_date >= {run_date} - {window_days}"


def _lookup_size_sql(run_date: str, window_days: str) -> str:
    return f"(SELECT count(DISTINCT order_id) FROM raw_orders o WHERE {_held(run_date, window_days)})"


def _order_exists_sql(condition: str) -> str:
    return f"EXISTS (FROM raw_orders o WHERE o.order_id = r.order_id AND {condition})"


def _status_before_sql(cutoff: str) -> str:
    return f"""(
        SELECT delivery_status FROM raw_shipment_events e WHERE e.order_id = r.order_id AND landed_at < {cutoff}
        ORDER BY event_timestamp DESC NULLS LAST, carrier DESC NULLS LAST, tracking_number DESC NULLS LAST,
                 ship_date DESC NULLS LAST, delivery_status DESC NULLS LAST
        LIMIT 1)"""


VOLUME_DROPS_SQL = f"""
SELECT *, (previous_rows - current_rows) / nullif(previous_rows, 0) AS drop_ratio,
       previous_rows = 0 OR 10 * current_rows > previous_rows AS passed
FROM (
    SELECT window_days, {_lookup_size_sql("DATE '2026-06-30'", "90")} AS previous_rows,
           {_lookup_size_sql("DATE '2026-07-01'", "window_days")} AS current_rows
    FROM unnest([90, 30, 7, 1]) AS candidates(window_days)
)"""

DRIVING_ROWS_HISTORY_SQL = f"""
WITH nights AS (
    SELECT night::DATE AS run_date FROM generate_series(DATE '2025-12-31', DATE '2026-07-01', INTERVAL 1 DAY) t(night)
), held AS (
    SELECT DISTINCT run_date, order_id FROM nights JOIN raw_orders o ON {_held("run_date", "90")}
), compared AS (
    SELECT run_date, today.order_id AS held_today, eve.order_id AS held_before
    FROM held today FULL JOIN (SELECT run_date + 1 AS run_date, order_id FROM held) eve USING (run_date, order_id)
)
SELECT run_date, count(held_today) AS driving_rows, count(held_today) FILTER (held_before IS NULL) AS entered_rows,
       count(held_before) FILTER (held_today IS NULL) AS left_rows
FROM nights LEFT JOIN compared USING (run_date) WHERE run_date >= DATE '2026-01-01' GROUP BY run_date"""

_LANDINGS = union_sql(
    f"SELECT '{table}' AS table_name, landed_at::DATE AS landed_date FROM {table}"
    for table in RAW_COLUMNS
)
LANDING_VOLUME_SQL = f"""
WITH counts AS (
    SELECT table_name, landed_date, count(*) AS n FROM ({_LANDINGS}) GROUP BY ALL
), days AS (
    SELECT table_name, min(landed_date) AS first_date,
           unnest(generate_series(min(landed_date), max(landed_date), INTERVAL 1 DAY))::DATE AS day
    FROM counts GROUP BY table_name
)
SELECT days.table_name, day AS landed_date, coalesce(sum(n) FILTER (c.landed_date = day), 0)::BIGINT AS landed_rows,
       if(day >= first_date + 7, coalesce(sum(n) FILTER (c.landed_date < day), 0)::BIGINT, NULL) AS prior_week_rows,
       coalesce(prior_week_rows > 0 AND 70 * landed_rows <= prior_week_rows, false) AS dropped
FROM days LEFT JOIN counts c ON c.table_name = days.table_name AND c.landed_date BETWEEN day - 7 AND day
GROUP BY days.table_name, day, first_date"""

LATE_ROWS_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, {time_column}::DATE AS business_date, count(*) AS row_count,
               count(*) FILTER (landed_at >= {time_column}::DATE + INTERVAL 26 HOUR) AS late_rows,
               greatest(0, max({run_date_sql("landed_at")} - {time_column}::DATE))::INTEGER AS max_missed_runs
        FROM {table} WHERE {time_column} NOTNULL GROUP BY business_date"""
    for table, time_column in {
        "raw_orders": "order_date",
        "raw_customers": "updated_at",
        "raw_shipment_events": "event_timestamp",
        "raw_support_tickets": "created_at",
    }.items()
)

MISS_REASONS_SQL = f"""
SELECT request_id, run_date,
       CASE WHEN {_order_exists_sql(_held("run_date", "90"))} THEN 'hit'
            WHEN {_order_exists_sql("order_date >= run_date - 90")} THEN 'not_yet_loaded'
            WHEN {_order_exists_sql("true")} THEN 'out_of_window'
            WHEN {normalize_key_sql("order_id")} IN (SELECT {normalize_key_sql("order_id")} FROM raw_orders) THEN 'mistyped'
            ELSE 'unknown' END AS outcome
FROM ({ORDER_REQUESTS_SQL}) r"""

WINDOW_TRADEOFF_SQL = union_sql(
    f"""SELECT {days} AS window_days, {_lookup_size_sql("DATE '2026-07-01'", days)} AS lookup_rows, count(*) AS requests,
               count(*) FILTER (hit) AS hits, hits / nullif(requests, 0) AS hit_share
        FROM (SELECT {_order_exists_sql(_held("run_date", days))} AS hit FROM ({ORDER_REQUESTS_SQL}) r)"""
    for days in ("7", "30", "60", "90", "180", "365")
)

STALE_RESPONSES_SQL = f"""
SELECT run_date, count(*) AS requests, count(*) FILTER (served IS DISTINCT FROM actual) AS stale_requests,
       stale_requests / requests AS stale_share
FROM (
    SELECT run_date, {_status_before_sql("run_date + INTERVAL 2 HOUR")} AS served,
           {_status_before_sql("requested_at")} AS actual
    FROM ({ORDER_REQUESTS_SQL}) r
) GROUP BY run_date"""

NIGHTLY_DRIFT_SQL = f"""
WITH last AS (
    SELECT greatest(max((landed_at - INTERVAL 2 HOUR)::DATE + 1), DATE '2026-07-02') AS night FROM order_changes
),
nights AS (SELECT DATE '2026-07-02' + unnest(range(night - DATE '2026-07-01'))::INT AS run_date FROM last),
known AS (
    SELECT DISTINCT ON (run_date, order_id) * FROM nights JOIN order_changes ON landed_at < run_date + INTERVAL 2 HOUR
    WHERE order_id NOTNULL AND change_type IN ('insert', 'update', 'delete')
    ORDER BY run_date, order_id, change_id DESC
)
SELECT run_date, count(*) FILTER (change_type <> 'delete' AND s.order_id IS NULL) AS missing_rows,
       count(s.order_id) FILTER (change_type <> 'delete' AND
           (c.customer_id, c.order_date, c.order_status, c.total_amount) IS DISTINCT FROM
           (s.customer_id, s.order_date, s.order_status, s.total_amount)) AS outdated_rows,
       count(s.order_id) FILTER (change_type = 'delete') AS deleted_rows
FROM nights LEFT JOIN known c USING (run_date) LEFT JOIN ({ORDERS_SQL}) s ON s.order_id = c.order_id
GROUP BY run_date"""
