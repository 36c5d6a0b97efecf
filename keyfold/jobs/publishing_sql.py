"""DuckDB reference queries for the publishing jobs."""

from keyfold.jobs.shared_sql import (
    LOOKUP_SQL,
    LOOKUP_VALUES,
    MAX_LENGTHS,
    ORDER_REQUESTS_SQL,
    lookup_as_of_sql,
    served_sql,
    union_sql,
)

SERVED_LOOKUP_SQL = served_sql(LOOKUP_SQL)

EXPORTED_LOOKUP_SQL = LOOKUP_SQL


def within_length_limits_sql(lookup_query: str) -> str:
    """Build SQL that selects the serving rows whose strings fit the database's column length limits."""
    length_predicate = " AND ".join(
        f"coalesce(length({name}), 0) <= {limit}" for name, limit in MAX_LENGTHS.items()
    )
    return f"FROM ({served_sql(lookup_query)}) WHERE {length_predicate}"


DATABASE_ROWS_SQL = within_length_limits_sql(LOOKUP_SQL)

DATABASE_AFTER_DELTA_SQL = f"""
SELECT tonight.* REPLACE (coalesce(unchanged._loaded_at, tonight._loaded_at) AS _loaded_at)
FROM ({within_length_limits_sql(lookup_as_of_sql("2026-07-01"))}) tonight LEFT JOIN ({within_length_limits_sql(lookup_as_of_sql("2026-06-30"))}) unchanged
ON {" AND ".join(f"(tonight.{name} IS NOT DISTINCT FROM unchanged.{name})" for name in ("order_id", *LOOKUP_VALUES))}"""

_NIGHTS = union_sql(
    f"""SELECT DATE '{run_date}' AS run_date, count(*) AS row_count, count(item_count) AS with_items,
               count(carrier) AS with_carrier, sum(open_ticket_count)::BIGINT AS tickets
        FROM ({lookup_as_of_sql(run_date)})"""
    for run_date in ("2026-06-29", "2026-06-30", "2026-07-01")
)
RUN_LOG_SQL = f"""
WITH nights AS ({_NIGHTS})
SELECT night.run_date, if(night.row_count < 10, 'blocked', 'published') AS status, night.row_count AS built_rows,
       coalesce(live.row_count, 0) AS served_rows, coalesce(live.with_items, 0) AS rows_with_items,
       coalesce(live.with_carrier, 0) AS rows_with_carrier, coalesce(live.tickets, 0) AS open_tickets
FROM nights night ASOF LEFT JOIN (FROM nights WHERE row_count >= 10) live ON night.run_date >= live.run_date"""

ORDER_RESPONSES_SQL = f"""
SELECT request_id, lookup.order_id IS NOT NULL AS found, asked.order_id, lookup.* EXCLUDE (order_id)
FROM ({ORDER_REQUESTS_SQL}) asked LEFT JOIN ({LOOKUP_SQL}) lookup ON lookup.order_id = asked.order_id"""

REQUESTED_CUSTOMERS_ORDERS_SQL = f"""
FROM ({LOOKUP_SQL})
JOIN (SELECT customer_id, count(DISTINCT request_id) AS request_count FROM lookup_requests GROUP BY ALL)
USING (customer_id)"""
