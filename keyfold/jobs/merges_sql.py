"""DuckDB reference queries that fully recompute the expected results of the merge jobs."""

from keyfold.jobs.shared_sql import (
    LOOKUP_VALUES,
    PROFILES_SQL,
    lookup_as_of_sql,
    profiles_sql,
)


def _rows_differ_sql(left: str, right: str) -> str:
    return " OR ".join(
        f"{left}.{name} IS DISTINCT FROM {right}.{name}"
        for name in ("order_id", *LOOKUP_VALUES)
    )


LOOKUP_STAMPED_BY_LAST_CHANGE_SQL = f"""
SELECT third.* EXCLUDE (_loaded_at),
       CASE WHEN {_rows_differ_sql("third", "second")} THEN third._loaded_at
            WHEN {_rows_differ_sql("second", "first")} THEN second._loaded_at
            ELSE first._loaded_at END AS _loaded_at
FROM ({lookup_as_of_sql("2026-07-01")}) AS third
LEFT JOIN ({lookup_as_of_sql("2026-06-30")}) AS second ON second.order_id = third.order_id
LEFT JOIN ({lookup_as_of_sql("2026-06-29")}) AS first ON first.order_id = third.order_id"""

UPSERTED_PROFILES_SQL = f"""
SELECT best.* EXCLUDE (updated_at), best.updated_at,
       CASE WHEN earlier.customer_id IS NULL THEN 'inserted' WHEN best IS DISTINCT FROM earlier THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM ({PROFILES_SQL}) best
LEFT JOIN ({profiles_sql("(FROM raw_customers WHERE landed_at < TIMESTAMP '2026-06-01')")}) earlier
    ON earlier.customer_id = best.customer_id"""
