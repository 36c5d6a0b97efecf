"""Size checks that choose between a cheap plan for small tables and a safe one for large tables."""

from pyspark.sql import DataFrame

from keyfold.session import materialize


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the session's broadcast threshold."""
    return _estimated_bytes(
        rows._jdf.queryExecution().optimizedPlan()
    ) <= _broadcast_threshold(rows)


def is_small(rows: DataFrame) -> bool:
    """Return whether the total estimated input size of ``rows`` is within the broadcast threshold."""
    return input_bytes(rows) <= _broadcast_threshold(rows)


def input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of ``rows`` from the leaf nodes of its optimized plan."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(_estimated_bytes(leaves.apply(index)) for index in range(leaves.size()))


def materialize_if_large(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a large DataFrame for reuse. Small ones are cheaper to recompute than to write."""
    return (
        rows if is_small(rows) or _is_materialized(rows) else materialize(rows, label)
    )


def _is_materialized(rows: DataFrame) -> bool:
    return rows._jdf.queryExecution().optimizedPlan().children().isEmpty()


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
