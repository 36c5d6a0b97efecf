"""Measure how quickly a published table becomes stale without a successful refresh."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.times import explode_date_range, first_run_date_after
from keyfold.incremental.merge import get_latest_changes
from keyfold.operators.reports import total
from keyfold.operators.rows import LANDED_AT, union_all


def measure_nightly_drift(
    served_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    start_date: date,
) -> DataFrame:
    """Compare ``served_df`` with the change feed as of each run, from ``start_date`` until all changes have landed.

    ``missing_rows`` exist in the source but are not served, ``outdated_rows`` are served with different values, and
    ``deleted_rows`` are served but deleted in the source. A key has a row only for the run dates on which it changes.
    That row holds the key's delta for each count, and the counts are running totals of those deltas by run date.
    """
    dated_df = changes_df.withColumn(
        "run_date", F.greatest(first_run_date_after(LANDED_AT), F.lit(start_date))
    )
    window = Window.partitionBy(key).orderBy("run_date")
    change = F.struct(
        "last_change_id", "deletes", F.struct(*value_cols).alias("values")
    )
    states_df = get_latest_changes(dated_df, [key, "run_date"], value_cols).withColumn(
        "state", F.max(change).over(window)
    )
    joined_df = states_df.join(
        served_df.select(key, F.struct(*value_cols).alias("served")), key, "left"
    )

    conditions = {
        "missing_rows": "NOT state.deletes AND served IS NULL",
        "outdated_rows": "NOT state.deletes AND state.values != served",
        "deleted_rows": "state.deletes AND served IS NOT NULL",
    }
    flagged_df = joined_df.withColumns(
        {name: F.expr(f"if({cond}, 1L, 0L)") for name, cond in conditions.items()}
    )
    deltas_df = flagged_df.withColumns(
        {name: F.col(name) - F.lag(name, 1, 0).over(window) for name in conditions}
    )

    end_date_df = dated_df.agg(
        F.coalesce(F.max("run_date"), F.lit(start_date)).alias("last")
    )
    dates_df = end_date_df.select(
        explode_date_range(F.lit(start_date), F.col("last")).alias("run_date")
    )
    daily_df = (
        union_all([deltas_df, dates_df])
        .groupBy("run_date")
        .agg(*(total(name).alias(name) for name in conditions))
    )
    return daily_df.withColumns(
        {name: F.sum(name).over(Window.orderBy("run_date")) for name in conditions}
    )
