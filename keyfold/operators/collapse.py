"""Deduplication and top-N operators that return one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_columns(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    """Return the columns that totally order a key's rows: ``order_by``, then other non-key columns in schema order."""
    return [
        *order_by,
        *(name for name in rows.columns if name not in (*keys, *order_by)),
    ]


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, plus any ``aggregates`` over all the key's rows.

    Ties are broken by the greatest remaining values, so the result is independent of row order and partitioning.
    Null ranks lowest, NaN highest, and strings compare by code point.

    Using an aggregate instead of a window lets each task reduce its rows to one per key before the shuffle,
    which keeps hot keys cheap. It also supports streaming DataFrames and can be reapplied to its own output.
    """
    sort_cols = [f"`{name}`" for name in ranking_columns(rows, keys, order_by)]
    # Spark evaluates the repeated max once. Extracting fields here lets key filters be pushed below the aggregate.
    latest_values = [
        F.expr(f"max(struct({', '.join(sort_cols)})).{name} AS {name}")
        for name in sort_cols
    ]
    grouped = rows.groupBy(*keys).agg(
        *latest_values, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*rows.columns, *aggregates)


def top_per_key(
    rows: DataFrame, key: str, order_by: Sequence[Column], limit: int, output_col: str
) -> DataFrame:
    """Return one row per key, with its top ``limit`` rows as an ordered array of structs in ``output_col``.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles at most ``limit`` rows per task.
    """
    window = Window.partitionBy(key).orderBy(*order_by)
    top_rows = rows.withColumn("_place", F.row_number().over(window)).filter(
        F.col("_place") <= limit
    )
    entries = F.collect_list(
        F.struct(*(column for column in rows.columns if column != key))
    )
    ordered_entries = entries.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        top_rows.withColumn(output_col, ordered_entries)
        .filter("_place = 1")
        .select(key, output_col)
    )
