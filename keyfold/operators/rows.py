"""Row filters, projections and unions. Filters use simple comparisons to allow predicate pushdown."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyfold.errors import UnknownColumnError
from keyfold.functions.times import timestamp_literal

LOADED_AT = "_loaded_at"
LANDED_AT = "landed_at"


def select_with_load_time(
    df: DataFrame, columns: Sequence[str], loaded_at: datetime
) -> DataFrame:
    """Select ``columns`` and add the run's load timestamp."""
    return df.select(*columns, timestamp_literal(loaded_at).alias(LOADED_AT))


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows where any key column is null. Empty strings are valid keys."""
    return df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def in_window(date_column: str, days: int, as_of: date) -> Column:
    """Return a predicate for dates on or after ``as_of`` minus ``days``. Future dates match; null dates do not."""
    return F.col(date_column) >= F.lit(as_of - timedelta(days))


def rolling_window(
    df: DataFrame, date_column: str, days: int, as_of: date
) -> DataFrame:
    """Keep rows dated on or after ``as_of`` minus ``days``."""
    return df.filter(in_window(date_column, days, as_of))


def rolling_window_from_max(df: DataFrame, date_column: str, days: int) -> DataFrame:
    """Keep rows within ``days`` of the latest date in the data, and add that date as ``anchor_date``."""
    max_date = df.agg(F.max(date_column)).scalar()
    return df.filter(F.col(date_column) >= F.date_sub(max_date, days)).withColumn(
        "anchor_date", max_date
    )


def status_is_not(column: str, status: str) -> Column:
    """Return a predicate that excludes exact matches of ``status``. Null statuses are also excluded."""
    return F.col(column) != status


def exclude_status(df: DataFrame, column: str, status: str) -> DataFrame:
    """Keep rows with a non-null status other than ``status``."""
    return df.filter(status_is_not(column, status))


def filter_by_landing_time(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Keep rows that landed between ``start`` (inclusive) and ``end`` (exclusive). None means unbounded."""
    if start is not None:
        df = df.filter(F.col(LANDED_AT) >= timestamp_literal(start))
    if end is not None:
        df = df.filter(F.col(LANDED_AT) < timestamp_literal(end))
    return df


def limit_rows(df: DataFrame, count: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the top ``count`` rows, numbered from 1 in ``row_no``. Each task emits only its local top N."""
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as a leading ``label`` column."""
    return union_all(
        df.select(F.lit(value).alias(label), "*") for value, df in dfs.items()
    )


def align_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Reorder and cast columns by name to match ``schema``, filling missing columns with nulls.

    Undeclared columns raise UnknownColumnError, except those in ``keep``, which pass through.
    """
    input_columns = df.columns
    unknown_columns = sorted(set(input_columns) - {*schema.names, *keep})
    if unknown_columns:
        raise UnknownColumnError(f"undeclared columns: {', '.join(unknown_columns)}")
    exprs = {
        field.name: f"`{field.name}`" if field.name in input_columns else "NULL"
        for field in schema
    }
    casts = [
        f"CAST({exprs[field.name]} AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return df.selectExpr(*casts, *keep)
