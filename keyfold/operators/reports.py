"""Aggregation helpers for building reports."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.times import explode_date_range


def aggregate_by_subject(
    df: DataFrame, label: str, subjects: Mapping[object, Mapping[str, Column]]
) -> DataFrame:
    """Return one row of aggregates per subject, with the subject in the ``label`` column.

    All subjects are aggregated in a single pass, and each produces a row even if the input is empty.
    """
    entries = [
        F.struct(
            F.lit(subject).alias(label),
            *(metric.alias(name) for name, metric in metrics.items())
        )
        for subject, metrics in subjects.items()
    ]
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum a count-like value over the rows matching ``where``. Return 0 instead of null if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def calendar_days(
    spark: SparkSession, start: date, end: date, date_column: str
) -> DataFrame:
    """Build a date spine with one row per day, so that reports include days with no activity."""
    return spark.range(1, numPartitions=1).select(
        explode_date_range(F.lit(start), F.lit(end)).alias(date_column)
    )
