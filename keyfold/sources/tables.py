"""Readers for source tables that are already typed."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from keyfold.errors import MissingSourceError
from keyfold.session import map_concurrently
from keyfold.storage import files


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``name.parquet`` with its stored schema, so schema drift stays visible."""
    path = f"{folder}/{name}.parquet"
    if not files.exists(spark, path):
        raise MissingSourceError(f"table {name} is missing: there is no {path}")
    return spark.read.parquet(path)


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read multiple tables by name, fetching their file listings and Parquet footers concurrently."""
    return map_concurrently(spark, lambda name: read_table(spark, folder, name), names)
