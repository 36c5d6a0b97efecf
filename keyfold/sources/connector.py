"""Connector interface for relational databases."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def sql_text(value: str) -> str:
    """Quote and escape ``value`` as a standard SQL string literal."""
    return "'" + value.replace("'", "''") + "'"


class Connector(ABC):
    """Runs SQL statements on the driver and transfers data only in Spark tasks. Requires transactional DDL."""

    @abstractmethod
    def execute(self, statements: Sequence[str]) -> None:
        """Run statements in one transaction."""

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def texts(self, query: str) -> list[tuple[str, ...]]:
        """Run a query with a small result set and return its rows with all values as strings."""

    def count(self, table: str) -> int:
        [(row_count,)] = self.texts(f'SELECT COUNT(*) FROM "{table}"')
        return int(row_count)

    @abstractmethod
    def column_definitions(self, schema: StructType) -> list[str]:
        """Return the DDL column definitions for a table with this schema."""

    @abstractmethod
    def insert(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to the table without exceeding the connector's limit on concurrent writers."""

    @abstractmethod
    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read the table, selecting only the columns in ``schema``."""

    @abstractmethod
    def fetch(self, keys_df: DataFrame, table: str, schema: StructType) -> DataFrame:
        """Read the rows that exactly match a value in ``keys_df``, a single column of distinct values."""

    def stored_columns(self, schema: StructType) -> list[str]:
        """Return the columns to copy between two tables created with this schema."""
        return schema.names

    def rename(self, table: str, new_name: str) -> str:
        """Return the SQL statement that renames a table."""
        return f'ALTER TABLE "{table}" RENAME TO "{new_name}"'

    def unique_by(self, columns: Sequence[str], schema: StructType) -> Sequence[str]:
        """Return the columns for a unique index on which rows conflict if and only if they are equal in ``columns``."""
        return columns
