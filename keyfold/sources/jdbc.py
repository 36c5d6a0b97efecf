"""JDBC database connectors."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import batched, chain, groupby
from numbers import Number

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from keyfold.errors import ConfigError
from keyfold.operators.rows import align_to_schema
from keyfold.session import scratch_folder
from keyfold.sources.connector import Connector, sql_text

ROWS_PER_INSERT_BATCH = 10_000
VALUES_PER_QUERY = 500
QUERIES_PER_JOB = 400

# A hash bucket stored with each row, used as the partition column for parallel JDBC reads.
_SLICE_COLUMN = "_slice"
_NUM_SLICES = 1024

# Spark types that have a different name in standard SQL.
_SQL_TYPES = {"double": "DOUBLE PRECISION", "timestamp_ntz": "TIMESTAMP"}


class JdbcConnector(Connector):
    """Connector for databases with PostgreSQL-compatible DDL. The JDBC jar must be on the application's classpath."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        max_connections: int,
        max_lengths: Mapping[str, int],
    ):
        self.spark = spark
        self.url = url
        self.max_connections = max_connections
        self.max_lengths = max_lengths

    def execute(self, statements: Sequence[str]) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def exists(self, table: str) -> bool:
        with self._transaction() as connection:
            return (
                connection.getMetaData()
                .getTables(None, connection.getSchema(), table, None)
                .next()
            )

    def texts(self, query: str) -> list[tuple[str, ...]]:
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(query)
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            return [
                tuple(map(result_set.getString, column_indexes))
                for _ in iter(result_set.next, False)
            ]

    def column_definitions(self, schema: StructType) -> list[str]:
        definitions = []
        for field in schema:
            type_name = field.dataType.simpleString()
            if type_name == "string":
                definitions += self._text_columns(
                    field.name, self.max_lengths.get(field.name)
                )
            else:
                definitions.append(
                    f'"{field.name}" {_SQL_TYPES.get(type_name, type_name.upper())}'
                )
        return [*definitions, f'"{_SLICE_COLUMN}" INT']

    def insert(self, rows: DataFrame, table: str) -> None:
        bucketed_df = rows.withColumn(
            _SLICE_COLUMN, F.pmod(F.hash(*rows.columns), F.lit(_NUM_SLICES))
        )
        writer = bucketed_df.write.options(
            numPartitions=self.max_connections, batchsize=ROWS_PER_INSERT_BATCH
        )
        writer.jdbc(self.url, f'"{table}"', "append")

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        reader = spark.read.option("preferTimestampNTZ", True)
        stored_df = reader.jdbc(
            self.url, f'"{table}"', _SLICE_COLUMN, 0, _NUM_SLICES, self.max_connections
        )
        return align_to_schema(stored_df.select(*schema.names), schema)

    def fetch(self, keys_df: DataFrame, table: str, schema: StructType) -> DataFrame:
        """Fetch the rows that match ``keys_df``. Spark's JDBC source only accepts predicates built on the driver,
        so the keys are streamed through it in batches. Executors read the matching rows directly from the database.
        """
        [column], folder = keys_df.columns, scratch_folder(self.spark, "fetched")
        values = (value for (value,) in keys_df.toLocalIterator())
        predicates = (
            self._is_among(column, chunk) for chunk in batched(values, VALUES_PER_QUERY)
        )
        for predicate_batch in batched(chain(predicates, ["1 = 0"]), QUERIES_PER_JOB):
            reader = self.spark.read.option("preferTimestampNTZ", True)
            matched_df = reader.jdbc(
                self.url, f'"{table}"', predicates=list(predicate_batch)
            ).select(*schema.names)
            align_to_schema(matched_df, schema).coalesce(
                self.max_connections
            ).write.parquet(folder, "append")
        return self.spark.read.parquet(folder)

    def stored_columns(self, schema: StructType) -> list[str]:
        return [*schema.names, _SLICE_COLUMN]

    def _is_among(self, column: str, values: Sequence) -> str:
        """Build an IN predicate, skipping values with a NUL character, which the server cannot store or query."""
        literals = [_sql_literal(value) for value in values if "\0" not in str(value)]
        return f'"{column}" IN ({", ".join(literals)})' if literals else "1 = 0"

    def _text_columns(self, name: str, max_length: int | None) -> list[str]:
        return [f'"{name}" VARCHAR({max_length})' if max_length else f'"{name}" TEXT']

    @contextmanager
    def _transaction(self) -> Iterator:
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(self.url)
        connection.setAutoCommit(False)
        try:
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


class Derby(JdbcConnector):
    """Connector for Apache Derby, which ships with Spark.

    Spark writes strings as CLOB, which cannot be indexed, so an indexed column is generated from a backing CLOB column.
    Derby measures length in UTF-16 code units, up to two per code point. It also ignores trailing spaces in
    comparisons, so unique indexes include the string length.
    """

    LONGEST_INDEXED_TEXT = 1000

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        max_connections: int,
        max_lengths: Mapping[str, int],
        indexed: Collection[str],
    ):
        super().__init__(spark, url, max_connections, max_lengths)
        self.indexed = indexed

    def rename(self, table: str, new_name: str) -> str:
        return f'RENAME TABLE "{table}" TO "{new_name}"'

    def unique_by(self, columns: Sequence[str], schema: StructType) -> Sequence[str]:
        return [
            *columns,
            *(f"_{name}_length" for name in _string_columns(columns, schema)),
        ]

    def insert(self, rows: DataFrame, table: str) -> None:
        super().insert(rows.withColumnsRenamed(self._twins(rows.schema)), table)

    def stored_columns(self, schema: StructType) -> list[str]:
        return [
            self._twins(schema).get(name, name)
            for name in super().stored_columns(schema)
        ]

    def _twins(self, schema: StructType) -> dict[str, str]:
        return {name: f"_{name}_text" for name in _string_columns(self.indexed, schema)}

    def _is_among(self, column: str, values: Sequence) -> str:
        if not isinstance(values[0], str):
            return super()._is_among(column, values)
        if column not in self.indexed:
            raise ConfigError(
                f"Derby can search only indexed text, and {column} has no index"
            )
        # The first predicate uses the index; the second distinguishes strings that differ only in trailing spaces.
        exact_match = " OR ".join(
            f'"{column}" IN ({", ".join(map(sql_text, strings))}) AND "_{column}_length" = {length}'
            for length, strings in groupby(
                sorted(values, key=_utf16_length), _utf16_length
            )
        )
        return f'"{column}" IN ({", ".join(map(sql_text, values))}) AND ({exact_match})'

    def _text_columns(self, name: str, max_length: int | None) -> list[str]:
        if name not in self.indexed:
            return [
                f'"{name}" CLOB({2 * max_length})' if max_length else f'"{name}" CLOB'
            ]
        max_code_units = 2 * (max_length or self.LONGEST_INDEXED_TEXT)
        return [
            f'"_{name}_text" CLOB({max_code_units})',
            f'"{name}" GENERATED ALWAYS AS (CAST("_{name}_text" AS VARCHAR({max_code_units})))',
            f'"_{name}_length" GENERATED ALWAYS AS (LENGTH("_{name}_text"))',
        ]


def _string_columns(columns: Collection[str], schema: StructType) -> list[str]:
    return [
        name
        for name in columns
        if name in schema.names and isinstance(schema[name].dataType, StringType)
    ]


def _sql_literal(value: object) -> str:
    return str(value) if isinstance(value, Number) else sql_text(str(value))


def _utf16_length(text: str) -> int:
    return len(text.encode("utf-16-le")) // 2
