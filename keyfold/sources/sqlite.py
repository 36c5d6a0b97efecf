"""SQLite serving database, for deployments without a database server.

The file must be on a file system that supports locking and is mounted at the same path on all executors.
Decimals, dates and times are stored as text to preserve precision. SQLite stores NaN as null.
"""

import re
import sqlite3
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import batched, chain
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    StructType,
)

from keyfold.errors import ConfigError, StateError
from keyfold.operators.rows import align_to_schema
from keyfold.operators.sizes import is_small
from keyfold.session import scratch_folder
from keyfold.sources.connector import Connector

# SQLite allows one writer at a time. Other writers wait up to this long for the lock.
LOCK_TIMEOUT_SECONDS = 600
ROWS_PER_READ = 10_000
VALUES_PER_STATEMENT = 999
PIECE_BYTES = 16 << 20

# Use large pages for new files, sort with multiple threads when building indexes, and skip zeroing dropped tables.
_BULK_LOAD_PRAGMAS = (
    "page_size = 32768",
    "cache_size = -16384",
    "threads = 4",
    "secure_delete = FAST",
)

# The Spark type used to transfer each SQLite column type. Any type with TEXT in its name has text affinity.
_TRANSFER_TYPES = {
    "INTEGER": "bigint",
    "REAL": "double",
    "DECIMAL_TEXT": "string",
    "TEXT": "string",
}

_JSON_ESCAPE = re.compile(r"\\(?:u....|.)")


class SqliteConnector(Connector):
    """Connector for the SQLite database at ``sqlite:PATH``.

    Functions that run on executors are nested, so workers do not need this package installed.
    """

    SCHEME = "sqlite:"

    def __init__(self, url: str, max_writers: int = 1):
        self.path = Path(url.removeprefix(self.SCHEME)).absolute()
        self.max_writers = max_writers

    @classmethod
    def scratch_url(cls, spark: SparkSession) -> str:
        """Return the URL of a new database in the shared checkpoint folder, which must be on a mounted file system."""
        folder_url = urlparse(scratch_folder(spark, "database"))
        if folder_url.scheme != "file":
            raise ConfigError(
                f"SQLite cannot use a {folder_url.scheme}: folder; configure a database address"
            )
        return f"{cls.SCHEME}{folder_url.path}/serving.db"

    def execute(self, statements: Sequence[str]) -> None:
        self.path.parent.mkdir(parents=True, exist_ok=True)
        with self._connection() as connection, connection:
            for pragma in _BULK_LOAD_PRAGMAS:
                connection.execute(f"PRAGMA {pragma}")
            for statement in ("BEGIN IMMEDIATE", *statements):
                connection.execute(statement)

    def exists(self, table: str) -> bool:
        return self.path.exists() and bool(self._column_kinds(table))

    def texts(self, query: str) -> list[tuple[str, ...]]:
        return [tuple(map(str, row)) for row in self._query(query)]

    def column_definitions(self, schema: StructType) -> list[str]:
        return [f'"{field.name}" {_sqlite_type(field)}' for field in schema]

    def insert(self, rows: DataFrame, table: str) -> None:
        """Bulk insert rows. Encoding dominates the cost, so it runs in all tasks; the few writers only copy records."""
        path, chunks_df = self.path, self._encoded(rows)

        def write_chunks(batches):
            import pyarrow as pa

            with closing(
                sqlite3.connect(path, timeout=LOCK_TIMEOUT_SECONDS)
            ) as connection:
                connection.execute("ATTACH ':memory:' AS piece")
                for batch in batches:
                    for image, size in zip(*batch.to_pydict().values()):
                        connection.deserialize(
                            pa.decompress(image, size, "zstd"), name="piece"
                        )
                        with connection:
                            connection.execute(
                                f'INSERT INTO main."{table}" SELECT * FROM piece.records'
                            )
                    yield batch.slice(0, 0)

        partitioned_df = (
            chunks_df.coalesce(self.max_writers)
            if is_small(rows)
            else chunks_df.repartition(self.max_writers)
        )
        partitioned_df.mapInArrow(write_chunks, partitioned_df.schema).write.format(
            "noop"
        ).mode("append").save()

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read the table in parallel, partitioned by rowid range."""
        [(max_rowid,)] = self._query(f'SELECT coalesce(max(rowid), 0) FROM "{table}"')
        columns = ", ".join(f'"{table}"."{name}"' for name in schema.names)
        query = f'SELECT {columns} FROM "{table}" WHERE rowid > :value AND rowid <= :value + {ROWS_PER_READ}'
        return self._for_each(spark.range(0, max_rowid, ROWS_PER_READ), query, schema)

    def fetch(self, keys_df: DataFrame, table: str, schema: StructType) -> DataFrame:
        query = f'SELECT * FROM "{table}" WHERE "{keys_df.columns[0]}" = :value'
        return self._for_each(
            align_to_schema(keys_df, _transfer_schema(keys_df.schema)), query, schema
        )

    def find_json(self, table: str, column: str, value: object) -> Iterator[str]:
        """Return rows where ``column`` equals ``value`` as JSON documents. Uses indexes and does not require Spark."""
        column_types = self._column_kinds(table) if self.path.exists() else {}
        if column not in column_types:
            raise StateError(f"{self.path} has no table {table} with a column {column}")
        expressions = {
            name: f'json("{name}")' if sql_type == "DECIMAL_TEXT" else f'"{name}"'
            for name, sql_type in column_types.items()
        }
        json_args = ", ".join(
            f"'{name}', {expression}" for name, expression in expressions.items()
        )
        matches = self._query(
            f'SELECT json_object({json_args}) FROM "{table}" WHERE "{column}" = ?',
            value,
        )
        return (_JSON_ESCAPE.sub(_upper_hex, document) for (document,) in matches)

    def _encoded(self, rows: DataFrame) -> DataFrame:
        """Encode rows as databases of about ``PIECE_BYTES``, each a compressed ``image`` and its original ``size``."""
        create_sql = (
            f"CREATE TABLE records ({', '.join(self.column_definitions(rows.schema))})"
        )
        placeholders = f"({', '.join('?' * len(rows.columns))})"
        chunk_bytes = PIECE_BYTES
        rows_per_statement = max(VALUES_PER_STATEMENT // len(rows.columns), 1)

        def encode_chunks(batches):
            import numpy as np
            import pyarrow as pa

            def insert_batch(batch, chunk_db):
                """Insert an Arrow batch. Only non-null values go through NumPy, or integers would become floats."""
                values = np.full((len(batch), batch.num_columns), None, object)
                for column_index, column in enumerate(batch.columns):
                    values[np.asarray(column.is_valid()), column_index] = np.asarray(
                        column.drop_null()
                    )
                for start in range(0, len(values), rows_per_statement):
                    records = values[start : start + rows_per_statement]
                    chunk_db.execute(
                        f"INSERT INTO records VALUES {', '.join([placeholders] * len(records))}",
                        records.ravel().tolist(),
                    )

            for first_batch in batches:
                with closing(sqlite3.connect(":memory:")) as chunk_db:
                    chunk_db.execute(create_sql)
                    remaining_bytes = chunk_bytes
                    for batch in chain([first_batch], batches):
                        insert_batch(batch, chunk_db)
                        remaining_bytes -= batch.nbytes
                        if remaining_bytes <= 0:
                            break
                    chunk_db.commit()
                    image = chunk_db.serialize()
                yield pa.record_batch(
                    [[pa.compress(image, "zstd", asbytes=True)], [len(image)]],
                    ["image", "size"],
                )

        return align_to_schema(rows, _transfer_schema(rows.schema)).mapInArrow(
            encode_chunks, "image binary, size long"
        )

    def _for_each(
        self, values_df: DataFrame, query: str, schema: StructType
    ) -> DataFrame:
        """Run ``query`` on the executors once per value in ``values_df`` and return the combined results."""
        path = self.path
        transfer_schema = _transfer_schema(schema)

        def run_queries(batches):
            import pyarrow as pa
            from pyspark.sql.pandas.types import to_arrow_schema

            with closing(
                sqlite3.connect(path, timeout=LOCK_TIMEOUT_SECONDS)
            ) as connection:
                partition_values = (
                    value for batch in batches for value in batch[0].to_pylist()
                )
                rows = (
                    row
                    for value in partition_values
                    for row in connection.execute(query, {"value": value})
                )
                for row_batch in batched(rows, ROWS_PER_READ):
                    yield pa.record_batch(
                        [list(column) for column in zip(*row_batch)],
                        schema=to_arrow_schema(transfer_schema),
                    )

        return align_to_schema(
            values_df.mapInArrow(run_queries, transfer_schema), schema
        )

    def _column_kinds(self, table: str) -> dict[str, str]:
        return dict(self._query("SELECT name, type FROM pragma_table_info(?)", table))

    def _query(self, query: str, *parameters) -> Iterator[tuple]:
        with self._connection() as connection:
            yield from connection.execute(query, parameters)

    def _connection(self) -> closing[sqlite3.Connection]:
        return closing(sqlite3.connect(self.path, timeout=LOCK_TIMEOUT_SECONDS))


def _upper_hex(escape: re.Match) -> str:
    """Uppercase the hex digits of a JSON escape to match Spark's output. SQLite writes them in lowercase."""
    return escape[0][:2] + escape[0][2:].upper()


def _sqlite_type(field: StructField) -> str:
    if isinstance(field.dataType, IntegralType | BooleanType):
        return "INTEGER"
    if isinstance(field.dataType, DoubleType | FloatType):
        return "REAL"
    return "DECIMAL_TEXT" if isinstance(field.dataType, DecimalType) else "TEXT"


def _transfer_schema(schema: StructType) -> StructType:
    return StructType.fromDDL(
        ", ".join(
            f"`{field.name}` {_TRANSFER_TYPES[_sqlite_type(field)]}" for field in schema
        )
    )
