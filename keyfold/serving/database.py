"""Publish a lookup to a relational database, for applications that need millisecond latency.

Spark tasks load a staging table with limited concurrency. Indexes are built after the load, which is far cheaper
than maintaining them during it, and the table is swapped in by renames in a single transaction. The same
transaction records which build each table now contains.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyfold.errors import ConfigError, StateError, UnknownColumnError
from keyfold.operators.diff import changed_rows
from keyfold.operators.rows import LOADED_AT
from keyfold.quality.gates import require_unique_keys, warn_on_mismatch
from keyfold.serving.conform import overlong_columns, exceeds_max_length
from keyfold.serving.live import GENERATIONS
from keyfold.serving.reads import (
    REQUEST_ID,
    deduplicate_requests,
    join_answers,
    lookup_json,
)
from keyfold.serving.settings import Index, Serving
from keyfold.session import run_concurrently, materialize
from keyfold.sources.connector import Connector, sql_text
from keyfold.sources.jdbc import Derby, JdbcConnector
from keyfold.sources.sqlite import SqliteConnector
from keyfold.storage.versioned import VersionedTable

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class DatabaseLoad:
    loaded_rows: int
    set_aside_rows: int
    reconciled: bool


@dataclass(frozen=True)
class DeltaLoad(DatabaseLoad):
    inserted: int
    updated: int
    deleted: int


class LoadedBuild(NamedTuple):
    """The ID and DDL schema of the build loaded into a table."""

    build_id: str
    schema: str


def table_name(division: str, generation: str = "live") -> str:
    return f"{division}_{generation}"


class ServingDatabase:
    """Manages the tables ``NAME_live``, ``NAME_old`` and ``NAME_old_old`` at ``serving.database_url``.

    Rows that exceed a length limit are written to ``quarantine``, never truncated. Inputs are scanned several
    times, and the final scan is limited to ``max_writers`` tasks, so pass materialized DataFrames.
    """

    def __init__(self, spark: SparkSession, name: str, key: str, serving: Serving):
        self.spark = spark
        self.key = key
        self.serving = serving
        self.connector = _connect(spark, key, serving)
        self.staging = table_name(name, "staging")
        self.outdated_keys = table_name(name, "outdated")
        self.builds = table_name(name, "builds")
        self.tables = {
            generation: table_name(name, generation) for generation in GENERATIONS
        }

    def held(self) -> dict[str, LoadedBuild]:
        """Return the build loaded in each generation, starting with the live one."""
        if not self.connector.exists(self.builds):
            return {}
        rows = self.connector.texts(f'SELECT * FROM "{self.builds}"')
        builds = {generation: LoadedBuild(*fields) for generation, *fields in rows}
        return {
            generation: builds[generation]
            for generation in GENERATIONS
            if generation in builds
        }

    def live_build(self) -> str | None:
        live = self.held().get("live")
        return live and live.build_id

    def publish(
        self,
        df: DataFrame,
        quarantine: VersionedTable,
        build_id: str,
        backup: bool = True,
    ) -> DatabaseLoad:
        """Load, index and swap in a build unless it is already live. Without ``backup``, drop the replaced table."""
        total_rows, quarantined_rows = self._screen(df, quarantine)
        if self.live_build() != build_id:
            self._load(
                self.staging,
                self._fitting(df),
                total_rows - quarantined_rows,
                self.serving.indexes,
            )
            to_rotate = GENERATIONS if backup else GENERATIONS[:1]
            self.connector.execute(
                self._shift(
                    ["staging", *to_rotate],
                    staging=LoadedBuild(build_id, df.schema.toDDL()),
                )
            )
        return DatabaseLoad(*self._reconcile(total_rows, quarantined_rows))

    def apply_delta(
        self,
        previous_df: DataFrame,
        previous_id: str,
        df: DataFrame,
        build_id: str,
        quarantine: VersionedTable,
    ) -> DeltaLoad:
        """Incrementally update the live table to the next build in one transaction, writing only the changes.

        Unchanged rows keep their ``_loaded_at``, and no backup is made. The operation is idempotent, and raises
        StateError if neither build is live.
        """
        live_build, counts = self.live_build(), {}
        if live_build not in (previous_id, build_id):
            raise StateError(
                f"{self.tables['live']} holds the build {live_build}, not {previous_id}; load it in full"
            )
        total_rows, quarantined_rows = self._screen(df, quarantine)
        if live_build != build_id:
            changes_df = materialize(
                changed_rows(
                    self._fitting(previous_df), self._fitting(df), self.key, [LOADED_AT]
                ),
                "delta",
            )
            counts = dict(changes_df.groupBy("change_kind").count().collect())
            self._send_changes(
                changes_df, LoadedBuild(build_id, df.schema.toDDL()), df.schema
            )
        change_counts = [
            counts.get(change_kind, 0)
            for change_kind in ("added", "changed", "removed")
        ]
        log.info(
            "%s: %d rows inserted, %d updated and %d deleted",
            self.tables["live"],
            *change_counts,
        )
        return DeltaLoad(*self._reconcile(total_rows, quarantined_rows), *change_counts)

    def roll_back(self) -> None:
        """Roll back to the previous live table in one transaction."""
        if not self.connector.exists(self.tables["old"]):
            raise StateError(f"{self.tables['live']} has no predecessor")
        self.connector.execute(self._shift(GENERATIONS[::-1]))

    def restore(self, df: DataFrame, quarantine: VersionedTable, build_id: str) -> None:
        """Restore an earlier build from the latest backup if its ID matches; otherwise reload it from ``df``."""
        backup = self.held().get("old")
        if backup and backup.build_id == build_id:
            self.roll_back()
        else:
            self.publish(df, quarantine, build_id, backup=False)

    def read(self, schema: StructType, generation: str = "live") -> DataFrame:
        """Read the ``schema`` columns of a generation to verify a load. Do not publish during the read."""
        return self.connector.read(self.spark, self.tables[generation], schema)

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return one row per request that has a key, with a ``found`` flag and the JSON ``payload`` if found.

        Each distinct key is looked up once using the index. A concurrent publish causes all lookups to be retried.
        """
        deduped_df = deduplicate_requests(requests_df, self.key)
        for _ in range(MAX_ATTEMPTS):
            build_id = self.live_build()
            documents_df = materialize(
                self._documents(deduped_df.select(self.key).distinct()), "answers"
            )
            if self.live_build() == build_id:
                return join_answers(deduped_df, documents_df, self.key).select(
                    REQUEST_ID, self.key, "found", "payload"
                )
        raise StateError(f"{self.tables['live']} kept changing while it was read")

    def find_json(self, column: str, value: object) -> Iterator[str]:
        """Return the live rows where ``column`` exactly matches ``value``, as JSON documents."""
        schema = self._live_schema()
        if column not in schema.names:
            raise UnknownColumnError(f"{self.tables['live']} has no column {column}")
        typed_value = F.lit(value).try_cast(schema[column].dataType)
        values_df = self.spark.range(1, numPartitions=1).select(
            typed_value.alias(column)
        )
        return (
            row.payload for row in self._documents(values_df.dropna()).toLocalIterator()
        )

    def _documents(self, values_df: DataFrame) -> DataFrame:
        [column] = values_df.columns
        if column in self.serving.max_lengths:
            values_df = values_df.filter(
                ~exceeds_max_length(column, self.serving.max_lengths[column])
            )
        return lookup_json(
            self.connector.fetch(values_df, self.tables["live"], self._live_schema()),
            self.key,
        )

    def _live_schema(self) -> StructType:
        live = self.held().get("live")
        if live is None:
            raise StateError(f"nothing has been published to {self.tables['live']}")
        return StructType.fromDDL(live.schema)

    def _fitting(self, df: DataFrame) -> DataFrame:
        return df.filter(overlong_columns(self.serving.max_lengths) == "")

    def _screen(self, df: DataFrame, quarantine: VersionedTable) -> list[int]:
        """Validate key uniqueness and quarantine overlong rows. Return the total and quarantined row counts."""
        flagged_df = df.withColumn(
            "overlong_columns", overlong_columns(self.serving.max_lengths)
        )
        _, *counts = run_concurrently(
            self.spark,
            lambda: require_unique_keys(df, [self.key]),
            df.count,
            lambda: quarantine.replace(
                flagged_df.filter("overlong_columns != ''")
            ).rows,
        )
        return counts

    def _reconcile(
        self, total_rows: int, quarantined_rows: int
    ) -> tuple[int, int, bool]:
        loaded_rows = self.connector.count(self.tables["live"])
        return (
            loaded_rows,
            quarantined_rows,
            warn_on_mismatch(total_rows, loaded_rows, self.serving.tolerance),
        )

    def _load(
        self,
        table: str,
        df: DataFrame,
        expected_rows: int,
        indexes: Sequence[Index] = (),
    ) -> None:
        """Load and index a table. Reload on a count mismatch, since a task retried after a commit duplicates rows."""
        create_sql = f'CREATE TABLE "{table}" ({", ".join(self.connector.column_definitions(df.schema))})'
        for _ in range(MAX_ATTEMPTS):
            drop_statements = (
                [f'DROP TABLE "{table}"'] if self.connector.exists(table) else []
            )
            self.connector.execute([*drop_statements, create_sql])
            self.connector.insert(df, table)
            staged_rows = self.connector.count(table)
            if staged_rows == expected_rows:
                indexes = [Index([self.key], unique=True), *indexes]
                self.connector.execute(
                    [
                        self._index_statement(table, index, df.schema)
                        for index in indexes
                    ]
                )
                return
            log.warning(
                "%s holds %d rows instead of %d", table, staged_rows, expected_rows
            )
        raise StateError(
            f"{table} could not be loaded with exactly {expected_rows} rows"
        )

    def _send_changes(
        self, changes_df: DataFrame, new_build: LoadedBuild, schema: StructType
    ) -> None:
        upserts_df = changes_df.filter("change_kind != 'removed'").select(*schema.names)
        outdated_keys_df = changes_df.filter("change_kind != 'added'").select(self.key)
        self._load(self.staging, upserts_df, upserts_df.count())
        self._load(self.outdated_keys, outdated_keys_df, outdated_keys_df.count())

        live_table = self.tables["live"]
        columns = _quote_columns(self.connector.stored_columns(schema))
        key, *extra_keys = self.connector.unique_by([self.key], schema)
        condition = (
            " AND ".join(
                f'outdated."{name}" = "{live_table}"."{name}"' for name in extra_keys
            )
            or "1 = 1"
        )
        subquery = (
            f'SELECT "{key}" FROM "{self.outdated_keys}" outdated WHERE {condition}'
        )
        self.connector.execute(
            [
                f'DELETE FROM "{live_table}" WHERE "{key}" IN ({subquery})',
                f'INSERT INTO "{live_table}" ({columns}) SELECT {columns} FROM "{self.staging}"',
                *(
                    f'DROP TABLE "{table}"'
                    for table in (self.staging, self.outdated_keys)
                ),
                *self._note(self.held() | {"live": new_build}),
            ]
        )

    def _index_statement(self, table: str, index: Index, schema: StructType) -> str:
        """Build a CREATE INDEX statement with a unique name, since indexes keep their names across table renames."""
        name = f"by_{index.columns[0]}_{uuid.uuid4().hex[:12]}"
        columns = (
            self.connector.unique_by(index.columns, schema)
            if index.unique
            else index.columns
        )
        return f'CREATE {"UNIQUE INDEX" if index.unique else "INDEX"} "{name}" ON "{table}" ({_quote_columns(columns)})'

    def _shift(
        self, generations: Sequence[str], **new_builds: LoadedBuild
    ) -> list[str]:
        """Build the SQL to rotate tables: drop the last generation and rename each of the others to the next."""
        exists = self.connector.exists
        tables = [self.tables.get(gen, self.staging) for gen in generations]
        statements = [
            self.connector.rename(source, target)
            for source, target in pairwise(tables)
            if exists(source)
        ]
        if exists(tables[-1]):
            statements.append(f'DROP TABLE "{tables[-1]}"')
        next_gen = dict(pairwise(generations))
        builds = self.held() | new_builds
        return statements[::-1] + self._note(
            {
                next_gen.get(gen, gen): build
                for gen, build in builds.items()
                if gen != generations[-1]
            }
        )

    def _note(self, builds: Mapping[str, LoadedBuild]) -> list[str]:
        columns = '"generation" VARCHAR(16), "build_id" VARCHAR(1000), "columns" VARCHAR(32000)'
        delete_sql = f'DELETE FROM "{self.builds}"'
        create_sql = f'CREATE TABLE "{self.builds}" ({columns})'
        rows = (
            ", ".join(map(sql_text, (generation, *build)))
            for generation, build in builds.items()
        )
        inserts = (f'INSERT INTO "{self.builds}" VALUES ({row})' for row in rows)
        return [
            delete_sql if self.connector.exists(self.builds) else create_sql,
            *inserts,
        ]


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f'"{column}"' for column in columns)


def _connect(spark: SparkSession, key: str, serving: Serving) -> Connector:
    url = serving.database_url or ""
    if url.startswith(SqliteConnector.SCHEME):
        return SqliteConnector(url, serving.max_writers)
    if url.startswith("jdbc:derby:"):
        return Derby(
            spark,
            url,
            serving.max_writers,
            serving.max_lengths,
            {key, *serving.indexed_columns},
        )
    if url.startswith("jdbc:"):
        return JdbcConnector(spark, url, serving.max_writers, serving.max_lengths)
    raise ConfigError(f"database_url must start with jdbc: or {SqliteConnector.SCHEME}")
