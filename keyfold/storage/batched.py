"""Merge-on-read tables that ingest numbered batches exactly once, without a full rewrite.

Each batch is stored as a separate part, and parts are combined at read time, so write cost scales with the
batch size rather than the table size. When parts accumulate, the small recent ones are compacted. The oldest part,
the base, usually holds most of the table and is rewritten only once the newer parts reach a similar size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.errors import StateError
from keyfold.operators.joins import bloom_prefilter
from keyfold.operators.rows import union_all
from keyfold.operators.sizes import fits_broadcast, materialize_if_large
from keyfold.storage.key_ranges import KeyRanges
from keyfold.storage.versioned import Part, Version, VersionedTable

MAX_PARTS = 16
ROWS_PER_FILE = 500_000
DELETED = "_deleted"

Transform = Callable[[DataFrame], DataFrame]


class BatchedTable:
    """A table of appended batches or, if ``combine`` is given, of partial results merged by that function.

    ``combine`` must be associative, preserve the schema, and leave a single batch unchanged. If ``keys`` identify
    a row within a batch, the base and compacted parts are sorted by them, so key lookups can skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str] = (),
        combine: Transform | None = None,
        max_parts: int = MAX_PARTS,
    ):
        self.table = VersionedTable(spark, root, keep=2)
        self.keys = list(keys)
        self.combine = combine or (lambda rows: rows)
        self.max_parts = max_parts

    def facts(self) -> dict:
        """Return the latest batch's metadata, including its number, or an empty dict if there is no batch yet."""
        current = self.table.current()
        return dict(current.facts) if current else {}

    def last_batch(self) -> int | None:
        return self.facts().get("batch")

    def has(self, batch: int) -> bool:
        last_batch = self.last_batch()
        return last_batch is not None and last_batch >= batch

    def add(
        self,
        rows: DataFrame,
        batch: int,
        check: Callable[[DataFrame], dict] | None = None,
        **facts,
    ) -> None:
        """Commit a batch atomically. Batch numbers must increase; any at or below the latest one are skipped.

        ``check`` receives the batch as written. It returns extra metadata, or raises to prevent the commit.
        """
        if self.has(batch):
            return
        current = self.table.current()
        parts = self._compacted(current) if current else []
        new_part = (
            self.table.write_part(rows, str(batch))
            if parts
            else self._write_sorted(rows, str(batch), is_base=True)
        )
        if check:
            facts |= check(self.table.read_parts([new_part], rows.schema))
        self.table.commit(
            Version(
                rows.schema,
                [*parts, new_part] if new_part.rows else parts,
                {"batch": batch, **facts},
            )
        )

    def read(self) -> DataFrame:
        return self._visible(self._content(self._current()))

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Read only the rows whose keys appear in ``keys_df``, which may omit trailing key columns.

        ``keys_df`` is evaluated more than once. If it is small enough to broadcast, non-matching rows are not shuffled.
        Otherwise, a Bloom filter on its keys drops most of them before the shuffle.
        """
        current = self._current()
        key_ranges = KeyRanges(self.table, self.keys[0])
        indexed_parts = [
            part for part in current.parts if key_ranges.recorded_for(part)
        ]
        unindexed_df = self.table.read_parts(
            [part for part in current.parts if part not in indexed_parts],
            current.schema,
        )
        candidates_df = union_all(
            [
                unindexed_df,
                *(
                    key_ranges.rows_near([part], current.schema, keys_df)
                    for part in indexed_parts
                ),
            ]
        )
        join_keys = [key for key in self.keys if key in keys_df.columns]
        if not fits_broadcast(keys_df.select(*join_keys)):
            candidates_df = bloom_prefilter(candidates_df, keys_df, join_keys)
        return self._visible(
            self.combine(
                candidates_df.join(
                    keys_df.select(*join_keys), join_keys, "left_semi"
                ).select(*candidates_df.columns)
            )
        )

    def uncombined(self, after: int | None = None) -> DataFrame:
        """Read unmerged rows without a shuffle: all of them, or at least those from batches newer than ``after``."""
        current = self._current()
        parts = [
            part for part in current.parts if after is None or int(part.name) > after
        ]
        return self.table.read_parts(parts, current.schema)

    def _current(self) -> Version:
        current = self.table.current()
        if current is None:
            raise StateError(f"{self.table.root} has not taken in any batch")
        return current

    def _content(self, version: Version) -> DataFrame:
        rows = self.table.read(version)
        return self.combine(rows) if len(version.parts) > 1 else rows

    def _visible(self, combined_df: DataFrame) -> DataFrame:
        return combined_df

    def _write_sorted(self, rows: DataFrame, name: str, is_base: bool) -> Part:
        if not self.keys:
            return self.table.write_part(rows, name)
        sorted_df = (
            materialize_if_large(rows, "unsorted")
            .repartitionByRange(*self.keys)
            .sortWithinPartitions(*self.keys)
        )
        part = self.table.write_part(sorted_df, name, maxRecordsPerFile=ROWS_PER_FILE)
        if part.rows > ROWS_PER_FILE:
            KeyRanges(self.table, self.keys[0]).record(part, rows.schema)
        return part

    def _compacted(self, version: Version) -> list[Part]:
        retained_parts = list(version.parts)
        if len(retained_parts) < self.max_parts:
            return retained_parts
        parts_to_compact = [retained_parts.pop(), retained_parts.pop()]
        while retained_parts and retained_parts[-1].rows <= 2 * sum(
            part.rows for part in parts_to_compact
        ):
            parts_to_compact.append(retained_parts.pop())
        rows = self.combine(self.table.read_parts(parts_to_compact, version.schema))
        return [
            *retained_parts,
            self._write_sorted(
                rows, parts_to_compact[0].name, is_base=not retained_parts
            ),
        ]


class UpsertTable(BatchedTable):
    """A table with one row per key, where later batches update or delete earlier rows. Keys must not be null."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(spark, root, keys, self._of_latest_batch, max_parts)

    def upsert(
        self, rows: DataFrame, batch: int, delete: str | None = None, **options
    ) -> None:
        """Upsert a batch with at most one row per key. ``delete`` names a boolean column that flags keys to delete."""
        flagged_df = (
            rows.withColumnRenamed(delete, DELETED)
            if delete
            else rows.withColumn(DELETED, F.lit(False))
        )
        self.add(
            flagged_df.withColumn("_batch", F.lit(batch).cast("bigint")),
            batch,
            **options,
        )

    def _of_latest_batch(self, rows: DataFrame) -> DataFrame:
        """Return the latest row per key. Batches never tie, so per-column max_by is safe and allows column pruning."""
        latest_values = [
            F.max_by(name, "_batch").alias(name)
            for name in rows.columns
            if name not in self.keys
        ]
        return rows.groupBy(*self.keys).agg(*latest_values).select(*rows.columns)

    def _content(self, version: Version) -> DataFrame:
        """Merge the parts, anti-joining the base against the newer keys to avoid re-aggregating it."""
        if len(version.parts) < 2:
            return self.table.read(version)
        base_df, updates_df = (
            self.table.read_parts(parts, version.schema)
            for parts in (version.parts[:1], version.parts[1:])
        )
        return base_df.join(
            updates_df.select(*self.keys), self.keys, "left_anti"
        ).unionByName(self.combine(updates_df))

    def _visible(self, combined_df: DataFrame) -> DataFrame:
        return combined_df.filter(~F.col(DELETED)).drop("_batch", DELETED)

    def _write_sorted(self, rows: DataFrame, name: str, is_base: bool) -> Part:
        """Write a sorted part. Tombstones are dropped from the base, since there are no older rows to delete."""
        return super()._write_sorted(
            rows.filter(~F.col(DELETED)) if is_base else rows, name, is_base
        )
