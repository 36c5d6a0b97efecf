"""The live serving table and its two previous generations.

Each generation is fully written to staging, invisible to readers, and then published by one small atomic commit.
Its files hold disjoint, sorted key ranges, which are stored as metadata, so a point lookup opens a single file.
Secondary keys get a Parquet Bloom filter wherever they are not fully dictionary-encoded, so that lookups can skip
row groups that do not contain the value.
"""

import math
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyfold.errors import QualityError, StateError
from keyfold.operators.rows import union_labelled
from keyfold.operators.sizes import materialize_if_large
from keyfold.quality.gates import require_quality
from keyfold.run import Run
from keyfold.serving.key_filter import KeyFilter
from keyfold.session import run_concurrently
from keyfold.storage import files
from keyfold.storage.key_ranges import KeyRanges, table_relative_path
from keyfold.storage.versioned import Part, Version, VersionedTable

GENERATIONS = ("live", "old", "old_old")

_MIN_ROWS_PER_TASK = 4_000

# Spark readers ignore directories starting with an underscore, so the filter can be stored inside its part.
_KEY_FILTER = "_index/key_filter"


class LiveTable:
    """A division's versioned serving table under ``root``, with one row per ``key`` in each generation.

    If ``name`` is set, a view with that name in the session catalog exposes the live generation to SQL readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        secondary_keys: Sequence[str] = (),
        rows_per_file: int = 1_000_000,
        name: str | None = None,
    ):
        self.spark = spark
        self.table = VersionedTable(spark, root, keep=len(GENERATIONS) - 1)
        self.key = key
        self.name = name
        self.ranges = KeyRanges(self.table, key)
        self.rows_per_file = rows_per_file
        self.writer_options = {
            "maxRecordsPerFile": rows_per_file,
            "parquet.bloom.filter.adaptive.enabled": True,
            **{
                f"parquet.bloom.filter.enabled#{column}": True
                for column in secondary_keys
            },
        }

    def generations(self) -> dict[str, Version]:
        """Return the currently readable versions, keyed by generation name."""
        return dict(zip(GENERATIONS, self.table.versions()))

    def generation(self, name: str = "live") -> Version:
        version = self.generations().get(name)
        if version is None:
            raise StateError(f"{self.table.root} has no {name} generation")
        return version

    def read(self, generation: str = "live") -> DataFrame:
        """Read a full generation as a snapshot that is unaffected by later publishes."""
        return self.table.read(self.generation(generation))

    def read_for(self, keys_df: DataFrame, version: Version | None = None) -> DataFrame:
        """Read the rows matching the distinct keys in ``keys_df``, pruning files by key range."""
        version = version or self.generation()
        pruned_df = self.ranges.rows_near(version.parts, version.schema, keys_df)
        return pruned_df.join(keys_df.select(self.key), self.key, "left_semi").select(
            *pruned_df.columns
        )

    def read_all(self) -> DataFrame:
        """Union all readable generations, adding ``generation`` and ``run_date`` columns."""
        generation_dfs = {
            name: self.table.read(version).withColumn(
                "run_date", F.lit(run_date_of(version)).cast("date")
            )
            for name, version in self.generations().items()
        }
        if not generation_dfs:
            raise StateError(f"nothing has been published to {self.table.root}")
        return union_labelled("generation", generation_dfs)

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table with ``schema`` for reads before the first publish. It is never kept as a backup."""
        if self.table.current() is None:
            self.table.commit(Version(schema))
        self._point_name()

    def publish(
        self, df: DataFrame, run: Run, min_rows: int = 1, file_count: int | None = None
    ) -> None:
        """Stage, validate and publish ``df`` as a new generation, without an export."""
        self.swap([self.stage(df, min_rows, file_count)], df.schema, run)

    def stage(
        self, df: DataFrame, min_rows: int = 1, file_count: int | None = None
    ) -> Part:
        """Write ``df`` to staging sorted by key and run quality checks. Discard the staged part if they fail."""
        # Range partitioning scans the input twice: once to sample the boundaries and once to write.
        df = materialize_if_large(df, "unsorted")
        ranged_df = (
            df.repartitionByRange(file_count, self.key)
            if file_count
            else df.repartitionByRange(self.key)
        )
        part = self.table.write_part(
            ranged_df.sortWithinPartitions(self.key), **self.writer_options
        )
        staged_df = self.table.read_parts([part], df.schema)
        try:
            run_concurrently(
                self.spark,
                lambda: require_quality(staged_df, self.key, min_rows),
                lambda: self.ranges.record(part, df.schema),
            )
        except QualityError:
            self.table.abandon(part)
            raise
        return part

    def files_for(self, row_count: int) -> int:
        """Return the number of range partitions to use for ``row_count`` rows.

        Leaves headroom in each file because the boundaries are estimated, and uses all cores if there is enough data.
        """
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
        )
        return max(math.ceil(1.5 * row_count / self.rows_per_file), parallelism, 1)

    def stage_shards(self, df: DataFrame, shard_column: str, name: str) -> Part:
        """Stage shards that already hold disjoint key ranges, partitioning the output by shard to avoid a shuffle."""
        sorted_df = df.withColumn(
            shard_column, F.xxhash64(shard_column)
        ).sortWithinPartitions(shard_column, self.key)
        part = self.table.write_part(
            sorted_df, name, partitionBy=shard_column, **self.writer_options
        )
        self.ranges.record(part, df.drop(shard_column).schema)
        return part

    def swap(
        self,
        parts: Sequence[Part],
        schema: StructType,
        run: Run,
        build_id: str | None = None,
    ) -> None:
        """Atomically promote staged parts to live. An already published build is not committed again."""
        build_id = build_id or run.new_build_id()
        if all(
            version.facts.get("build_id") != build_id
            for version in self.table.versions()
        ):
            for part in parts:
                if not self.ranges.recorded_for(part):
                    raise StateError(
                        f"staging {self.table.path_of(part)} is gone; start a new run"
                    )
            metadata = {
                "run_id": run.run_id,
                "run_date": run.run_date.isoformat(),
                "build_id": build_id,
            }
            self.table.commit(Version(schema, parts, metadata))
        self._point_name()

    def roll_back(
        self,
        min_rows: int = 1,
        before_swap: Callable[[Version], None] = lambda previous: None,
    ) -> Version:
        """Restore the previous generation, provided it exists and still passes the quality checks.

        ``before_swap`` is called with that version after validation, so that other stores can roll back first.
        """
        previous = self.generation("old")
        require_quality(self.table.read(previous), self.key, min_rows)
        before_swap(previous)
        self.table.step_back()
        self._point_name()
        return previous

    def key_ranges(self, version: Version) -> DataFrame:
        """Return the ``first_key``, ``last_key`` and ``row_count`` of each ``file`` in a generation."""
        return self.ranges.read(version.parts, version.schema)

    def key_filter(self, parts: Sequence[Part]) -> KeyFilter:
        """Return a generation's key filter. It is stored with the data, so both swap and roll back together."""
        return KeyFilter(self.spark, f"{self.table.path_of(parts[0])}/{_KEY_FILTER}")

    def read_with_positions(self) -> DataFrame:
        """Read the live rows with their global ``key_rank`` and their ``file_no``, both 1-based.

        The rank is the row's position in its file plus the row count of all preceding files, so only the file
        list needs sorting.
        """
        version = self.generation()
        file_window = Window.orderBy("first_key")
        offsets = self.key_ranges(version).select(
            "file",
            F.row_number().over(file_window).alias("file_no"),
            (F.sum("row_count").over(file_window) - F.col("row_count")).alias(
                "earlier_rows"
            ),
        )
        file_path = table_relative_path("_metadata.file_path")
        df = self.table.read(version).select(
            "*", file_path.alias("file"), "_metadata.row_index"
        )
        key_rank = F.col("earlier_rows") + F.col("row_index") + 1
        return df.join(offsets, "file").select(
            *version.schema.names, key_rank.alias("key_rank"), "file_no"
        )

    def _point_name(self) -> None:
        """Point the catalog view at the live generation. ALTER is atomic; replacing the view would briefly drop it."""
        if self.name is None:
            return
        version = self.generation()
        columns = ", ".join(f"`{name}`" for name in version.schema.names)
        nulls = ", ".join(
            f"CAST(NULL AS {col.dataType.simpleString()}) AS `{col.name}`"
            for col in version.schema
        )
        paths = [
            files.absolute(self.spark, self.table.path_of(part))
            for part in version.parts
            if part.rows
        ]
        selects = [
            f"SELECT {columns} FROM parquet.`{path.replace('`', '``')}`"
            for path in paths
        ]
        query = " UNION ALL ".join(selects) or f"SELECT {nulls} WHERE false"
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name} AS {query}")
        self.spark.sql(f"ALTER VIEW {self.name} AS {query}")


def run_date_of(version: Version) -> date | None:
    """Return a generation's run date, or None for the initial empty table."""
    return (
        date.fromisoformat(version.facts["run_date"])
        if "run_date" in version.facts
        else None
    )
