"""Per-file min/max key index for key-sorted parts, used to skip files when reading by key."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from keyfold.session import create_small_df
from keyfold.storage import files
from keyfold.storage.versioned import PART_PREFIX, Part, VersionedTable

# Spark's readers ignore folders that start with an underscore, so the index can be stored inside its part.
_INDEX_FOLDER = "_index/key_ranges"


class KeyRanges:
    """Index of the min and max ``key`` per file. Ranges may share a boundary key but must not otherwise overlap."""

    def __init__(self, table: VersionedTable, key: str):
        self.table = table
        self.key = key

    def record(self, part: Part, schema: StructType) -> None:
        per_file = self.table.read_parts([part], schema).groupBy(
            F.col("_metadata.file_path").alias("file")
        )
        ranges = per_file.agg(
            F.min(self.key).alias("first_key"),
            F.max(self.key).alias("last_key"),
            F.count("*").alias("row_count"),
        )
        ranges.withColumn("file", table_relative_path("file")).write.parquet(
            self._path(part)
        )

    def recorded_for(self, part: Part) -> bool:
        return files.exists(self.table.spark, self._path(part))

    def read(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        """Return one row per ``file``, with its ``first_key``, ``last_key`` and ``row_count``."""
        spark = self.table.spark
        key_type = schema[self.key].dataType.simpleString()
        index_ddl = (
            f"file string, first_key {key_type}, last_key {key_type}, row_count bigint"
        )
        return (
            spark.read.schema(index_ddl).parquet(*map(self._path, parts))
            if parts
            else create_small_df(spark, [], index_ddl)
        )

    def rows_near(
        self, parts: Sequence[Part], schema: StructType, keys_df: DataFrame
    ) -> DataFrame:
        """Return all rows from the files whose key range covers a key in ``keys_df``, which may be of any size.

        Only file metadata is collected to the driver, as in any read. Each task searches it for its own keys.
        """
        full_df = self.table.read_parts(parts, schema)
        if len(full_df.inputFiles()) < 2:
            return full_df
        ranges = sorted(
            self.read(parts, schema).select("first_key", "last_key", "file").collect()
        )

        def count_leading_files(
            bound_col: str, predicate: Callable[[Column], Column]
        ) -> Column:
            bounds_json = json.dumps([row[bound_col] for row in ranges], default=str)
            return _bisect_prefix_length(
                F.from_json(F.lit(bounds_json), ArrayType(schema[self.key].dataType)),
                len(ranges),
                predicate,
            )

        start = count_leading_files("last_key", lambda last: last < F.col(self.key))
        end = count_leading_files("first_key", lambda first: first <= F.col(self.key))
        spans = keys_df.select(start, end).distinct().collect()
        paths = sorted(
            {
                f"{self.table.root}/{row.file}"
                for start, end in spans
                for row in ranges[start:end]
            }
        )
        return (
            self.table.spark.read.schema(schema).parquet(*paths)
            if paths
            else self.table.read_parts([], schema)
        )

    def _path(self, part: Part) -> str:
        return f"{self.table.path_of(part)}/{_INDEX_FOLDER}"


def table_relative_path(file_path: str) -> Column:
    """Return the file path relative to the table root, so the index stays valid if the table is moved."""
    return F.concat(
        F.lit(PART_PREFIX), F.substring_index(file_path, f"/{PART_PREFIX}", -1)
    )


def _bisect_prefix_length(
    values: Column, size: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count the leading elements of a sorted array that satisfy ``predicate``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            predicate(F.get(values, count + step - 1)), count + step
        ).otherwise(count)

    return F.aggregate(
        F.lit([1 << bit for bit in range(size.bit_length(), -1, -1)]), F.lit(0), advance
    )
