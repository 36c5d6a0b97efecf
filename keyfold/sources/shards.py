"""Export shards: bounded, self-contained files that decouple building a table from importing it."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyfold.errors import ConfigError, StateError
from keyfold.operators.rows import align_to_schema
from keyfold.storage import files
from keyfold.storage.versioned import Version, VersionedTable

SHARD_NAME = "shard_name"

# The CSV dialect that database bulk loaders expect: quotes are doubled, an unquoted empty field is null, and a
# quoted empty field is an empty string.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_WRITER_OPTIONS = {"parquet": {}, "csv": _CSV_DIALECT}


class ShardFolder:
    """The export shards of one division. A new export replaces the previous one atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = VersionedTable(spark, root, keep=0)

    def replace(
        self, rows: DataFrame, rows_per_shard: int, file_format: str = "parquet"
    ) -> list[str]:
        """Write shards of at most ``rows_per_shard`` rows, without a shuffle, and return their paths."""
        if file_format not in _WRITER_OPTIONS:
            raise ConfigError(
                f"shards are {' or '.join(_WRITER_OPTIONS)}, not {file_format}"
            )
        options = _WRITER_OPTIONS[file_format]
        part = self.table.write_part(
            rows, format=file_format, maxRecordsPerFile=rows_per_shard, **options
        )
        self.table.commit(Version(rows.schema, [part], {"format": file_format}))
        folder = self.table.path_of(part)
        return [
            f"{folder}/{name}"
            for name in files.list_names(self.spark, folder, "part-*")
        ]

    def read(self) -> DataFrame:
        """Read the exported rows, with each row's file name in ``shard_name``."""
        version = self.table.current()
        if version is None:
            raise StateError(f"nothing has been exported to {self.table.root}")
        folders = [self.table.path_of(part) for part in version.parts]
        return read_shards(self.spark, folders, version.schema, version.facts["format"])


def read_shards(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read shards and align them to ``schema``, adding each row's file name as ``shard_name``.

    Parquet shards may have different schemas: columns are matched by name and missing ones are null. An undeclared
    column in any shard raises UnknownColumnError. CSV shards must have exactly the declared header.
    """
    if file_format == "csv":
        # The reader converts nullValue to null. Use a random sentinel so it cannot match a real value.
        reader = spark.read.options(**_CSV_DIALECT, nullValue=uuid.uuid4().hex)
        shards_df = reader.csv(
            list(paths), schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
        )
    else:
        shards_df = spark.read.parquet(*paths, mergeSchema=True)
    return align_to_schema(
        shards_df.withColumn(SHARD_NAME, F.col("_metadata.file_name")),
        schema,
        keep=[SHARD_NAME],
    )


def import_shards(
    staging: VersionedTable,
    paths: Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
) -> int:
    """Replace ``staging`` with the rows of all shards and return the row count. A failed import commits no rows."""
    return staging.replace(
        read_shards(staging.spark, paths, schema, file_format).drop(SHARD_NAME)
    ).rows
