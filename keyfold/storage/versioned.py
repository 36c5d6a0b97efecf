"""A versioned Parquet table with atomic commits.

Spark's overwrite mode clears a folder before writing, so a concurrent read or a crash can expose a partial
table. Here every write goes to a new folder, and a small numbered manifest lists the folders that make up
the table. Writing the next manifest commits the change, at a cost independent of the row count.
Assumes a single writer per table.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyfold.errors import StateError
from keyfold.session import PARQUET_CODEC, create_small_df
from keyfold.storage import files
from keyfold.tally import ObservedMetrics

MAX_RETAINED_MANIFESTS = 50

# A part's folder name consists of this prefix, the target manifest number and a unique suffix.
PART_PREFIX = "v"


@dataclass(frozen=True)
class Part:
    """The output of one completed write: an immutable folder under the table root."""

    name: str
    folder: str
    rows: int
    buckets: int = 0
    bucket_keys: Sequence[str] = field(default_factory=list)


@dataclass(frozen=True)
class Version:
    """A table snapshot: its schema, parts and writer-supplied metadata (``facts``)."""

    schema: StructType
    parts: Sequence[Part] = ()
    facts: Mapping[str, Any] = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return sum(part.rows for part in self.parts)

    def to_record(self) -> dict:
        parts = [asdict(part) for part in self.parts]
        return {
            "facts": dict(self.facts),
            "parts": parts,
            "schema": self.schema.jsonValue(),
        }

    @classmethod
    def from_record(cls, record: dict) -> "Version":
        parts = [Part(**part) for part in record["parts"]]
        return cls(StructType.fromJson(record["schema"]), parts, record["facts"])


class VersionedTable:
    """A table at ``root`` that retains the current version and up to ``keep`` previous versions."""

    def __init__(self, spark: SparkSession, root: str, keep: int = 1):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep

    def versions(self) -> list[Version]:
        """Return the retained versions, newest first."""
        return self._versions_in(self._manifest_number())

    def current(self) -> Version | None:
        return next(iter(self.versions()), None)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the current one. Later commits do not affect the result."""
        version = version or self.current()
        if version is None:
            raise StateError(f"nothing has been written to {self.root}")
        return self.read_parts(version.parts, version.schema)

    def read_parts(self, parts: Iterable[Part], schema: StructType) -> DataFrame:
        paths = [self.path_of(part) for part in parts]
        if not paths:
            return create_small_df(self.spark, [], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def read_in_buckets(self, part: Part, schema: StructType) -> DataFrame:
        """Read a part with its bucketing, if any, so joins and aggregations on the bucket keys avoid a shuffle.

        Spark only gets bucketing metadata from a catalog. The entry can be dropped once the DataFrame is resolved.
        """
        if not part.buckets:
            return self.read_parts([part], schema)
        location = (
            files.absolute(self.spark, self.path_of(part))
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        keys = ", ".join(f"`{key}`" for key in part.bucket_keys)
        bucket_spec = f"CLUSTERED BY ({keys}) INTO {part.buckets} BUCKETS"
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return self.spark.table(table_name)

    def path_of(self, part: Part) -> str:
        return f"{self.root}/{part.folder}"

    def write_part(self, rows: DataFrame, name: str = "all", **writer_options) -> Part:
        """Write an uncommitted part, invisible to readers. ``writer_options`` go to ``DataFrameWriter.save``."""
        if writer_options.get("format", "parquet") == "parquet":
            writer_options.setdefault("compression", PARQUET_CODEC)
        return self._write(
            rows, name, lambda writer, path: writer.save(path, **writer_options)
        )

    def write_buckets(
        self, rows: DataFrame, keys: Sequence[str], num_buckets: int, name: str = "all"
    ) -> Part:
        """Write a bucketed part. Input just grouped by ``keys`` into ``num_buckets`` partitions is not reshuffled."""

        def save(writer: DataFrameWriter, path: str) -> None:
            with self._catalog_entry() as table_name:
                bucketed_writer = writer.bucketBy(num_buckets, *keys).sortBy(*keys)
                bucketed_writer.saveAsTable(
                    table_name,
                    path=files.absolute(self.spark, path),
                    compression=PARQUET_CODEC,
                )

        part = self._write(rows.repartition(num_buckets, *keys), name, save)
        return Part(name, part.folder, part.rows, num_buckets, list(keys))

    def abandon(self, part: Part) -> None:
        """Discard a part that was written but must not be committed."""
        files.delete_if_owned(self.spark, self.path_of(part))

    def commit(self, version: Version) -> Version:
        """Make ``version`` current. Expired folders are deleted only after the commit succeeds."""
        manifest_number = self._manifest_number()
        history = [
            previous
            for previous in self._versions_in(manifest_number)
            if previous.parts
        ]
        self._write_manifest(manifest_number + 1, [version, *history[: self.keep]])
        for path in self.expired_folders():
            files.delete_if_owned(self.spark, path)
        return version

    def replace(self, rows: DataFrame, **facts) -> Version:
        """Overwrite the entire table, so reruns never accumulate rows."""
        return self.commit(Version(rows.schema, [self.write_part(rows)], facts))

    def put(self, name: str, rows: DataFrame) -> Version:
        """Add or overwrite the part called ``name``. Other parts are not rewritten."""
        part = self.write_part(rows, name)
        current = self.current()
        other_parts = (
            [other for other in current.parts if other.name != name] if current else []
        )
        return self.commit(Version(rows.schema, [*other_parts, part]))

    def step_back(self) -> Version:
        """Roll back to the previous version. Data files are untouched, so in-flight reads can finish."""
        manifest_number = self._manifest_number()
        history = self._versions_in(manifest_number)[1:]
        if not history:
            raise StateError(f"{self.root} has no earlier version")
        self._write_manifest(manifest_number + 1, history)
        return history[0]

    def expired_folders(self) -> list[str]:
        """List the folders that no retained version references and no in-progress write can still need."""
        manifest_number = self._manifest_number()
        parts = [
            part
            for version in self._versions_in(manifest_number)
            for part in version.parts
        ]
        referenced = {part.folder.partition("/")[0] for part in parts}
        return [
            f"{self.root}/{folder}"
            for folder in files.list_names(
                self.spark, self.root, f"{PART_PREFIX}[0-9]*-*"
            )
            if folder not in referenced
            and int(folder.removeprefix(PART_PREFIX).partition("-")[0])
            <= manifest_number
        ]

    def _write(
        self, rows: DataFrame, name: str, save: Callable[[DataFrameWriter, str], None]
    ) -> Part:
        path = files.allocate_unique_folder(
            self.root, f"{PART_PREFIX}{self._manifest_number() + 1}-{name}"
        )
        metrics = ObservedMetrics(rows, written=F.expr("count(*)"))
        try:
            save(metrics.rows.write.format("parquet"), path)
        except Exception:
            files.delete_if_owned(self.spark, path)
            raise
        return Part(name, path.rpartition("/")[2], metrics.result()["written"])

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique name for an external table and drop the table on exit, leaving its files intact."""
        table_name = f"keyfold_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _manifest_path(self, manifest_number: int) -> str:
        return f"{self.root}/manifests/{manifest_number:010d}.json"

    def _manifest_number(self) -> int:
        names = files.list_names(self.spark, f"{self.root}/manifests", "[0-9]*.json")
        return int(names[-1].removesuffix(".json")) if names else 0

    def _versions_in(self, manifest_number: int) -> list[Version]:
        records = (
            files.read_record(self.spark, self._manifest_path(manifest_number))
            if manifest_number
            else []
        )
        return [Version.from_record(record) for record in records]

    def _write_manifest(
        self, manifest_number: int, versions: Sequence[Version]
    ) -> None:
        files.write_record(
            self.spark,
            self._manifest_path(manifest_number),
            [version.to_record() for version in versions],
        )
        files.delete_if_owned(
            self.spark, self._manifest_path(manifest_number - MAX_RETAINED_MANIFESTS)
        )
