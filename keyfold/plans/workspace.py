"""Table locations. Each division has its own directories, so divisions cannot overwrite each other's data."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from keyfold.errors import ConfigError
from keyfold.plans.config import Config, Paths
from keyfold.plans.division import Division
from keyfold.run import Run
from keyfold.serving.database import ServingDatabase
from keyfold.serving.live import LiveTable
from keyfold.session import scratch_folder
from keyfold.sources.raw import RawTables
from keyfold.sources.shards import ShardFolder
from keyfold.storage.progress import ProgressTracker
from keyfold.storage.snapshots import DatedSnapshots
from keyfold.storage.versioned import VersionedTable


@dataclass(frozen=True)
class Workspace:
    """Provides handles to the tables under a set of paths. Getting a handle does not read or create anything."""

    spark: SparkSession
    paths: Paths

    @classmethod
    def configured(cls, spark: SparkSession, config: Config) -> "Workspace":
        if config.paths is None:
            raise ConfigError(
                "no paths are configured: add a [paths] table, or name a root folder"
            )
        return cls(spark, config.paths)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Workspace":
        """Return an empty workspace in the cluster's shared checkpoint directory."""
        return cls(spark, Paths.under(scratch_folder(spark, label)))

    def raw(self) -> RawTables:
        return RawTables(self.spark, f"{self.paths.warehouse}/raw")

    def domain(self, division: Division, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self._folder(division, f"domains/{name}"))

    def lookup(self, division: Division) -> VersionedTable:
        return VersionedTable(self.spark, self._folder(division, "lookup"))

    def snapshots(self, division: Division) -> DatedSnapshots:
        return DatedSnapshots(self.spark, self._folder(division, "snapshots"))

    def run_log(self, division: Division) -> DatedSnapshots:
        return DatedSnapshots(self.spark, self._folder(division, "run_log"))

    def progress(self, division: Division, run: Run) -> ProgressTracker:
        return ProgressTracker(self.spark, self._folder(division, f"runs/{run.run_id}"))

    def handover_progress(self, division: Division, build_id: str) -> ProgressTracker:
        return ProgressTracker(
            self.spark, self._folder(division, f"handovers/{build_id}")
        )

    def overlong_rows(self, division: Division) -> VersionedTable:
        return VersionedTable(self.spark, self._folder(division, "overlong_rows"))

    def export(self, division: Division) -> ShardFolder:
        return ShardFolder(self.spark, f"{self.paths.exports}/{division.name}")

    def live(self, division: Division) -> LiveTable:
        root = f"{self.paths.serving}/{division.name}"
        serving = division.serving
        return LiveTable(
            self.spark,
            root,
            division.key,
            serving.indexed_columns,
            serving.rows_per_shard,
            serving.table_name,
        )

    def database(self, division: Division) -> ServingDatabase:
        return ServingDatabase(
            self.spark, division.name, division.key, division.serving
        )

    def expired_folders(self, config: Config) -> list[str]:
        """List directories from earlier runs that no table references any more. They are safe to delete."""
        raw = self.raw()
        tables = [
            get_table(source)
            for source in config.sources
            for get_table in (raw.table, raw.quarantine)
        ]
        for division in config.divisions.values():
            tables += [self.domain(division, name) for name in division.domains]
            tables += [self.lookup(division), self.overlong_rows(division)]
            tables += [
                getter(division).table
                for getter in (self.snapshots, self.run_log, self.export, self.live)
            ]
        return [folder for table in tables for folder in table.expired_folders()]

    def _folder(self, division: Division, name: str) -> str:
        return f"{self.paths.warehouse}/divisions/{division.name}/{name}"
