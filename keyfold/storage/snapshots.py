"""Snapshot storage partitioned by run date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.errors import StateError
from keyfold.storage.versioned import VersionedTable


class DatedSnapshots:
    """Stores each run date in a separate folder, so rerunning one date does not affect the others."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root)

    def store(self, run_date: date, df: DataFrame) -> None:
        """Atomically overwrite the snapshot for ``run_date``, even if ``df`` is empty."""
        self.table.put(
            run_date.isoformat(), df.select(F.lit(run_date).alias("run_date"), "*")
        )

    def read(self) -> DataFrame:
        """Read all snapshots, distinguished by the ``run_date`` column."""
        return self.table.read()

    def read_day(self, run_date: date) -> DataFrame:
        """Read the snapshot for ``run_date`` without scanning other dates."""
        version = self.table.current()
        parts = (
            [part for part in version.parts if part.name == run_date.isoformat()]
            if version
            else []
        )
        if not parts:
            raise StateError(f"{self.table.root} holds nothing for {run_date}")
        return self.table.read_parts(parts, version.schema)
