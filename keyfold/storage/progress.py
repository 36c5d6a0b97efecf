"""Persist a run's completed steps so that another process can resume it."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from keyfold.errors import StateError
from keyfold.storage import files


class ProgressTracker:
    """Stores one small JSON record per completed step in a run-specific folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def is_done(self, step: str) -> bool:
        return files.exists(self.spark, self._path(step))

    def result(self, step: str) -> dict:
        """Return the recorded result of a step. Raise ``StateError`` if it has not completed."""
        if not self.is_done(step):
            raise StateError(f"step {step} has not passed in {self.folder}")
        return files.read_record(self.spark, self._path(step))

    def once(self, step: str, action: Callable[[], dict | None]) -> dict:
        """Run a step and record its result, or return the recorded result if it has already completed."""
        if self.is_done(step):
            return self.result(step)
        result = action() or {}
        files.write_record(self.spark, self._path(step), result)
        return result

    def _path(self, step: str) -> str:
        return f"{self.folder}/{step}.json"
