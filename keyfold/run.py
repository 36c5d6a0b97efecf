"""Identifiers and parameters for a single refresh run."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from keyfold.functions.times import run_start
from keyfold.operators.rows import filter_by_landing_time

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Run:
    """Parameters for a single refresh. The system clock is never read, so runs are reproducible.

    A rerun resumes if the run was interrupted while publishing, and rebuilds otherwise. ``label`` distinguishes
    runs on the same date.
    """

    run_date: date
    window_days: int
    label: str = ""

    @property
    def run_id(self) -> str:
        return f"{self.run_date}-{self.window_days}d" + (
            f"-{self.label}" if self.label else ""
        )

    def new_build_id(self) -> str:
        """Generate a unique build ID. Rebuilding a run can produce different rows, so each build gets its own."""
        return f"{self.run_id}-{uuid.uuid4().hex[:12]}"

    @property
    def loaded_at(self) -> datetime:
        return run_start(self.run_date)

    @property
    def window_start(self) -> date:
        return self.run_date - timedelta(self.window_days)

    def nights_before(self, days: int) -> "Run":
        """Return a run with the same settings, dated ``days`` days earlier."""
        return replace(self, run_date=self.run_date - timedelta(days))

    def last_nights(self, count: int) -> list["Run"]:
        """Return ``count`` consecutive daily runs, oldest first and ending with this one."""
        return [self.nights_before(days) for days in reversed(range(count))]

    def with_window(self, window_days: int) -> "Run":
        return replace(self, window_days=window_days)

    def visible(self, sources: Tables) -> dict[str, DataFrame]:
        """Return the sources as of this run's start time, for reprocessing a past date."""
        return {
            name: filter_by_landing_time(df, None, self.loaded_at)
            for name, df in sources.items()
        }
