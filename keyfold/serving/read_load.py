"""Load test for the atomic swap: publish under concurrent reads and verify every read."""

import threading
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from keyfold.run import Run
from keyfold.serving.live import LiveTable
from keyfold.session import run_concurrently, create_small_df
from keyfold.storage.versioned import Version

REPORT_SCHEMA = "run_id string, row_count bigint, reads bigint, torn_reads bigint, swap_seconds double"


def publish_under_read_load(
    live: LiveTable, generations: Mapping[Run, DataFrame], num_readers: int = 2
) -> DataFrame:
    """Publish generations in order while ``num_readers`` threads scan the live table from the first swap onward.

    Returns one row per generation with its row count, the number of ``reads`` started on it, the number of torn
    reads (results that differ from the staged data) and the swap duration. One read always spans each swap.
    """
    expected_checksums: dict[str, Row] = {}
    swap_seconds: dict[str, float] = {}
    observed_checksums: dict[str, list[Row]] = {run.run_id: [] for run in generations}
    started = threading.Event()
    finished = threading.Event()

    def record_read(version: Version) -> None:
        observed_checksums[version.facts["run_id"]].append(
            _table_checksum(live.table.read(version))
        )

    def read_until_finished() -> None:
        started.wait()
        while not finished.is_set():
            record_read(live.generation())

    def publish_all() -> None:
        try:
            for run, df in generations.items():
                part = live.stage(df, min_rows=0)
                expected_checksums[run.run_id] = _table_checksum(
                    live.table.read_parts([part], df.schema)
                )
                pinned_version = live.generation() if started.is_set() else None
                swap_start = time.perf_counter()
                live.swap([part], df.schema, run)
                swap_seconds[run.run_id] = time.perf_counter() - swap_start
                started.set()
                if pinned_version:
                    record_read(pinned_version)
            record_read(live.generation())
        finally:
            finished.set()
            started.set()

    run_concurrently(live.spark, publish_all, *[read_until_finished] * num_readers)
    report = []
    for run_id, checksums in observed_checksums.items():
        torn_reads = sum(
            checksum != expected_checksums[run_id] for checksum in checksums
        )
        report.append(
            (
                run_id,
                expected_checksums[run_id].row_count,
                len(checksums),
                torn_reads,
                swap_seconds[run_id],
            )
        )
    return create_small_df(live.spark, report, REPORT_SCHEMA)


def _table_checksum(df: DataFrame) -> Row:
    """Return the row count and an order-independent checksum of all values."""
    return df.agg(
        F.count("*").alias("row_count"), F.bit_xor(F.xxhash64(*df.columns))
    ).first()
