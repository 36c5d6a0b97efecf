"""Maintain a complete lookup table from one stream per source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.incremental.domain import MergeableDomain
from keyfold.incremental.lookup import IncrementalLookup
from keyfold.operators.rows import LOADED_AT, union_all
from keyfold.plans.division import Division
from keyfold.run import Run, Tables
from keyfold.streaming.table import StreamedTable


def union_streams(streams: Tables) -> DataFrame:
    """Union streams, nesting each in a struct column named after its source.

    A single query then tracks the progress of all of them, and the lookup has a single writer.
    """
    return union_all(
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    )


class StreamedLookup(StreamedTable):
    """Consumes ``union_streams`` of a division's sources. Restarting with a later run advances the window."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        division: Division,
        domains: Mapping[str, MergeableDomain],
        run: Run,
    ):
        super().__init__(spark, root)
        self.lookup = IncrementalLookup(spark, root, division, domains)
        self.run = run

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        new_rows = {
            name: changes.filter(F.isnotnull(name)).select(f"{name}.*")
            for name in changes.columns
        }
        self.lookup.advance(new_rows, self.run, batch_id)

    def read(self) -> DataFrame:
        return self.lookup.read().drop(LOADED_AT)
