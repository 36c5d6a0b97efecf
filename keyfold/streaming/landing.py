"""Streaming ingestion of CSV lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keyfold.session import cached, map_concurrently
from keyfold.sources.csv_lines import (
    LINE_TEXT,
    Source,
    loaded_rows,
    parse_lines,
    rejected_lines,
)
from keyfold.sources.raw import filter_source_lines
from keyfold.storage.batched import BatchedTable
from keyfold.streaming.table import StreamedTable


class CsvLanding(StreamedTable):
    """Appends each CSV line to its source's typed table or quarantine table, along with its lineage columns."""

    def __init__(self, spark: SparkSession, root: str, sources: Sequence[Source]):
        super().__init__(spark, root)
        self.sources = sources
        self.tables = {
            source.name: BatchedTable(spark, f"{root}/tables/{source.table}")
            for source in sources
        }
        self.quarantines = {
            source.name: BatchedTable(spark, f"{root}/quarantine/{source.name}")
            for source in sources
        }

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        lineage_cols = [
            name for name in changes.columns if name not in ("source_name", LINE_TEXT)
        ]

        def ingest_source(source: Source) -> None:
            with cached(
                parse_lines(filter_source_lines(changes, source), source)
            ) as parsed:
                self.tables[source.name].add(
                    loaded_rows(parsed, source, keep=lineage_cols), batch_id
                )
                self.quarantines[source.name].add(
                    rejected_lines(parsed, source), batch_id
                )

        map_concurrently(self.spark, ingest_source, self.sources)

    def read(self, source_name: str | None = None) -> DataFrame:
        """Read a source's typed table. Defaults to the first source."""
        return self.tables[source_name or self.sources[0].name].read()
