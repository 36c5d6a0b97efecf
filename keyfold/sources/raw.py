"""Raw tables, fully refreshed from CSV input, with a quarantine for malformed lines."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyfold.errors import MissingSourceError, StateError
from keyfold.operators.joins import enrich_by_foreign_key
from keyfold.operators.rows import union_all, union_labelled
from keyfold.session import map_concurrently
from keyfold.sources.csv_lines import (
    LINE_TEXT,
    Source,
    is_data_line,
    loaded_rows,
    parse_lines,
    rejected_lines,
)
from keyfold.sources.undeclared import detect_layout, read_inferring_types
from keyfold.storage import files
from keyfold.storage.versioned import Part, Version, VersionedTable
from keyfold.tally import ObservedMetrics

LINE_ID = "line_id"
REPAIR_ID = "repair_id"

_REPLAYED = "replayed"


@dataclass(frozen=True)
class _StagedSource:
    """A source that has been written but not yet committed."""

    line_count: int
    rows: Version
    rejected: Version | None = None


def filter_source_lines(lines: DataFrame, source: Source) -> DataFrame:
    """Return the lines that belong to ``source``."""
    return lines.filter(F.col("source_name") == source.name)


class RawTables:
    """Manages a typed table and a quarantine table per source. No table is replaced if any source has no lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, source: Source) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/tables/{source.table}")

    def quarantine(self, source: Source) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/quarantine/{source.name}")

    def read(self, sources: Sequence[Source]) -> dict[str, DataFrame]:
        return {source.table: self.table(source).read() for source in sources}

    def load_lines(self, sources: Sequence[Source], lines: DataFrame) -> None:
        """Load the sources from a DataFrame of lines with the columns ``source_name`` and ``line_text``."""
        self._load(
            sources,
            lambda source: self._stage_lines(
                source, filter_source_lines(lines, source)
            ),
        )

    def screen_lines(self, sources: Sequence[Source], lines: DataFrame) -> None:
        """Replace only the quarantine tables, to preview which lines a load would reject."""

        def refresh_quarantine(source: Source) -> None:
            self.quarantine(source).replace(
                rejected_lines(
                    parse_lines(filter_source_lines(lines, source), source), source
                )
            )

        map_concurrently(self.spark, refresh_quarantine, sources)

    def load_folders(self, sources: Sequence[Source], csv_dir: str) -> None:
        """Load each source from the folder ``csv_dir/NAME``, falling back to the file ``csv_dir/NAME.csv``."""
        paths = {source: self._find(source, csv_dir) for source in sources}
        self._load(sources, lambda source: self._stage_files(source, paths[source]))

    def replay(self, sources: Sequence[Source], repairs: DataFrame) -> None:
        """Replay quarantined lines into their tables, using the earliest valid repair for each line.

        ``repairs`` has the columns ``repair_id``, ``line_id`` (the line to replace), ``line_text`` and ``repaired_at``.
        Repairs for lines that are not quarantined are ignored, so a replay is idempotent and safe to interrupt.
        """
        map_concurrently(
            self.spark, lambda source: self._replay(source, repairs), sources
        )

    def trace(self, source: Source) -> DataFrame:
        """Return the ``state``, values and applied ``repair_id`` (if any) of each loaded or rejected line."""
        state = F.when(F.isnull(REPAIR_ID), "loaded").otherwise("replayed")
        stored_df = self._traced(source, self.table(source).current().parts).withColumn(
            "state", state
        )
        quarantined_df = self._waiting(source).select(
            LINE_ID, F.lit("quarantined").alias("state")
        )
        return union_all([quarantined_df, stored_df])

    def report(self, sources: Sequence[Source]) -> DataFrame:
        """Return per-table counts of loaded rows, rejected and skipped lines, and null fields, based on stored data."""
        return union_labelled(
            "table_name", {source.table: self._counts(source) for source in sources}
        )

    def _replay(self, source: Source, repairs: DataFrame) -> None:
        """Replay one source. Appending to the table is the commit point; the quarantine is cleaned up afterwards."""
        table = self.table(source)
        quarantine = self.quarantine(source)
        candidates_df = repairs.select(REPAIR_ID, LINE_ID, LINE_TEXT, "repaired_at")
        matched_df = enrich_by_foreign_key(
            candidates_df,
            self._waiting(source).select(LINE_ID),
            [LINE_ID],
            REPAIR_ID,
            "inner",
        )
        valid_df = loaded_rows(
            parse_lines(matched_df, source),
            source,
            keep=[LINE_ID, "repaired_at", REPAIR_ID],
        )
        earliest_df = valid_df.groupBy(LINE_ID).agg(
            F.min(F.struct(*valid_df.columns[1:])).alias("repair")
        )
        part = table.write_part(
            earliest_df.select(LINE_ID, "repair.*").drop("repaired_at"), _REPLAYED
        )
        if part.rows:
            table.commit(replace(table.current(), parts=[*table.current().parts, part]))
        else:
            table.abandon(part)
        replayed_folders = [
            replayed_part.folder for replayed_part in self._replayed_parts(source)
        ]
        if replayed_folders != quarantine.current().facts.get("released_for", []):
            quarantine.replace(self._waiting(source), released_for=replayed_folders)

    def _replayed_parts(self, source: Source) -> list[Part]:
        return [
            part
            for part in self.table(source).current().parts
            if part.name == _REPLAYED
        ]

    def _waiting(self, source: Source) -> DataFrame:
        rejected_df = self.quarantine(source).read()
        if LINE_ID not in rejected_df.columns:
            raise StateError(
                f"the lines of {source.name} were loaded without a {LINE_ID}, so none can be replaced"
            )
        replayed_df = self._traced(source, self._replayed_parts(source))
        return rejected_df.join(replayed_df, LINE_ID, "left_anti").select(
            *rejected_df.columns
        )

    def _traced(self, source: Source, parts: Sequence[Part]) -> DataFrame:
        """Read ``parts`` with the two lineage columns, which are in the files but not in the table schema."""
        table = self.table(source)
        lineage_schema = StructType.fromDDL(f"{LINE_ID} bigint, {REPAIR_ID} bigint")
        return table.read_parts(
            parts, StructType([*lineage_schema, *table.current().schema])
        )

    def _counts(self, source: Source) -> DataFrame:
        df = self.table(source).read()
        skipped_count = self.table(source).current().facts["skipped_lines"]
        rejected_count = (
            self.quarantine(source).read().agg(F.count("*")).scalar()
            if source.schema
            else F.lit(0)
        )
        null_count_expr = " + ".join(
            f"count_if(`{name}` IS NULL)" for name in df.columns
        )
        return df.selectExpr(
            "count(*) AS loaded_rows", f"{null_count_expr} AS null_fields"
        ).select(
            "loaded_rows",
            rejected_count.cast("bigint").alias("rejected_lines"),
            F.lit(skipped_count).cast("bigint").alias("skipped_lines"),
            "null_fields",
        )

    def _find(self, source: Source, csv_dir: str) -> str:
        candidates = [f"{csv_dir}/{source.name}", f"{csv_dir}/{source.name}.csv"]
        for path in candidates:
            if files.exists(self.spark, path):
                return path
        raise MissingSourceError(
            f"source {source.name} is missing: there is no {' or '.join(candidates)}"
        )

    def _load(
        self, sources: Sequence[Source], stage_source: Callable[[Source], _StagedSource]
    ) -> None:
        staged = map_concurrently(self.spark, stage_source, sources)
        empty_sources = [
            source.name for source, result in staged.items() if result.line_count == 0
        ]
        if empty_sources:
            raise MissingSourceError(
                f"sources without any line: {', '.join(empty_sources)}"
            )
        for source, result in staged.items():
            if result.rejected:
                self.quarantine(source).commit(result.rejected)
            self.table(source).commit(result.rows)

    def _stage_files(self, source: Source, path: str) -> _StagedSource:
        if source.schema is not None:
            lines = self.spark.read.text(path).select(
                F.lit(source.name).alias("source_name"),
                "_metadata.file_name",
                F.col("value").alias(LINE_TEXT),
            )
            return self._stage_lines(source, lines)
        layout = detect_layout(
            self.spark, path, source.separator, source.header, source.multi_line
        )
        df = read_inferring_types(self.spark, path, layout)
        part = self.table(source).write_part(df)
        header_count = len(df.inputFiles()) if layout.has_header else 0
        return _StagedSource(
            part.rows + header_count,
            Version(df.schema, [part], {"skipped_lines": header_count}),
        )

    def _stage_lines(self, source: Source, lines: DataFrame) -> _StagedSource:
        """Stage valid and rejected lines in a single partitioned write, so the input is parsed only once."""
        table = self.table(source)
        quarantine = self.quarantine(source)
        metrics = ObservedMetrics(lines, skipped=F.count_if(~is_data_line(source)))
        parsed_df = parse_lines(metrics.rows, source)
        is_rejected = F.isnotnull("reason")
        raw_columns_if_rejected = {
            name: F.when(is_rejected, F.col(name))
            for name in lines.columns
            if name != LINE_ID
        }
        flagged_df = parsed_df.withColumns(
            {"rejected": is_rejected, **raw_columns_if_rejected}
        )
        staged_part = table.write_part(flagged_df, partitionBy="rejected")

        rejected_schema = rejected_lines(parsed_df, source).schema
        rejected_path = f"{table.path_of(staged_part)}/rejected=true"
        rejected_parts = []
        if files.exists(self.spark, rejected_path):
            rejected_parts.append(
                quarantine.write_part(
                    self.spark.read.schema(rejected_schema).parquet(rejected_path)
                )
            )
        rejected_version = Version(rejected_schema, rejected_parts)

        valid_count = staged_part.rows - rejected_version.rows
        skipped_count = metrics.result()["skipped"]
        valid_parts = (
            [
                Part(
                    staged_part.name,
                    f"{staged_part.folder}/rejected=false",
                    valid_count,
                )
            ]
            if valid_count
            else []
        )
        valid_version = Version(
            loaded_rows(parsed_df, source).schema,
            valid_parts,
            {"skipped_lines": skipped_count},
        )
        return _StagedSource(
            staged_part.rows + skipped_count, valid_version, rejected_version
        )
