"""Jobs that ingest a second storefront's CSV feed, stored as a table of raw lines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keyfold.functions.times import timestamp_literal
from keyfold.jobs.common import SHOP
from keyfold.operators.rows import union_all, union_labelled
from keyfold.plans.workspace import Workspace
from keyfold.session import scratch_folder
from keyfold.sources.csv_lines import infer_column_types, loaded_rows, parse_lines
from keyfold.sources.raw import LINE_ID, RawTables, filter_source_lines
from keyfold.sources.tables import read_table, read_tables
from keyfold.storage.versioned import VersionedTable

CSV_LINES_TABLE = "source_csv_lines"


def load_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the five raw tables from CSV lines, quarantine invalid lines, and report load counts."""
    raw_tables = _create_raw_tables(spark)
    raw_tables.load_lines(SHOP.sources, read_table(spark, data_dir, CSV_LINES_TABLE))
    return raw_tables.report(SHOP.sources)


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines and return them with their origin and rejection reason."""
    raw_tables = _create_raw_tables(spark)
    raw_tables.screen_lines(SHOP.sources, read_table(spark, data_dir, CSV_LINES_TABLE))
    return union_all(raw_tables.quarantine(source).read() for source in SHOP.sources)


def quarantine_replay(
    spark: SparkSession, data_dir: str, split_at: datetime = datetime(2026, 7, 3)
) -> DataFrame:
    """Load the CSV feed, replay repairs in two batches and again in full, and return each line's final state."""
    raw_tables = _create_raw_tables(spark)
    repairs = read_table(spark, data_dir, "csv_line_repairs")
    raw_tables.load_lines(SHOP.sources, read_table(spark, data_dir, CSV_LINES_TABLE))
    in_first_batch = repairs["repaired_at"] < timestamp_literal(split_at)
    for batch in (
        repairs.filter(in_first_batch),
        repairs.filter(~in_first_batch),
        repairs,
    ):
        raw_tables.replay(SHOP.sources, batch)
    line_states = union_labelled(
        "source_name",
        {source.name: raw_tables.trace(source) for source in SHOP.sources},
    )
    return line_states.select(LINE_ID, *line_states.drop(LINE_ID).columns)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each CSV file and flag drift from the declared schema."""
    return infer_column_types(
        read_table(spark, data_dir, CSV_LINES_TABLE), SHOP.sources
    )


def append_order_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union incoming CSV orders with existing orders by column name, keeping duplicates.

    The combined table is fully overwritten, so reruns are idempotent.
    """
    tables = read_tables(spark, data_dir, ["raw_orders", CSV_LINES_TABLE])
    source = SHOP.source("orders")
    existing = tables["raw_orders"]
    incoming = loaded_rows(
        parse_lines(filter_source_lines(tables[CSV_LINES_TABLE], source), source),
        source,
    )
    orders = union_labelled(
        "origin", {"stored": existing, "delivery": incoming}
    ).select(*existing.columns, "origin")
    combined_table = VersionedTable(spark, scratch_folder(spark, "combined-orders"))
    return combined_table.read(combined_table.replace(orders))


def _create_raw_tables(spark: SparkSession) -> RawTables:
    return Workspace.scratch(spark, "raw").raw()
