"""Jobs that export, publish and read the order lookup."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.jobs.common import (
    EXTRACT_RUN,
    ORDERS,
    ORDERS_WITHOUT_DROP_GATES,
    build_order_lookups,
    read_raw_tables,
)
from keyfold.operators.reports import total
from keyfold.plans.build import build, build_validated_lookup
from keyfold.plans.nightly import run_and_log
from keyfold.plans.serve import publish_directly, serve
from keyfold.plans.workspace import Workspace
from keyfold.quality.gates import require_quality
from keyfold.run import Run, Tables
from keyfold.serving import reads
from keyfold.serving.conform import conform_to_serving
from keyfold.serving.database import ServingDatabase
from keyfold.serving.live import LiveTable
from keyfold.session import run_concurrently, materialize
from keyfold.sources.shards import SHARD_NAME
from keyfold.sources.sqlite import SqliteConnector
from keyfold.sources.tables import read_table, read_tables

DATABASE_URL_SETTING = "spark.keyfold.databaseUrl"

# Split even small tables into this many files to allow parallel imports and reads.
MIN_FILES = 8


def order_lookup_serve(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Build, export, stage and publish the lookup, then read the live table."""
    workspace = Workspace.scratch(spark, "serve")
    build(workspace, ORDERS, read_raw_tables(spark, data_dir), run)
    serve(workspace, ORDERS, run)
    return workspace.live(ORDERS).read()


def serving_database_load(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN, url: str | None = None
) -> DataFrame:
    """Bulk-load the lookup into a relational database, index it, swap it in as the live table, and read it back.

    Connects to ``url``, falling back to the ``spark.keyfold.databaseUrl`` setting and then to a new SQLite file.
    """
    database, serving_df = _load_serving_database(
        spark, read_raw_tables(spark, data_dir), run, url
    )
    return database.read(serving_df.schema)


def serving_database_delta_load(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN, url: str | None = None
) -> DataFrame:
    """Fully load the previous run's lookup into the database, apply the current run's delta, and read it back."""
    sources = read_raw_tables(spark, data_dir)
    previous_run = run.nights_before(1)
    (database, previous_df), current_df = run_concurrently(
        spark,
        lambda: _load_serving_database(
            spark, previous_run.visible(sources), previous_run, url
        ),
        lambda: materialize(
            _build_serving_rows(run.visible(sources), run), "database-export"
        ),
    )
    quarantine = Workspace.scratch(spark, "database").overlong_rows(ORDERS)
    database.apply_delta(
        previous_df, database.live_build(), current_df, run.new_build_id(), quarantine
    )
    return database.read(current_df.schema)


def serving_database_answers(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN, url: str | None = None
) -> DataFrame:
    """Load the serving database and return a JSON response for each order request using only the database."""
    database, _ = _load_serving_database(
        spark, read_raw_tables(spark, data_dir), run, url
    )
    return database.answer(read_table(spark, data_dir, "lookup_requests"))


def scheduled_daily_runs(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN, nights: int = 3
) -> DataFrame:
    """Execute the last ``nights`` scheduled runs, each on the rows landed by its cutoff, and return the run log."""
    workspace = Workspace.scratch(spark, "schedule")
    sources = read_raw_tables(spark, data_dir)
    metrics = [
        F.count("item_count").alias("rows_with_items"),
        F.count("carrier").alias("rows_with_carrier"),
        total("open_ticket_count").alias("open_tickets"),
    ]
    for nightly_run in run.last_nights(nights):
        run_and_log(
            workspace,
            ORDERS_WITHOUT_DROP_GATES,
            nightly_run.visible(sources),
            nightly_run,
            metrics,
        )
    return (
        workspace.run_log(ORDERS).read().drop("live_run_date", "gate", "gate_columns")
    )


def export_parquet_shards(
    spark: SparkSession,
    data_dir: str,
    run: Run = EXTRACT_RUN,
    earlier_windows: Sequence[int] = (30,),
) -> DataFrame:
    """Export the lookup as Parquet shards of bounded size, overwriting earlier exports, and read them back."""
    export_folder = Workspace.scratch(spark, "export").export(ORDERS)
    windows = [*earlier_windows, run.window_days]
    lookups = build_order_lookups(spark, data_dir, run, windows)
    row_count = require_quality(lookups[run], ORDERS.key, ORDERS.min_rows)
    rows_per_shard = min(
        math.ceil(row_count / MIN_FILES), ORDERS.serving.rows_per_shard
    )
    for window_days in windows:
        export_folder.replace(lookups[run.with_window(window_days)], rows_per_shard)
    return export_folder.read()


def export_csv_shards(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Export the lookup as CSV shards and read them back losslessly."""
    export_folder = Workspace.scratch(spark, "export").export(ORDERS)
    lookup, _ = build_validated_lookup(ORDERS, read_raw_tables(spark, data_dir), run)
    export_folder.replace(lookup, ORDERS.serving.rows_per_shard, "csv")
    return export_folder.read().drop(SHARD_NAME)


def serving_key_layout(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Publish the lookup range-partitioned by key and return each order's key rank and file number."""
    live_table = Workspace.scratch(spark, "layout").live(ORDERS)
    lookup, row_count = build_validated_lookup(
        ORDERS, read_raw_tables(spark, data_dir), run
    )
    live_table.publish(
        lookup, run, ORDERS.min_rows, max(MIN_FILES, live_table.files_for(row_count))
    )
    return live_table.read_with_positions().select(
        "order_id", "customer_id", "order_date", "key_rank", "file_no"
    )


def order_point_lookup(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Publish the lookup and serve all point lookups by order key from it."""
    return reads.answer_requests(
        *_prepare_requests_and_live_table(spark, data_dir, run)
    )


def customer_orders_lookup(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Publish the lookup and return the orders for each requested customer."""
    requests, live_table = _prepare_requests_and_live_table(spark, data_dir, run)
    return reads.lookup_requested_rows(
        requests, live_table.read(), "customer_id", ORDERS.key
    )


def lookup_json_payloads(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Serialize each serving row as the JSON payload returned to clients for its key."""
    return reads.lookup_json(
        _build_serving_rows(read_raw_tables(spark, data_dir), run), ORDERS.key
    )


def _load_serving_database(
    spark: SparkSession, sources: Tables, run: Run, url: str | None
) -> tuple[ServingDatabase, DataFrame]:
    url = (
        url
        or spark.conf.get(DATABASE_URL_SETTING, None)
        or SqliteConnector.scratch_url(spark)
    )
    database = ServingDatabase(
        spark, ORDERS.name, ORDERS.key, replace(ORDERS.serving, database_url=url)
    )
    serving_df = materialize(_build_serving_rows(sources, run), "database-export")
    database.publish(
        serving_df,
        Workspace.scratch(spark, "database").overlong_rows(ORDERS),
        run.new_build_id(),
    )
    return database, serving_df


def _build_serving_rows(sources: Tables, run: Run) -> DataFrame:
    lookup, _ = build_validated_lookup(ORDERS, sources, run)
    return conform_to_serving(lookup, ORDERS.serving.types)


def _prepare_requests_and_live_table(
    spark: SparkSession, data_dir: str, run: Run
) -> tuple[DataFrame, LiveTable]:
    tables = read_tables(spark, data_dir, [*ORDERS.sources, "lookup_requests"])
    live_table = publish_directly(
        Workspace.scratch(spark, "requests"), ORDERS, tables, run
    )
    return tables["lookup_requests"], live_table
