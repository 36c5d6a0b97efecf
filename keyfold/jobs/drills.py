"""Failure and recovery drills, run on the real tables in a scratch workspace before going to production."""

import logging
import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.errors import QualityError
from keyfold.jobs.common import (
    EXTRACT_RUN,
    ORDERS,
    ORDERS_WITHOUT_DROP_GATES,
    build_order_lookups,
    read_raw_tables,
)
from keyfold.operators.reports import total
from keyfold.operators.rows import LOADED_AT, union_all, union_labelled
from keyfold.plans.build import build, build_validated_lookup, refresh_domain
from keyfold.plans.nightly import Outcome, run_divisions
from keyfold.plans.serve import Handover, publish_directly, roll_back, serve
from keyfold.plans.workspace import Workspace
from keyfold.quality.gates import reconcile_counts, reconcile_values, warn_on_mismatch
from keyfold.run import Run
from keyfold.serving.conform import conform_to_serving
from keyfold.serving.read_load import publish_under_read_load
from keyfold.session import run_concurrently, create_small_df, materialize
from keyfold.shop import domains, shop_config
from keyfold.sources.tables import read_tables

log = logging.getLogger(__name__)


def refresh_resume_after_stop(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Interrupt and resume a refresh mid-import and after the swap, and report what readers see at each stage."""
    workspace = Workspace.scratch(spark, "resume")
    sources = read_raw_tables(spark, data_dir)
    previous_run = run.nights_before(1)
    live_table, build_result = run_concurrently(
        spark,
        lambda: publish_directly(
            workspace, ORDERS, previous_run.visible(sources), previous_run
        ),
        lambda: build(workspace, ORDERS_WITHOUT_DROP_GATES, run.visible(sources), run),
    )

    # Import about half the shards per step, so that the import can be interrupted halfway through.
    rows_per_shard = min(
        math.ceil(build_result.rows / 4), ORDERS.serving.rows_per_shard
    )
    shards_per_step = math.ceil(build_result.rows / rows_per_shard / 2)
    serving = replace(
        ORDERS.serving, rows_per_shard=rows_per_shard, shards_per_step=shards_per_step
    )
    snapshots = {}
    for stage, last_step in {
        "import_stopped": "import",
        "swap_stopped": "swap",
        "finished": "reconcile",
    }.items():
        Handover(workspace, replace(ORDERS, serving=serving), run).stop_after(last_step)
        snapshots[stage] = live_table.read_all()
    return (
        union_labelled("moment", snapshots)
        .groupBy("moment", "generation", "run_date")
        .agg(F.count("*").alias("row_count"), total("item_count").alias("item_rows"))
    )


def multi_division_run(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Run four divisions, the third of which is faulty, and report which were published, rejected or skipped."""
    config = shop_config("failure_drill.toml")
    workspace = Workspace.scratch(spark, "divisions")
    divisions = [config.division(name) for name in config.refresh]
    sources = read_tables(
        spark,
        data_dir,
        {source for division in divisions for source in division.sources},
    )

    def summarize_outcome(outcome: Outcome) -> DataFrame:
        rows = [(outcome.division, outcome.status, outcome.built_rows, None)]
        df = create_small_df(
            spark,
            rows,
            "division string, status string, built_rows bigint, served_rows bigint",
        )
        if outcome.served is None:
            return df
        live_df = workspace.live(config.division(outcome.division)).read()
        return df.withColumn("served_rows", live_df.agg(F.count("*")).scalar())

    return union_all(
        map(summarize_outcome, run_divisions(workspace, divisions, sources, run))
    )


def publish_retained_generations(
    spark: SparkSession,
    data_dir: str,
    run: Run = EXTRACT_RUN,
    windows: Sequence[int] = (30, 60, 90, 120),
) -> DataFrame:
    """Publish once per window length, then aggregate the three retained generations by month."""
    live_table = Workspace.scratch(spark, "generations").live(ORDERS)
    for window_run, lookup_df in build_order_lookups(
        spark, data_dir, run, windows
    ).items():
        live_table.publish(lookup_df, window_run, ORDERS.min_rows)
    return (
        live_table.read_all()
        .groupBy("generation", F.trunc("order_date", "month").alias("order_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.count("carrier").alias("rows_with_carrier"),
            total("item_count").alias("item_rows"),
        )
    )


def rollback_to_previous(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Publish three nightly runs, roll back once, and return the live table, now restored to the second run."""
    workspace = Workspace.scratch(spark, "rollback")
    sources = read_raw_tables(spark, data_dir)
    for nightly_run in run.last_nights(3):
        publish_directly(workspace, ORDERS, nightly_run.visible(sources), nightly_run)
    roll_back(workspace, ORDERS)
    return workspace.live(ORDERS).read()


def live_lookup_by_name(
    spark: SparkSession,
    data_dir: str,
    run: Run = EXTRACT_RUN,
    name: str = "live_order_lookup",
) -> DataFrame:
    """Publish, stage, swap and roll back, querying the same table name with SQL from another session at each step."""
    division = replace(ORDERS, serving=replace(ORDERS.serving, table_name=name))
    workspace = Workspace.scratch(spark, "named")
    sources = read_raw_tables(spark, data_dir)
    reader = spark.newSession()
    live_table = workspace.live(division)
    previous_run = run.nights_before(1)
    metrics = []

    def record_metrics(stage: str) -> None:
        agg_exprs = f"max(date({LOADED_AT})), count(*), count(carrier), coalesce(sum(item_count), 0)"
        metrics.append((stage, *reader.sql(f"SELECT {agg_exprs} FROM {name}").first()))

    current_df = division.assemble(run.visible(sources), run)
    live_table.create_if_absent(current_df.schema)
    record_metrics("created")
    publish_directly(workspace, division, previous_run.visible(sources), previous_run)
    record_metrics("published")
    staged = live_table.stage(current_df, division.min_rows)
    record_metrics("staged")
    live_table.swap([staged], current_df.schema, run)
    record_metrics("swapped")
    roll_back(workspace, division)
    record_metrics("rolled_back")
    schema = "moment string, run_date date, row_count bigint, rows_with_carrier bigint, item_rows bigint"
    return create_small_df(spark, metrics, schema)


def swap_under_concurrent_reads(
    spark: SparkSession,
    data_dir: str,
    run: Run = EXTRACT_RUN,
    windows: Sequence[int] = (90, 7, 365),
) -> DataFrame:
    """Publish tables of very different sizes under concurrent reads, and report torn reads and swap times."""
    live_table = Workspace.scratch(spark, "read-load").live(ORDERS)
    return publish_under_read_load(
        live_table, build_order_lookups(spark, data_dir, run, windows)
    )


def blocked_build_keeps_lookup(
    spark: SparkSession,
    data_dir: str,
    run: Run = EXTRACT_RUN,
    later_date: date = date(2027, 1, 1),
) -> DataFrame:
    """Rebuild after the orders have aged out of the window, and return the lookup that the quality gate preserved."""
    workspace = Workspace.scratch(spark, "blocked")
    sources = read_raw_tables(spark, data_dir)
    build(workspace, ORDERS, sources, run)
    try:
        build(workspace, ORDERS, sources, replace(run, run_date=later_date))
        blocked = False
    except QualityError as error:
        log.warning("the build of %s was blocked: %s", later_date, error)
        blocked = True
    return workspace.lookup(ORDERS).read().withColumn("blocked", F.lit(blocked))


def dated_run_snapshots(
    spark: SparkSession,
    data_dir: str,
    run: Run = EXTRACT_RUN,
    mistaken_window_days: int = 120,
) -> DataFrame:
    """Write snapshots for two run dates, the first with the wrong window, then rerun the first and read both."""
    snapshots = Workspace.scratch(spark, "snapshots").snapshots(ORDERS)
    sources = read_raw_tables(spark, data_dir)
    previous_run = run.nights_before(1)
    for nightly_run in (
        previous_run.with_window(mistaken_window_days),
        run,
        previous_run,
    ):
        lookup_df, _ = build_validated_lookup(
            ORDERS, nightly_run.visible(sources), nightly_run
        )
        snapshots.store(nightly_run.run_date, lookup_df)
    return snapshots.read()


def reconcile_row_counts(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Reconcile current order counts with a served table that is one run behind, overall and by order date."""
    sources = read_tables(spark, data_dir, ["raw_orders"])
    previous_run = run.nights_before(1)
    workspace = Workspace.scratch(spark, "reconcile")
    tolerance = ORDERS.serving.tolerance
    served_df = refresh_domain(
        workspace, ORDERS, "orders", previous_run.visible(sources), previous_run
    )
    report_df = materialize(
        reconcile_counts(
            domains.orders(sources, run), served_df, "order_date", tolerance
        ),
        "reconciliation",
    )
    overall = report_df.filter("scope = 'all'").first()
    warn_on_mismatch(overall.expected_rows, overall.served_rows, tolerance)
    return report_df


def reconcile_served_values(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Publish through CSV shards, the lossiest export format, and reconcile the served values column by column."""
    workspace = Workspace.scratch(spark, "served-values")
    division = replace(ORDERS, serving=replace(ORDERS.serving, export_format="csv"))
    build(workspace, division, read_raw_tables(spark, data_dir), run)
    serve(workspace, division, run)
    expected_df = conform_to_serving(
        workspace.lookup(division).read(), division.serving.types
    )
    return reconcile_values(expected_df, workspace.live(division).read(), division.key)
