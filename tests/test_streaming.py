"""Tests that streaming results match batch results despite out-of-order rows, restarts and replays."""

import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from keyfold import Paths
from keyfold.jobs import shared_sql as sql
from keyfold.jobs.common import EXTRACT_RUN, ORDERS, SHOP
from keyfold.jobs.loads_sql import REJECTED_LINES_SQL, loaded_rows_sql
from keyfold.operators.rows import union_all
from keyfold.session import create_small_df
from keyfold.streaming.catalog import STREAMS, StreamSetup
from keyfold.streaming.domains import OpenTickets
from keyfold.streaming.requests import RequestAnswers
from keyfold.streaming.table import STATE_STORE_DEFAULTS, deduplicate_stream
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    settings,
    count_shuffled_rows,
)

NUM_BATCHES = 3


@pytest.fixture
def follow(spark, tmp_path, awkward_dir):
    """Yield a runner that streams the edge-case tables out of order, restarting for each batch and replaying one."""
    landing_dir = tmp_path / "landing"
    root = tmp_path / "table"
    setup = StreamSetup(
        spark,
        replace(SHOP, paths=Paths.under(str(tmp_path))),
        EXTRACT_RUN,
        str(landing_dir),
        str(root),
    )

    def write_batch(batch_id: int, full_load_tables: tuple[str, ...]) -> None:
        for path in Path(awkward_dir).iterdir():
            arrow_table = pq.read_table(path)
            permutation = random.Random(5).sample(
                range(arrow_table.num_rows), arrow_table.num_rows
            )
            batch = (
                arrow_table
                if path.stem in full_load_tables
                else arrow_table.take(permutation[batch_id::NUM_BATCHES])
            )
            (landing_dir / path.name).mkdir(parents=True, exist_ok=True)
            pq.write_table(batch, landing_dir / path.name / f"{batch_id}.parquet")

    def run_stream(name: str, full_load_tables: tuple[str, ...] = ()):
        for batch_id in range(NUM_BATCHES):
            write_batch(batch_id, full_load_tables)
            table, stream = STREAMS[name](setup)
            table.catch_up(stream)
            if batch_id == 1:
                # Simulate a crash after the batch is written but before Spark commits it to the checkpoint.
                for commit_file in (root / "checkpoint" / "commits").glob("*1*"):
                    commit_file.unlink()
        return table

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run_stream


def test_shipment_status(follow, awkward_dir, spark):
    expected = f"""
        SELECT order_id, carrier, tracking_number, ship_date, delivery_status, event_timestamp,
               (SELECT count(*) FROM raw_shipment_events e WHERE e.order_id = s.order_id) AS scan_count
        FROM ({sql.SCANS_SQL}) s"""
    assert_matches_sql(follow("shipment_status").read(), expected, awkward_dir)
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_DEFAULTS)


def test_order_item_totals(follow, awkward_dir):
    expected = f"""
        SELECT *, (SELECT max(landed_at) FROM raw_order_items i WHERE i.order_id = t.order_id) AS last_landed_at
        FROM ({sql.ITEMS_SQL}) t"""
    assert_matches_sql(follow("order_item_totals").read(), expected, awkward_dir)


def test_stream_deduplication_does_not_use_processing_time(spark):
    deduplicated_df = deduplicate_stream(
        spark.readStream.format("rate").load().select("value")
    )
    assert (
        "current_timestamp"
        not in deduplicated_df._jdf.queryExecution().analyzed().toString()
    )


def test_open_tickets(follow, awkward_dir):
    assert_matches_sql(
        follow("open_tickets").read(),
        sql.support_sql(f"({sql.tickets_sql()})"),
        awkward_dir,
    )


def test_ticket_batch_shuffle_size_is_independent_of_table_size(
    spark, tmp_path, monkeypatch
):
    def make_tickets(row_count: int, status: str):
        timestamp_exprs = [
            f"TIMESTAMP_NTZ '2026-06-01' AS {name}"
            for name in ("created_at", "landed_at")
        ]
        id_exprs = ["id AS ticket_id", "id DIV 4 AS order_id", "0 AS customer_id"]
        return spark.range(row_count, numPartitions=1).selectExpr(
            *id_exprs, f"'{status}' AS ticket_status", *timestamp_exprs
        )

    costs = []
    for table_size in (400, 4000):
        table = OpenTickets(spark, f"{tmp_path}/{table_size}")
        table.apply(make_tickets(table_size, "open"), 0)
        monkeypatch.setattr(
            table.table,
            "upsert",
            lambda df, *args: costs.append(count_shuffled_rows(df)),
        )
        table.apply(make_tickets(6, "closed"), 1)
    assert costs[0] == costs[1] < 30


def test_order_changes(follow, awkward_dir):
    expected = f"""
        SELECT order_id, customer_id, order_date, order_status, total_amount, customer_name, loyalty_tier,
               change_id AS last_change_id
        FROM ({sql.LATEST_CHANGES_SQL}) LEFT JOIN ({sql.PROFILES_SQL}) USING (customer_id)
        WHERE change_type <> 'delete'"""
    assert_matches_sql(
        follow("order_changes", full_load_tables=("raw_customers",)).read(),
        expected,
        awkward_dir,
    )


def test_order_lookup(follow, awkward_dir):
    expected = f"SELECT * EXCLUDE (_loaded_at) FROM ({sql.LOOKUP_SQL})"
    assert_matches_sql(follow("order_lookup").read(), expected, awkward_dir)


def test_csv_landing(follow, awkward_dir):
    landing = follow("csv_landing")
    for source in SHOP.sources:
        assert_matches_sql(
            landing.read(source.name),
            loaded_rows_sql(source.name, "line_id, file_name,"),
            awkward_dir,
        )
    assert_matches_sql(
        union_all(table.read() for table in landing.quarantines.values()),
        REJECTED_LINES_SQL,
        awkward_dir,
    )


def test_running_stream_uses_new_generation_and_preserves_earlier_responses(
    spark, workspace, tmp_path
):
    live = workspace.live(ORDERS)
    landing_dir = tmp_path / "landing"
    schema = "request_id bigint, order_id string"
    landing_dir.mkdir()
    responses = RequestAnswers(spark, f"{tmp_path}/table", live, ["order_status"])
    query = responses.start(spark.readStream.schema(schema).parquet(str(landing_dir)))
    old_run, new_run = EXTRACT_RUN.last_nights(2)
    try:
        for run, orders, requests in [
            (old_run, [("a", "placed")], [(1, "a"), (1, "a"), (2, "b"), (3, None)]),
            (
                new_run,
                [("a", "paid"), ("b", None)],
                [(2, "b"), (4, "a"), (5, "b"), (6, "A")],
            ),
        ]:
            live.publish(
                create_small_df(spark, orders, "order_id string, order_status string"),
                run,
            )
            create_small_df(spark, requests, schema).write.parquet(
                str(landing_dir), "append"
            )
            # Call twice: the first call may return based on a file listing that started before the write.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        responses.read(),
        [
            (1, "a", old_run.run_date, True, "placed"),
            (2, "b", old_run.run_date, False, None),
            (4, "a", new_run.run_date, True, "paid"),
            (5, "b", new_run.run_date, True, None),
            (6, "A", new_run.run_date, False, None),
        ],
    )
