"""End-to-end CLI tests, from CSV ingestion to lookup, using synthetic shop data."""

import json
from pathlib import Path

import pytest

from keyfold.cli import main
from keyfold.jobs.catalog import JOBS
from keyfold.storage import files

INPUT_BATCH = {
    "orders": "".join(
        f"O-{i},C-{i % 2},2026-06-{10 + i},paid,1.005\n" for i in range(12)
    ),
    "customers": 'C-1,"Example, Pat",pat@example.test,gold,2025-01-01,2025-01-01 00:00:00\n',
    "order_items": "O-1,P-1,2\nO-1,P-1,3\nO-1,P-2,three\n",
    "shipment_events": "O-1,Swift,T1,2026-06-12,delivered,2026-06-13 08:00:00\n",
    "support_tickets": "T-1,O-1,C-1,closed,2026-06-14 09:00:00\n",
}


@pytest.fixture
def keyfold(spark, tmp_path, capsys):
    (tmp_path / "csv").mkdir()
    for name, text in INPUT_BATCH.items():
        (tmp_path / "csv" / f"{name}.csv").write_text(text)

    def run_cli(command: str, *args: str, status: int = 0) -> str:
        assert (
            main([command, "--root", str(tmp_path), "--run-date", "2026-07-01", *args])
            == status
        )
        output = capsys.readouterr()
        return output.err if status else output.out

    return run_cli


def test_lookup_is_unchanged_after_rerun_on_split_files_and_blocked_run(
    keyfold, tmp_path
):
    assert "orders: built 12 rows, serving 12" in keyfold("run")
    order = json.loads(keyfold("lookup", "O-1"))
    assert (order["customer_name"], order["total_amount"], order["total_quantity"]) == (
        "Example, Pat",
        1.01,
        5,
    )
    assert (order["open_ticket_count"], order["_loaded_at"]) == (
        None,
        "2026-07-01 02:00:00",
    )
    assert len(keyfold("lookup", "C-1", "--by", "customer_id").splitlines()) == 6
    assert "no row has order_id = 'o-1'" in keyfold("lookup", "o-1", status=1)
    assert "no column colour" in keyfold("lookup", "red", "--by", "colour", status=1)

    (tmp_path / "csv" / "order_items").mkdir()
    for i, line in enumerate(reversed(INPUT_BATCH["order_items"].splitlines())):
        (tmp_path / "csv" / "order_items" / f"{i}.csv").write_text(line)
    keyfold("run")
    assert len(keyfold("generations").splitlines()) == 2
    assert "fewer than min_rows" in keyfold("run", "--run-date", "2027-01-01", status=1)
    assert json.loads(keyfold("lookup", "O-1")) == order


def test_run_fails_on_missing_source(keyfold, tmp_path):
    (tmp_path / "csv" / "customers.csv").unlink()
    assert "source customers is missing" in keyfold("run", status=1)


def test_phases_rollback_and_retention_with_database(keyfold, tmp_path, monkeypatch):
    (tmp_path / "database.toml").write_text(
        f"serving.database_url = 'sqlite:{tmp_path}/serving.db'"
    )
    config = ("--config", "shop", "--config", str(tmp_path / "database.toml"))
    assert "raw_order_items" in keyfold("load")
    assert "preflight has not passed" in keyfold("build", status=1)
    for phase in ("preflight", "build", "serve"):
        keyfold(phase, *config)
    assert keyfold("lookup", "O-1", *config) == keyfold("lookup", "O-1")
    assert "no row has" in keyfold("lookup", "O-1' OR 1 = 1 --", *config, status=1)
    keyfold("refresh", "--run-date", "2026-07-02", *config)
    assert (
        keyfold("generations")
        == "live\t2026-07-02-90d\t12 rows\nold\t2026-07-01-90d\t12 rows\n"
    )
    assert "2026-07-01-90d is live again" in keyfold("rollback", *config)
    assert "no old generation" in keyfold("rollback", *config, status=1)

    monkeypatch.setattr(files, "_made_in_this_run", set())
    for _ in range(2):
        keyfold("load")
    tables = sorted(
        str(Path(path).parent.relative_to(tmp_path))
        for path in keyfold("expired").splitlines()
    )
    first_load = [f"warehouse/raw/tables/raw_{name}" for name in INPUT_BATCH] + [
        "warehouse/raw/quarantine/order_items"
    ]
    assert tables == sorted([*first_load, "serving/orders"])


def test_lists_jobs_and_writes_job_output(spark, keyfold, awkward_dir, tmp_path):
    assert len(keyfold("jobs").splitlines()) == len(JOBS)
    output = f"{tmp_path}/report"
    keyfold(
        "job",
        "driving_rows_backfill",
        "--tables",
        awkward_dir,
        "--output",
        output,
        "--run-date",
        "2026-01-04",
    )
    assert spark.read.parquet(output).count() == 4
    assert "table raw_orders is missing" in keyfold(
        "job", "domain_orders", "--tables", output, status=1
    )


def test_merge_and_stream_write_target_tables(
    spark, keyfold, sources, awkward_dir, tmp_path
):
    keyfold(
        "merge", "--tables", awkward_dir, "--into", f"{tmp_path}/merged", "--publish"
    )
    assert json.loads(keyfold("lookup", "O-1"))["order_date"] == "2026-07-21"
    sources["raw_support_tickets"].write.parquet(
        f"{tmp_path}/landing/raw_support_tickets.parquet"
    )
    keyfold(
        "stream",
        "open_tickets",
        "--tables",
        f"{tmp_path}/landing",
        "--into",
        f"{tmp_path}/streamed",
    )
    assert list(tmp_path.glob("streamed/orders/v*"))
