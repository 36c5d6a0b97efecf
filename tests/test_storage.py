"""Tests for read visibility and on-disk state of versioned, snapshot and batched tables."""

import random
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from keyfold import tally
from keyfold.errors import ConfigError, QualityError, StateError
from keyfold.session import run_concurrently, scratch_folder, create_small_df
from keyfold.storage import batched, files
from keyfold.storage.batched import BatchedTable, UpsertTable
from keyfold.storage.progress import ProgressTracker
from keyfold.storage.snapshots import DatedSnapshots
from keyfold.storage.versioned import VersionedTable
from tests.support import assert_same_rows, get_physical_plan, count_shuffled_rows


def test_replace_overwrites_rows_without_affecting_existing_readers(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    previous_df = table.read()
    assert table.replace(spark.range(5), note="second").rows == 5
    assert (previous_df.count(), table.read().count(), table.current().facts) == (
        3,
        5,
        {"note": "second"},
    )


def test_failed_write_preserves_table_and_leaves_no_partial_output(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9, numPartitions=1).selectExpr(
                "if(id = 7, raise_error('lost'), id) AS id"
            )
        )
    assert table.read().count() == 3
    assert len(list(tmp_path.glob("v*"))) == 1


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(StateError):
        VersionedTable(spark, str(tmp_path)).read()


def test_cleanup_deletes_only_expired_folders_from_current_run(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), keep=0)
    previous_run_path = table.path_of(table.replace(spark.range(1)).parts[0])
    monkeypatch.setattr(files, "_made_in_this_run", set())
    current_run_path = table.path_of(table.replace(spark.range(2)).parts[0])
    table.replace(spark.range(3))
    uncommitted_path = table.path_of(table.write_part(spark.range(4)))

    assert files.exists(spark, previous_run_path) and files.exists(
        spark, uncommitted_path
    )
    assert not files.exists(spark, current_run_path)
    assert table.expired_folders() == [previous_run_path]


def test_write_record_rejects_overwrite(spark, tmp_path):
    files.write_record(spark, f"{tmp_path}/record.json", {"text": "é😀"})
    with pytest.raises(StateError):
        files.write_record(spark, f"{tmp_path}/record.json", {})
    assert files.read_record(spark, f"{tmp_path}/record.json") == {"text": "é😀"}


def test_bucketed_tables_join_without_shuffle_and_leave_no_catalog_entry(
    spark, tmp_path, as_if_large
):
    table = VersionedTable(spark, f"{tmp_path}/pat's table")
    df = spark.range(100)
    parts = [table.write_buckets(df, ["id"], 8) for _ in range(2)]
    left_df, right_df = (table.read_in_buckets(part, df.schema) for part in parts)
    assert "Exchange" not in get_physical_plan(left_df.join(right_df, "id"))
    assert left_df.join(right_df, "id").count() == parts[0].rows == 100
    assert spark.catalog.listTables(pattern="keyfold_*") == []


def test_snapshot_overwrites_only_its_own_date_even_when_empty(spark, tmp_path):
    snapshots = DatedSnapshots(spark, str(tmp_path))
    first_date = date(2026, 6, 30)
    second_date = date(2026, 7, 1)
    snapshots.store(first_date, spark.range(5))
    snapshots.store(second_date, spark.range(1))
    original_files = snapshots.read_day(second_date).inputFiles()
    snapshots.store(first_date, spark.range(0))
    assert_same_rows(snapshots.read(), [(second_date, 0)])
    assert snapshots.read_day(second_date).inputFiles() == original_files
    with pytest.raises(StateError):
        snapshots.read_day(date(2026, 1, 1))


def test_completed_step_is_not_rerun(spark, tmp_path):
    assert ProgressTracker(spark, str(tmp_path)).once("count", lambda: {"rows": 1}) == {
        "rows": 1
    }
    assert ProgressTracker(spark, str(tmp_path)).once("count", lambda: {"rows": 2}) == {
        "rows": 1
    }


def test_batches_apply_exactly_once_across_replays_and_compaction(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = BatchedTable(spark, str(tmp_path), ["id"], sum_by_id, max_parts=3)
    for batch_id in (0, 1, 1, 2, 0, 3, 4, 5, 5):
        table.add(spark.range(2).selectExpr("id", "1L AS n"), batch_id)
    assert_same_rows(table.read(), [(0, 6), (1, 6)])
    assert len(table.table.current().parts) <= 3


def test_compaction_does_not_rewrite_large_existing_part(spark, tmp_path):
    table = BatchedTable(spark, str(tmp_path), max_parts=3)
    table.add(spark.range(1000), 0)
    large_part = table.table.current().parts[0]
    for batch_id in range(1, 5):
        table.add(spark.range(1), batch_id)
    assert table.table.current().parts[0] == large_part
    assert table.read().count() == 1004


def test_rejected_batch_is_not_committed(spark, tmp_path):
    def reject_batch(df):
        raise QualityError(f"{df.count()} rows")

    table = BatchedTable(spark, str(tmp_path))
    table.add(spark.range(2), 0)
    with pytest.raises(QualityError, match="3 rows"):
        table.add(spark.range(3), 1, check=reject_batch)
    assert table.read().count() == 2 and not table.has(1)


def test_upserts_and_deletes_match_dict_model(spark, tmp_path, either_size):
    rng, table, model = (
        random.Random(4),
        UpsertTable(spark, str(tmp_path), ["key"], max_parts=3),
        {},
    )
    for batch_id, size in enumerate([30, 3, 0, 3, 3, 20, 20, 3]):
        changes = [
            (key, rng.choice([None, batch_id]), rng.random() < 0.4)
            for key in rng.sample(range(30), size)
        ]
        table.upsert(
            create_small_df(spark, changes, "key int, value int, gone boolean"),
            batch_id,
            delete="gone",
        )
        model |= {key: (value, is_deleted) for key, value, is_deleted in changes}
        expected = [
            (key, value) for key, (value, is_deleted) in model.items() if not is_deleted
        ]
        assert_same_rows(table.read(), expected)
    keys_df = spark.range(15).selectExpr("int(id) AS key")
    assert_same_rows(table.read_for(keys_df), [row for row in expected if row[0] < 15])


def test_key_lookup_cost_is_independent_of_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batched, "ROWS_PER_FILE", 100)
    keys_df = spark.range(-1, 500, 200, numPartitions=1)
    costs = []
    for size in (500, 5000):
        table = UpsertTable(spark, f"{tmp_path}/{size}", ["id"])
        table.upsert(spark.range(size), 0)
        table.upsert(spark.range(-1, 1), 1)
        matched_df = table.read_for(keys_df)
        costs.append((count_shuffled_rows(matched_df), len(matched_df.inputFiles())))
        assert_same_rows(matched_df, keys_df)
    assert costs[0] == costs[1] and costs[0][0] == 3


def test_key_prefix_lookup_finds_rows_across_files(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(batched, "ROWS_PER_FILE", 7)
    table = BatchedTable(spark, str(tmp_path), ["owner", "id"])
    df = spark.range(90).selectExpr("id DIV 30 owner", "id")
    table.add(df, 0)
    assert_same_rows(
        table.read_for(spark.sql("SELECT 1L AS owner")), df.filter("owner = 1")
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = scratch_folder(spark, "job")
    second_path = scratch_folder(spark, "job")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path and first_path.startswith(
        files.absolute(spark, checkpoint_dir)
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "job")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_observed_metrics_are_recomputed_when_spark_does_not_report_them(
    spark, monkeypatch
):
    monkeypatch.setattr(tally, "METRICS_WAIT_SECONDS", 0.1)
    metrics = tally.ObservedMetrics(spark.range(5), total=F.sum("id"))
    assert metrics.result() == {"total": 10}
    metrics.rows.collect()
    assert metrics.result() == {"total": 10}


def test_non_broadcast_key_lookup_avoids_full_table_shuffle(
    spark, tmp_path, as_if_large
):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(20_000).withColumn("value", -F.col("id")), 0)
    matched_df = table.read_for(spark.range(0, 20_000, 100))
    assert count_shuffled_rows(matched_df) < 2_000
    assert_same_rows(matched_df, [(key, -key) for key in range(0, 20_000, 100)])
