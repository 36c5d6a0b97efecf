"""Tests that incremental maintenance matches a full refresh, including after failures and retries."""

import threading
from dataclasses import replace

import pytest

from keyfold.errors import QualityError
from keyfold.incremental.domain import StoredDomain
from keyfold.incremental.lookup import IncrementalLookup
from keyfold.incremental.merge import ChangeFeedTable, upsert_latest
from keyfold.jobs.common import EXTRACT_RUN, ORDERS
from keyfold.jobs.shared_sql import ITEMS_SQL, landed_sql, lookup_sql
from keyfold.operators.rows import filter_by_landing_time
from keyfold.session import cached, map_concurrently, create_small_df
from keyfold.shop.mergeable import ORDER_DOMAINS
from keyfold.storage import batched
from keyfold.storage.batched import UpsertTable
from tests.support import assert_matches_sql, assert_same_rows, count_shuffled_rows

FIRST, SECOND, THIRD = EXTRACT_RUN.last_nights(3)


def _assert_equals_full_refresh(
    lookup: IncrementalLookup, run, source_dir: str
) -> None:
    run_date = run.run_date.isoformat()
    refresh_sql = lookup_sql(
        run_date, run.window_days, lambda name: landed_sql(name, run_date)
    )
    assert_matches_sql(
        lookup.read().drop("_loaded_at"),
        f"SELECT * EXCLUDE (_loaded_at) FROM ({refresh_sql})",
        source_dir,
    )


def test_rerun_after_partial_failure_is_idempotent(
    spark, tmp_path, sources, awkward_dir
):
    def open_lookup() -> IncrementalLookup:
        return IncrementalLookup(spark, str(tmp_path), ORDERS, ORDER_DOMAINS)

    open_lookup().advance_to(FIRST, sources)
    with pytest.raises(KeyError):
        open_lookup().advance_to(
            SECOND,
            {name: df for name, df in sources.items() if name != "raw_customers"},
        )
    _assert_equals_full_refresh(open_lookup(), FIRST, awkward_dir)

    open_lookup().advance_to(THIRD, sources)
    rows_before_rerun = open_lookup().read().collect()
    open_lookup().advance_to(THIRD, sources)
    assert_same_rows(open_lookup().read(), rows_before_rerun)
    _assert_equals_full_refresh(open_lookup(), THIRD, awkward_dir)


def test_distinct_product_count_recovers_from_failed_aggregation(
    spark, tmp_path, sources, awkward_dir, either_size
):
    def failing_reduce(*args):
        raise OSError("storage is unreachable")

    rules = ORDER_DOMAINS["order_items"]
    items_df = sources["raw_order_items"]
    domain = StoredDomain(spark, str(tmp_path), "order_id", rules)
    domain.take_in(filter_by_landing_time(items_df, None, FIRST.loaded_at), 1)
    with pytest.raises(OSError):
        failing_domain = StoredDomain(
            spark, str(tmp_path), "order_id", replace(rules, reduce=failing_reduce)
        )
        failing_domain.take_in(
            filter_by_landing_time(items_df, FIRST.loaded_at, SECOND.loaded_at), 2
        )
    domain.take_in(filter_by_landing_time(items_df, FIRST.loaded_at, None), 3)
    assert_matches_sql(domain.read().drop("last_landed_at"), ITEMS_SQL, awkward_dir)


def test_quality_failure_blocks_publish_and_next_run_catches_up(
    spark, tmp_path, sources, awkward_dir
):
    lookup = IncrementalLookup(spark, str(tmp_path), ORDERS, ORDER_DOMAINS)
    lookup.advance_to(FIRST, sources)
    strict_lookup = IncrementalLookup(
        spark, str(tmp_path), replace(ORDERS, min_rows=999), ORDER_DOMAINS
    )
    with pytest.raises(QualityError):
        strict_lookup.advance_to(SECOND, sources)
    _assert_equals_full_refresh(lookup, FIRST, awkward_dir)
    lookup.advance_to(THIRD, sources)
    _assert_equals_full_refresh(lookup, THIRD, awkward_dir)


def test_matches_full_refresh_when_window_shrinks_and_grows(
    spark, tmp_path, sources, awkward_dir, monkeypatch
):
    monkeypatch.setattr(batched, "ROWS_PER_FILE", 10)
    lookup = IncrementalLookup(spark, str(tmp_path), ORDERS, ORDER_DOMAINS)
    for run in (FIRST, SECOND.with_window(7), THIRD.with_window(400)):
        lookup.advance_to(run, sources)
        _assert_equals_full_refresh(lookup, run, awkward_dir)
        assert lookup.lookup.facts()["row_count"] == lookup.read().count()


def test_batch_shuffle_size_is_independent_of_stored_table_size(
    spark, tmp_path, sources, monkeypatch
):
    def generate_sources(row_count: int, day: str) -> dict:
        def build_expr(name: str, dtype: str) -> str:
            return f"CAST({repr(day) if dtype in ('date', 'timestamp_ntz') else 'id'} AS {dtype}) AS {name}"

        ids_df = spark.range(row_count, numPartitions=1)
        return {
            table: ids_df.selectExpr(*(build_expr(*col) for col in df.dtypes))
            for table, df in sources.items()
        }

    def measure_and_cache(df):
        thread_state.cost += count_shuffled_rows(df)
        return cached(df)

    def measure_shuffle(stored_rows: int) -> int:
        lookup, thread_state.cost = (
            IncrementalLookup(
                spark, f"{tmp_path}/{stored_rows}", ORDERS, ORDER_DOMAINS
            ),
            0,
        )
        lookup.advance(generate_sources(stored_rows, "2026-06-01"), THIRD, 0)
        lookup.advance(generate_sources(5, "2026-06-02"), THIRD, 1)
        return thread_state.cost

    thread_state = threading.local()
    monkeypatch.setattr("keyfold.incremental.lookup.cached", measure_and_cache)
    shuffled_rows = map_concurrently(spark, measure_shuffle, (500, 5000))
    assert 0 < shuffled_rows[500] == shuffled_rows[5000] < 200


def test_upsert_writes_only_new_keys_and_superseding_versions(spark, tmp_path):
    schema = "id string, name string, time int"
    table = UpsertTable(spark, str(tmp_path), ["id"])
    stored = [
        ("late", "b", 5),
        ("tie", "a", 5),
        ("repeat", None, None),
        ("timeless", "z", None),
    ]
    table.upsert(
        create_small_df(
            spark, [(*row, "kept") for row in stored], f"{schema}, merge_action string"
        ),
        0,
    )
    batch = [
        ("late", "z", 4),
        ("tie", "b", 5),
        ("repeat", None, None),
        ("timeless", None, 1),
    ]
    batch += [("new", None, None), (None, "x", 9)]
    for batch_id in (1, 2):
        upsert_latest(table, create_small_df(spark, batch, schema), ["time"], batch_id)
    assert_same_rows(
        table.read(),
        [
            ("late", "b", 5, "kept"),
            ("tie", "b", 5, "updated"),
            ("repeat", None, None, "kept"),
            ("timeless", None, 1, "updated"),
            ("new", None, None, "inserted"),
        ],
    )
    assert [part.rows for part in table.table.current().parts] == [4, 3]


def test_out_of_order_changes_do_not_undo_newer_writes_or_deletes(spark, tmp_path):
    table = ChangeFeedTable(spark, str(tmp_path), "id", ["value"])
    table.start_from(
        create_small_df(
            spark,
            [("untouched", 1), ("deleted", 1), ("nulled", 1)],
            "id string, value int",
        )
    )
    newer = [
        (9, "delete", "deleted", None),
        (8, "update", "nulled", None),
        (7, "insert", "back", 3),
    ]
    older = [
        (1, "insert", "deleted", 2),
        (2, "update", "nulled", 2),
        (3, "delete", "back", None),
    ]
    older += [(4, "Delete", "untouched", 2)]
    for changes in (newer, older, newer):
        table.apply(
            create_small_df(
                spark,
                changes,
                "change_id bigint, change_type string, id string, value int",
            )
        )
    assert_same_rows(
        table.read(), [("untouched", 1, None), ("nulled", None, 8), ("back", 3, 7)]
    )
