"""Tests for the filter, deduplication, aggregation, join and diff operators on small, easily verified inputs."""

import math
import random
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyfold.errors import UnknownColumnError
from keyfold.functions import times
from keyfold.operators import joins
from keyfold.operators import rows as row_operators
from keyfold.operators.collapse import latest_per_key, top_per_key
from keyfold.operators.diff import changed_rows
from keyfold.operators.joins import (
    HOT_KEY_ROWS_SETTING,
    enrich_by_entity_key,
    enrich_by_foreign_key,
    find_hot_keys,
)
from keyfold.session import create_small_df
from keyfold.shop import collapse
from tests.support import assert_same_rows, get_physical_plan, settings


def test_rolling_window_includes_start_and_future_dates_but_drops_nulls(spark):
    days = [date(2026, 4, 1), date(2026, 4, 2), date(2026, 7, 2), None]
    df = spark.createDataFrame([(day,) for day in days], "day date")
    assert_same_rows(
        row_operators.rolling_window(df, "day", 90, date(2026, 7, 1)),
        [(days[1],), (days[2],)],
    )


def test_rolling_window_from_max_date(spark):
    start, end = date(1999, 1, 8), date(1999, 1, 10)
    df = spark.createDataFrame(
        [(date(1999, 1, 7),), (start,), (end,), (None,)], "day date"
    )
    assert_same_rows(
        row_operators.rolling_window_from_max(df, "day", 2), [(start, end), (end, end)]
    )


def test_only_null_keys_are_dropped(spark):
    df = spark.createDataFrame(
        [("", math.nan), (None, 1.0), ("a", None)], "a string, b double"
    )
    assert_same_rows(row_operators.drop_null_keys(df, "a", "b"), [("", math.nan)])


def test_limit_adds_row_numbers_and_accepts_zero(spark):
    df = spark.range(5)
    assert_same_rows(row_operators.limit_rows(df, 2, [F.desc("id")]), [(1, 4), (2, 3)])
    empty_df = row_operators.limit_rows(df, 0, [F.desc("id")])
    assert (empty_df.columns, empty_df.count()) == (["row_no", "id"], 0)


def test_union_matches_by_name_and_keeps_duplicates(spark):
    dfs = [
        spark.sql(f"SELECT {columns}") for columns in ("1 a, 2 b", "2 b, 1 a", "3 b")
    ]
    assert_same_rows(row_operators.union_all(dfs), [(1, 2), (1, 2), (None, 3)])


def test_align_to_schema_conforms_columns_and_rejects_extras(spark):
    schema = StructType.fromDDL("a bigint, b string, c date")
    aligned_df = row_operators.align_to_schema(spark.sql("SELECT 'x' b, 1 a"), schema)
    assert aligned_df.dtypes == [("a", "bigint"), ("b", "string"), ("c", "date")]
    assert_same_rows(aligned_df, [(1, "x", None)])
    with pytest.raises(UnknownColumnError, match="note"):
        row_operators.align_to_schema(spark.sql("SELECT 1 a, 2 note"), schema)


@pytest.mark.parametrize("partitions", [1, 5])
def test_latest_row_is_independent_of_row_order(spark, partitions):
    expected, superseded = zip(
        [("real time", 1, None, None), ("real time", None, "z", 9.0)],
        [("no time", None, "a", None), ("no time", None, None, 9.0)],
        [("tie", 1, "😀", 0.0), ("tie", 1, "\ufffd", 9.0)],
        [("nan", 1, "", math.nan), ("nan", 1, "", math.inf)],
    )
    rows = random.Random(partitions).sample(expected * 2 + superseded, k=12)
    df = spark.createDataFrame(
        rows, "key string, time int, text string, amount double"
    ).repartition(partitions)
    latest_df = latest_per_key(df, ["key"], ["time"])
    assert_same_rows(latest_df, expected)
    assert_same_rows(latest_per_key(latest_df, ["key"], ["time"]), expected)


def test_latest_scan_uses_event_timestamp_not_ship_date(spark):
    older = ("O", "Swift", "T", date(2026, 1, 9), "in_transit", datetime(2026, 1, 1))
    newer = ("O", None, "T", date(2026, 1, 2), "delivered", datetime(2026, 1, 3))
    schema = """order_id string, carrier string, tracking_number string, ship_date date, delivery_status string,
        event_timestamp timestamp_ntz"""
    assert_same_rows(
        collapse.latest_scans(spark.createDataFrame([older, newer], schema)), [newer]
    )


def test_item_totals_handle_nulls_and_overflow(spark):
    lines = [
        ("mixed", "a", 2),
        ("mixed", "a", 3),
        ("mixed", None, None),
        ("unknown", None, None),
        (None, "a", 1),
    ]
    lines += (
        [("overflows", "a", 2**62)] * 2
        + [("cancels", "a", 2**62)] * 3
        + [("cancels", "b", -(2**62))] * 3
    )
    items_df = spark.createDataFrame(
        lines, "order_id string, product_id string, quantity bigint"
    )
    expected = [
        ("mixed", 3, 5, 1),
        ("unknown", 1, None, 0),
        ("overflows", 2, None, 1),
        ("cancels", 6, 0, 2),
    ]
    assert_same_rows(collapse.item_totals(items_df), expected)


def test_open_ticket_totals_exclude_only_lowercase_closed_and_null_statuses(spark):
    tickets = [
        ("O", status, day)
        for day, status in enumerate(
            ["open", "pending", "Closed", "closed", None], start=1
        )
    ]
    tickets.append(("done", "closed", 1))
    df = spark.createDataFrame(
        tickets, "order_id string, ticket_status string, created_at int"
    )
    assert_same_rows(collapse.open_ticket_totals(df), [("O", 3, 3)])


def test_top_per_key_returns_sorted_array(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", None), ("a", 3), ("a", 2), ("b", None)], "key string, size int"
    )
    top_df = top_per_key(df, "key", [F.desc("size")], 2, "largest")
    assert_same_rows(top_df, [("a", [(3,), (2,)]), ("b", [(None,)])])
    assert "Partial" in get_physical_plan(top_df)


def test_entity_join_keeps_unmatched_rows(spark):
    enriched_df = enrich_by_entity_key(
        spark.range(2), spark.sql("SELECT 1L id, 'x' value"), "id"
    )
    assert_same_rows(enriched_df, [(0, None), (1, "x")])


@pytest.mark.parametrize("how", ["left", "inner"])
def test_foreign_key_join_matches_plain_join(spark, either_size, how):
    keys = (
        ["hot"] * 60 + [None] * 20 + ["hot and unknown"] * 20 + ["", "cold", "unknown"]
    )
    left_df = spark.createDataFrame(
        list(enumerate(keys)) + [(0, "hot")], "id int, key string"
    )
    right_rows = [("hot", 1), ("", 2), ("cold", None), (None, 3), ("unused", 4)]
    right_df = create_small_df(spark, right_rows, "key string, value int")
    expected_df = left_df.join(right_df, "key", how).select("id", "key", "value")
    assert_same_rows(
        enrich_by_foreign_key(left_df, right_df, ["key"], "id", how), expected_df
    )


@pytest.mark.parametrize("hot_key", ["0L", "NULL"])
def test_hot_key_is_distributed_across_partitions(spark, as_if_large, hot_key):
    left_df = spark.range(30_000).withColumn(
        "key", F.expr(f"if(id < 15000, {hot_key}, id)")
    )
    right_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    with settings(
        spark,
        {
            HOT_KEY_ROWS_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        joined_df = enrich_by_foreign_key(left_df, right_df, ["key"], "id").withColumn(
            "task", F.spark_partition_id()
        )
        rows_per_partition = Counter(row.task for row in joined_df.collect())
    assert rows_per_partition.total() == 30_000
    assert max(rows_per_partition.values()) < 1.5 * 30_000 / 8


def test_diff_is_null_safe_and_nan_safe(spark):
    schema = "key string, text string, amount double, stamp int"
    old_rows = [
        ("same", None, math.nan, 1),
        ("edited", None, 1.0, 1),
        ("gone", None, None, 1),
    ]
    new_rows = [
        ("same", None, math.nan, 2),
        ("edited", "", None, 2),
        ("new", None, None, 2),
    ]
    old_df = spark.createDataFrame(old_rows, schema)
    new_df = spark.createDataFrame(new_rows, schema)
    diff_df = changed_rows(old_df, new_df, "key", ignore=["stamp"]).select(
        "key", "change_kind", "changed_columns"
    )
    assert_same_rows(
        diff_df,
        [
            ("edited", "changed", "text,amount"),
            ("gone", "removed", None),
            ("new", "added", None),
        ],
    )
    assert changed_rows(new_df, new_df, "key").isEmpty()


def test_time_arithmetic_ignores_session_time_zone(spark):
    # Daylight saving time starts on this date in this zone, so clocks skip from 02:00 to 03:00.
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = spark.sql(
            "SELECT TIMESTAMP_NTZ '2026-03-08 01:59:59.999999' a, TIMESTAMP_NTZ '2026-03-08 02:30' b"
        )
        result_df = df.select(
            times.run_date_at("a"),
            times.run_date_at("b"),
            times.truncate_to_hour("b"),
            times.seconds_between("b", "a"),
        )
        assert_same_rows(
            result_df,
            [
                (
                    date(2026, 3, 7),
                    date(2026, 3, 8),
                    datetime(2026, 3, 8, 2),
                    -1800.000001,
                )
            ],
        )


def test_all_hot_keys_are_split_regardless_of_count_or_size(spark, as_if_large):
    df = spark.range(45_000).selectExpr("if(id < 15000, -1, id % 5000) AS key")
    assert dict(find_hot_keys(df, ["key"]).collect()) == {-1: 5000} | dict.fromkeys(
        range(5000), 2
    )


def test_hot_key_threshold_scales_with_table_size(spark, as_if_large):
    df = spark.range(32_000).selectExpr("if(id < 8000, -1, id % 4000) AS key")
    assert dict(find_hot_keys(df, ["key"], finest_share=1 / 64).collect()) == {-1: 16}


def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    df = spark.range(5000)
    keys_df = spark.range(0, 5000, 10)
    assert joins.bloom_prefilter(df, keys_df, ["id"]).count() < 600
    assert keys_df.subtract(
        joins.bloom_prefilter(df, keys_df.selectExpr("int(id) AS id"), ["id"])
    ).isEmpty()
    for limit_name, value in [
        ("MAX_SIEVE_WORDS", 1000),
        ("MAX_SIEVE_WORDS", 3),
        ("MAX_SIEVED_KEYS", 3),
    ]:
        monkeypatch.setattr(joins, limit_name, value)
        assert keys_df.subtract(joins.bloom_prefilter(df, keys_df, ["id"])).isEmpty()


def test_bucketed_join_with_skewed_keys_has_no_false_matches(spark, as_if_large):
    left_df = spark.range(40).selectExpr(
        "id", "CASE WHEN id < 20 THEN id % 3 WHEN id < 35 THEN id END AS key"
    )
    keys_df = (
        spark.range(1, 30)
        .union(spark.range(2, 25, 20))
        .union(left_df.select(F.hash("id")))
    )
    right_df = keys_df.selectExpr("id AS key", "nullif(id, 1) AS value")
    expected_df = left_df.join(right_df, "key", "left").select("id", "key", "value")
    assert_same_rows(
        joins.enrich_from_buckets(left_df, right_df, "key", "id", skewed_like=left_df),
        expected_df,
    )
