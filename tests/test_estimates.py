"""Tests that estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyfold.insights.sketches import find_hot_keys, estimate_shard_boundaries
from keyfold.jobs import estimates
from keyfold.jobs.common import EVENT_TIME_COLUMNS
from keyfold.jobs.shared_sql import ORDERS_SQL
from keyfold.serving.key_filter import KeyFilter
from tests.support import assert_same_rows, fetch_sql_rows


@pytest.fixture(params=["large_data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _get_live_keys(data_dir: str) -> list[str]:
    return sorted(row[0] for row in fetch_sql_rows(ORDERS_SQL, data_dir))


def _assert_even_shards(boundaries, keys: list[str], num_shards: int = 16) -> None:
    boundaries = sorted(boundaries.collect())
    assert [row.boundary_no for row in boundaries] == list(
        range(1, num_shards) if keys else []
    )
    assert [row.upper_key for row in boundaries] == sorted(
        row.upper_key for row in boundaries
    )
    for boundary_no, upper_key in boundaries:
        rank = bisect_right(keys, upper_key)
        assert keys[rank - 1] == upper_key
        assert abs(rank - len(keys) * boundary_no / num_shards) <= 0.01 * len(keys) + 1


def test_rolling_key_counts(spark, folder):
    exact = fetch_sql_rows(
        """SELECT day::DATE, count(order_date), count(DISTINCT order_id), count(DISTINCT customer_id)
           FROM generate_series(DATE '2026-04-01', DATE '2026-07-01', INTERVAL 1 DAY) days(day)
           LEFT JOIN raw_orders ON order_date BETWEEN day::DATE - 90 AND day GROUP BY 1 ORDER BY 1""",
        folder,
    )
    estimated = sorted(estimates.approx_rolling_key_counts(spark, folder).collect())
    for estimate, expected in zip(estimated, exact, strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_shard_boundaries(spark, folder):
    _assert_even_shards(
        estimates.approx_shard_boundaries(spark, folder), _get_live_keys(folder)
    )


@pytest.mark.parametrize("key_count", [0, 1, 5, 400_000])
def test_shard_boundaries_with_hot_key_across_cardinalities(spark, key_count):
    df = spark.range(2 * key_count).select(
        F.expr(f"string(if(id < {key_count}, id, 0)) AS key")
    )
    _assert_even_shards(
        estimate_shard_boundaries(df, "key", 16), sorted(map(str, range(key_count)))
    )


def test_hot_keys(spark, folder):
    expected = []
    for table, columns in estimates.MONITORED_KEYS.items():
        for column in columns:
            counts = Counter(
                key
                for (key,) in fetch_sql_rows(f"SELECT {column} FROM {table}", folder)
                if key is not None
            )
            threshold = counts.total() / 100
            expected += [
                (table, column, key, count)
                for key, count in counts.items()
                if count >= threshold
            ]
    assert_same_rows(estimates.approx_hot_keys(spark, folder), expected)


def test_finds_hot_keys_at_threshold_regardless_of_row_distribution(spark):
    key_expr = """CASE WHEN id < 1000 THEN 'first' WHEN id >= 99000 THEN '' WHEN pmod(id, 98) = 0 THEN 'thin'
        ELSE string(id) END"""
    df = spark.range(300_000, numPartitions=7).select(
        F.expr(f"if(id < 100000, {key_expr}, NULL) AS key")
    )
    assert_same_rows(
        find_hot_keys(df, "key", 0.01), [("first", 1000), ("", 1000), ("thin", 1000)]
    )


def test_landing_delay_quantiles(spark, folder):
    quantiles = estimates.approx_landing_delay_quantiles(spark, folder).collect()
    assert len(quantiles) == 9
    for table, time_col in EVENT_TIME_COLUMNS.items():
        query = f"SELECT epoch_us(landed_at) - epoch_us({time_col}) FROM {table} WHERE {time_col} NOTNULL ORDER BY 1"
        delays = [micros / 1e6 for (micros,) in fetch_sql_rows(query, folder)]
        for row in (row for row in quantiles if row.table_name == table):
            min_rank = bisect_left(delays, row.delay_seconds) + 1
            max_rank = bisect_right(delays, row.delay_seconds)
            tolerance = 0.001 * len(delays) + 1
            assert row.measured_rows == len(delays) and min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= len(delays) * row.pct / 100
                <= max_rank + tolerance
            )


def test_live_key_filter(spark, folder):
    live_keys = set(_get_live_keys(folder))
    results = estimates.approx_live_key_filter(spark, folder).collect()
    query = "SELECT order_id, count(DISTINCT request_id) FROM lookup_requests WHERE order_id NOTNULL GROUP BY 1"
    assert_same_rows([row[:2] for row in results], fetch_sql_rows(query, folder))
    assert all(row.maybe_live for row in results if row.order_id in live_keys)
    false_positive_flags = [
        row.maybe_live for row in results if row.order_id not in live_keys
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_large_key_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    key_filter = KeyFilter(spark, str(tmp_path))
    key_count = 1_000_000
    key_filter.store(spark.range(key_count), "id")
    matched_df = key_filter.test(spark.range(2 * key_count), "id").filter("maybe_live")
    true_positives, false_positives = matched_df.agg(
        F.count_if(F.col("id") < key_count), F.count_if(F.col("id") >= key_count)
    ).first()
    assert true_positives == key_count and false_positives < 0.01 * key_count
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*") if path.is_file())
        < 2 * key_count
    )
