"""Tests for shard export and import."""

import math
from collections import Counter
from datetime import date, datetime

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from keyfold.errors import ConfigError, UnknownColumnError
from keyfold.jobs.publishing import export_parquet_shards
from keyfold.jobs.publishing_sql import EXPORTED_LOOKUP_SQL
from keyfold.sources.shards import SHARD_NAME, ShardFolder, import_shards
from keyfold.storage.versioned import VersionedTable
from tests.support import assert_matches_sql, assert_same_rows

SCHEMA = "first string, amount double, count bigint, day date, time timestamp_ntz, last string"
TEXT_STRATEGY = st.text(
    st.sampled_from('",\\\r\n\t #N\x00\ufeff😀') | st.characters(codec="utf-8"),
    max_size=8,
)
COLUMN_STRATEGIES = [
    TEXT_STRATEGY,
    st.floats(),
    st.integers(-(2**63), 2**63 - 1),
    st.dates(),
    st.datetimes(datetime(1971, 1, 1)),
    TEXT_STRATEGY,
]
ROWS_STRATEGY = st.lists(
    st.tuples(*(st.none() | strategy for strategy in COLUMN_STRATEGIES)),
    min_size=20,
    max_size=60,
)
NULL_LIKE_ROWS = [
    (text, math.nan, None, date(2026, 1, 1), None, text)
    for text in (None, "", "NULL", "\\N", '""', "\r\n")
]


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@example(rows=NULL_LIKE_ROWS)
@given(rows=ROWS_STRATEGY)
def test_csv_shard_round_trip_is_lossless(spark, tmp_path, rows):
    folder = ShardFolder(spark, str(tmp_path))
    folder.replace(spark.createDataFrame(rows, SCHEMA).coalesce(1), 25, "csv")
    assert_same_rows(folder.read().drop(SHARD_NAME), rows)


def test_export_replaces_all_previous_shards(spark, tmp_path):
    folder = ShardFolder(spark, str(tmp_path))
    folder.replace(spark.range(100, 200), 10)
    shards = folder.replace(spark.range(25, numPartitions=1), 10)
    assert sorted(map(str, tmp_path.rglob("part-*"))) == shards
    assert [spark.read.parquet(shard).count() for shard in shards] == [10, 10, 5]


def test_export_rejects_unsupported_format(spark, tmp_path):
    with pytest.raises(ConfigError):
        ShardFolder(spark, str(tmp_path)).replace(spark.range(1), 10, "xml")


def test_exported_lookup_is_complete_with_bounded_shard_sizes(spark, awkward_dir):
    exported_df = export_parquet_shards(spark, awkward_dir)
    assert_matches_sql(exported_df.drop(SHARD_NAME), EXPORTED_LOOKUP_SQL, awkward_dir)
    shard_sizes = Counter(row[SHARD_NAME] for row in exported_df.collect())
    assert max(shard_sizes.values()) <= math.ceil(shard_sizes.total() / 8)


def test_import_matches_columns_by_name(spark, tmp_path):
    queries = [
        "1 id, 'a' text",
        "'b' text, 2 id",
        "3 id",
        "4 id LIMIT 0",
        "5 id, 0 note",
    ]
    *valid_shards, extra_column_shard = paths = [
        f"{tmp_path}/shard{index}" for index in range(len(queries))
    ]
    for path, query in zip(paths, queries):
        spark.sql(f"SELECT {query}").write.parquet(path)
    staging = VersionedTable(spark, f"{tmp_path}/staging")
    schema = StructType.fromDDL("id int, text string, day date")

    with pytest.raises(UnknownColumnError, match="note"):
        import_shards(staging, [*valid_shards, extra_column_shard], schema)
    assert staging.current() is None
    for shards in (valid_shards, valid_shards[::-1]):
        assert import_shards(staging, shards, schema) == 3
        assert_same_rows(
            staging.read(), [(1, "a", None), (2, "b", None), (3, None, None)]
        )
