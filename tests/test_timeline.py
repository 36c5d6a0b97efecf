"""Tests for as-of joins and validity periods against a pure Python reference, with and without hot key slicing."""

import random
from collections import Counter

from pyspark.sql import functions as F

from keyfold.operators.joins import HOT_KEY_ROWS_SETTING
from keyfold.operators.timeline import (
    _with_slices,
    as_of_join,
    with_preceding_max,
    validity_periods,
)
from keyfold.session import create_small_df
from tests.support import assert_same_rows, settings

KEYS = ["hot"] * 12 + ["a", "b", "", None]


def _generate_versions(rng: random.Random, count: int) -> list[tuple]:
    times = [None, *range(count)]
    return [
        (rng.choice(KEYS), rng.choice(times), rng.choice([None, "x", "x", "x", "y"]))
        for _ in range(count)
    ]


def _version_sort_key(version: tuple) -> tuple:
    return version[1], version[2] or ""


def test_as_of_join(spark, either_size):
    rng = random.Random(1)
    events = [*_generate_versions(rng, 3000), ("rare", 5, "x")]
    probes = [
        (probe_id, key, time)
        for probe_id, (key, time, _) in enumerate(_generate_versions(rng, 3000)[:300])
    ]
    probes += [(-1, "rare", 5), (-2, "rare", 6), (-2, "rare", 6), (-3, "unknown", 6)]

    def find_expected_match(key, as_of_time) -> tuple:
        key_events = [
            event
            for event in events
            if event[0] == key and None not in (key, as_of_time, event[1])
        ]
        prior_events = [event for event in key_events if event[1] < as_of_time]
        return (
            max(prior_events, key=_version_sort_key)[1:]
            if prior_events
            else (None, None)
        )

    joined_df = as_of_join(
        create_small_df(spark, probes, "id int, key string, moment int"),
        create_small_df(spark, events, "key string, time int, value string"),
        "key",
        "moment",
        "time",
        spread_by="id",
    )
    assert_same_rows(
        joined_df, [(*probe, *find_expected_match(*probe[1:])) for probe in probes]
    )


def test_validity_periods(spark, either_size):
    versions = [
        *_generate_versions(random.Random(2), 6000),
        ("rare", 1, None),
        ("rare", 2, None),
        ("timeless", None, "x"),
    ]
    expected = []
    for key in {version[0] for version in versions} - {None}:
        key_versions = sorted(
            (row for row in versions if row[0] == key and row[1] is not None),
            key=_version_sort_key,
        )
        changes = []
        for time, value in {time: value for _, time, value in key_versions}.items():
            if not changes or changes[-1][1] != value:
                changes.append((time, value))
        end_times = [time for time, _ in changes[1:]] + [None]
        expected += [
            (key, i + 1, time, end_times[i], value)
            for i, (time, value) in enumerate(changes)
        ]

    df = create_small_df(spark, versions, "key string, time int, value string")
    assert_same_rows(validity_periods(df, "key", "time", ["value"]), expected)


def test_hot_key_is_balanced_across_partitions_despite_skewed_timestamps(
    spark, as_if_large
):
    df = spark.range(40_000).selectExpr(
        "'hot' AS key", "if(id = 0, -1e15, id) AS time", "id AS value"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_preceding_max(df, "key", "time", "value", "before").withColumn(
            "task", F.spark_partition_id()
        )
        results = result_df.collect()
    assert all(row.before == (row.value - 1 if row.value else None) for row in results)
    assert max(Counter(row.task for row in results).values()) < 1.5 * len(results) / 8


def test_hot_key_slice_count_scales_with_row_count(spark, as_if_large):
    df = spark.range(600_000).selectExpr("'hot' AS key", "id * id AS time")
    with settings(spark, {HOT_KEY_ROWS_SETTING: "200"}):
        slice_sizes = [
            size
            for _, size in _with_slices(df, "key", "time")
            .groupBy("_slice")
            .count()
            .collect()
        ]
    assert 2800 < len(slice_sizes) < 3200 and max(slice_sizes) < 2 * 200
