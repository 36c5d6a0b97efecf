"""Tests for LiveTable generations, file layout, key lookups and JSON payloads."""

import json
import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from keyfold import Run
from keyfold.errors import QualityError, StateError
from keyfold.jobs.drills import swap_under_concurrent_reads
from keyfold.jobs.publishing import (
    lookup_json_payloads,
    serving_database_answers,
    serving_key_layout,
)
from keyfold.jobs.publishing_sql import DATABASE_ROWS_SQL, SERVED_LOOKUP_SQL
from keyfold.jobs.shared_sql import ORDER_REQUESTS_SQL, ORDERS_SQL, orders_sql
from keyfold.serving.live import LiveTable
from keyfold.serving.reads import (
    answer_requests,
    fetch_json,
    point_lookup,
    secondary_lookup,
)
from keyfold.session import create_small_df
from tests.support import assert_same_rows, run_sql, fetch_sql_rows

RUNS = Run(date(2026, 7, 1), 90).last_nights(5)


@pytest.fixture
def live(spark, tmp_path):
    return LiveTable(spark, f"{tmp_path}/a v1 folder", "id", ["owner"])


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _sizes(table: LiveTable) -> list[int]:
    return [table.read(name).count() for name in table.generations()]


def test_retains_three_generations_and_rolls_back_in_order(spark, live, tmp_path):
    for row_count, run in enumerate(RUNS[:4], start=1):
        live.publish(spark.range(row_count), run)
    latest = live.generation()
    live.swap(latest.parts, latest.schema, RUNS[3], latest.facts["build_id"])
    assert _sizes(live) == [4, 3, 2] and len(list(tmp_path.glob("*/v*"))) == 3

    snapshot_df = live.read()
    live.roll_back()
    assert _sizes(live) == [3, 2] and snapshot_df.count() == 4
    with pytest.raises(QualityError):
        live.roll_back(min_rows=3)
    live.roll_back()
    with pytest.raises(StateError):
        live.roll_back()
    assert _sizes(live) == [2]


def test_staged_generation_with_duplicate_key_is_discarded(spark, live, tmp_path):
    live.publish(spark.range(3), RUNS[0])
    with pytest.raises(QualityError):
        live.publish(spark.range(5).union(spark.range(1)), RUNS[1])
    assert _sizes(live) == [3] and len(list(tmp_path.glob("*/v*"))) == 1


def test_point_lookup_matches_batch_lookup_and_reads_at_most_one_file(spark, live):
    # Synthetic keys, including some that resemble SQL injection or wildcard patterns.
    keys = [
        "",
        " a",
        "a",
        "a ",
        "A",
        "%",
        "x' OR '1'='1",
        "\ufffd",
        "😀",
        *(f"k{i}" for i in range(40)),
    ]
    df = create_small_df(
        spark, [(key, f"of {key}") for key in keys], "id string, owner string"
    )
    live.publish(df, RUNS[0], file_count=6)
    requested_keys = [*keys[:9], "k", "k%", "b", "😀😀"]
    responses_df = answer_requests(
        create_small_df(spark, enumerate(requested_keys), "request_id int, id string"),
        live,
    )
    for response in responses_df.collect():
        point_df = point_lookup(live, response.id)
        assert response.found == (response.id in keys)
        assert_same_rows(point_df, [(response.id, response.owner)] * response.found)
        assert len(point_df.inputFiles()) <= 1
    assert fetch_json(live, "a ") == '{"id":"a ","owner":"of a "}'
    assert fetch_json(live, "b") is None


def test_batch_lookup_prunes_files_by_key(spark, live):
    live.publish(spark.range(0, 12_800, 2), RUNS[0], file_count=64)
    sparse_df, dense_df = (
        spark.range(-7, 13_000, step).selectExpr("id AS request_id", "id")
        for step in (1_301, 1)
    )
    assert (
        len(live.read().inputFiles()) == 64
        and len(answer_requests(sparse_df, live).inputFiles()) <= 10
    )
    for requests_df in (sparse_df, dense_df):
        expected_df = requests_df.selectExpr(
            "id", "id % 2 = 0 AND id BETWEEN 0 AND 12799", "id"
        )
        assert_same_rows(answer_requests(requests_df, live), expected_df)


def test_numeric_key_lookup_casts_strings_and_returns_none_if_invalid(spark, live):
    live.publish(spark.range(20), RUNS[0])
    assert [fetch_json(live, value) for value in ("7", 7, "seven")] == [
        '{"id":7}',
        '{"id":7}',
        None,
    ]


@pytest.mark.parametrize("owners", [50, 2000])
def test_secondary_lookup_skips_non_matching_files(spark, live, owners):
    # Hash the owners so every file spans the full value range and min/max statistics cannot prune it.
    df = spark.range(2000).withColumn(
        "owner", F.expr(f"md5(string(id * {owners} DIV 2000))")
    )
    live.publish(df, RUNS[0], file_count=4)
    matched_df = secondary_lookup(live, "owner", df.first().owner)
    assert [row.id for row in matched_df.collect()] == list(range(2000 // owners))
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 2000 / 3


def test_file_key_ranges_are_disjoint_and_balanced(spark, folder):
    layout = sorted(
        serving_key_layout(spark, folder).collect(), key=lambda row: row.key_rank
    )
    ranked_sql = f"SELECT order_id, customer_id, order_date, row_number() OVER (ORDER BY order_id) FROM ({ORDERS_SQL})"
    assert_same_rows([row[:4] for row in layout], fetch_sql_rows(ranked_sql, folder))
    assert layout[0].file_no == 1 and all(
        b.file_no - a.file_no in (0, 1) for a, b in pairwise(layout)
    )
    rows_per_file = Counter(row.file_no for row in layout)
    assert len(rows_per_file) >= 4 and max(rows_per_file.values()) <= 2 * len(
        layout
    ) / len(rows_per_file)


def _to_reference_json(value) -> str:
    if isinstance(value, Decimal):
        return f"{value:.2f}"
    if isinstance(value, date | datetime):
        return f'"{value}"'
    text = json.dumps(value, ensure_ascii=False)
    return re.sub(
        r"\\(u....|.)", lambda escape: "\\" + escape[1][0] + escape[1][1:].upper(), text
    )


def _build_expected_payloads(sql: str, source_dir: str) -> dict[str, str]:
    columns, rows = run_sql(sql, source_dir)
    row_fields = (
        [f'"{name}":{_to_reference_json(value)}' for name, value in zip(columns, row)]
        for row in rows
    )
    return {
        row[0]: "{" + ",".join(fields) + "}" for row, fields in zip(rows, row_fields)
    }


def test_json_payloads_match_served_rows(spark, folder):
    assert_same_rows(
        lookup_json_payloads(spark, folder),
        _build_expected_payloads(SERVED_LOOKUP_SQL, folder).items(),
    )


@pytest.mark.filterwarnings("ignore::keyfold.errors.ReconciliationWarning")
def test_serving_database_returns_expected_payloads(spark, folder):
    payloads = _build_expected_payloads(DATABASE_ROWS_SQL, folder)
    requests = fetch_sql_rows(
        f"SELECT request_id, order_id FROM ({ORDER_REQUESTS_SQL})", folder
    )
    expected = [
        (request_id, key, key in payloads, payloads.get(key))
        for request_id, key in requests
    ]
    assert_same_rows(serving_database_answers(spark, folder), expected)


def test_generation_swap_is_atomic_for_concurrent_readers(spark, folder):
    report = swap_under_concurrent_reads(spark, folder, windows=(90, 7, 365)).collect()
    expected_counts = [
        len(fetch_sql_rows(orders_sql(window_days=days), folder))
        for days in (90, 7, 365)
    ]
    assert [row.row_count for row in report] == expected_counts
    assert all(row.reads > 0 and row.torn_reads == 0 for row in report)
