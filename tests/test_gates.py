"""Boundary tests for the data quality gates."""

import pytest

from keyfold.errors import DuplicateKeyWarning, QualityError, ReconciliationWarning
from keyfold.quality import gates
from keyfold.session import create_small_df
from tests.support import assert_same_rows

DUPLICATE_ID_MESSAGE = "FAIL: duplicate id detected"


@pytest.mark.parametrize(
    ("keys", "verdict"),
    [
        (range(10), (10, 10, gates.PASSED, True)),
        (range(9), (9, 9, gates.TOO_FEW_ROWS, False)),
        ([], (0, 0, gates.TOO_FEW_ROWS, False)),
        ([1, 1], (2, 1, gates.TOO_FEW_ROWS, False)),
        ([*range(10), *range(5)], (15, 10, DUPLICATE_ID_MESSAGE, True)),
        ([*range(10), None], (11, 10, DUPLICATE_ID_MESSAGE, True)),
    ],
)
def test_dq_status_reports_counts_and_outcome(spark, keys, verdict):
    assert_same_rows(
        gates.dq_status(create_small_df(spark, zip(keys), "id int"), "id", 10),
        [verdict],
    )


def test_allow_duplicates_still_enforces_min_rows(spark):
    df = create_small_df(spark, zip([1, 1]), "id int")
    assert gates.require_quality(df, "id", 2, allow_duplicates=True) == 2
    with pytest.raises(QualityError, match="2 rows.*minimum is 3"):
        gates.require_quality(df, "id", 3, allow_duplicates=True)
    with pytest.raises(QualityError, match=DUPLICATE_ID_MESSAGE):
        gates.require_quality(df, "id", 2)


def test_duplicate_keys_are_reported_with_warning(spark):
    df = create_small_df(
        spark,
        [(1, None), (1, None), (1, "a"), (2, "a"), (3, "b"), (3, "b")],
        "id int, text string",
    )
    with pytest.warns(DuplicateKeyWarning, match="do not export"):
        assert_same_rows(
            gates.report_duplicate_keys(df, ["id"]), [(1, 3, 2), (3, 2, 1)]
        )


def test_unique_key_check_rejects_nulls_unless_allowed(spark):
    df = create_small_df(spark, zip([1, None, None]), "id int")
    gates.require_unique_keys(df, ["id"], allow_nulls=True)
    with pytest.raises(QualityError):
        gates.require_unique_keys(df.limit(2), ["id"])


@pytest.mark.parametrize(
    ("previous", "current", "passes"),
    [(100, 11, True), (100, 10, False), (70, 7, False), (0, 0, True), (1, 9, True)],
)
def test_volume_gate(spark, previous, current, passes):
    counts_df = create_small_df(
        spark, [(previous, current)], "previous_rows bigint, current_rows bigint"
    )
    assert gates.gate_volume_drop(counts_df, 0.9).first().passed is passes
    assert gates.exceeds_max_drop(previous, current, 0.9) is not passes


def test_fill_rate_drop_fails_even_when_row_count_is_unchanged(spark):
    schema = "steady int, emptied int, never int"
    previous_df = create_small_df(spark, [(1, 1, None), (None, 1, None)], schema)
    current_df = create_small_df(spark, [(None, None, None), (1, 1, None)], schema)
    expected = [
        ("steady", 0.5, 0.5, True),
        ("emptied", 1.0, 0.5, False),
        ("never", 0.0, 0.0, True),
    ]
    assert_same_rows(gates.gate_fill_rates(previous_df, current_df, 0.1), expected)


@pytest.mark.parametrize(
    ("expected", "served"), [(100, 99), (100, 101), (2900, 2929), (0, 5)]
)
def test_counts_within_tolerance_reconcile(expected, served):
    assert gates.warn_on_mismatch(expected, served, 0.01)


@pytest.mark.parametrize(("expected", "served"), [(100, 98), (99, 100), (1, 0)])
def test_counts_outside_tolerance_warn(expected, served):
    with pytest.warns(ReconciliationWarning):
        assert not gates.warn_on_mismatch(expected, served, 0.01)


def test_value_reconciliation_detects_mismatches_when_row_counts_match(spark):
    schema = "id int, same string, swapped string, emptied string"
    expected_df = create_small_df(
        spark, [(1, "a", "a", None), (2, None, "b", "x")], schema
    )
    served_df = create_small_df(spark, [(2, None, "a", "x"), (1, "a", "b", "")], schema)
    assert_same_rows(
        gates.reconcile_values(expected_df, served_df, "id"),
        [
            ("id", 2, 2, True),
            ("same", 1, 1, True),
            ("swapped", 2, 2, False),
            ("emptied", 1, 2, False),
        ],
    )
