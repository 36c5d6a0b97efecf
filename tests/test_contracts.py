"""Tests for schema contract audits on boundary values and for domain column coverage."""

import pytest

from keyfold import Contribution, JoinedLookup
from keyfold.jobs.common import EXTRACT_RUN
from keyfold.quality.contracts import audit_contract
from keyfold.quality.coverage import column_coverage
from keyfold.session import create_small_df
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("declared", "fitting", "changed"),
    [
        (
            "bigint",
            ["1e17D", "-0.0D", "-pow(2, 63)"],
            ["19.99D", "double('NaN')", "double('inf')", "pow(2, 63)"],
        ),
        ("bigint", ["'7'", "'-7'"], ["'007'", "' 7'", "''", "'+7'", "'-0'", "'7.0'"]),
        ("int", ["2147483647L"], ["2147483648L"]),
        (
            "double",
            ["9007199254740992L", "-3L"],
            ["9007199254740993L", "9223372036854775807L"],
        ),
        (
            "date",
            ["TIMESTAMP_NTZ '2026-07-01'"],
            ["TIMESTAMP_NTZ '2026-07-01 00:00:00.000001'"],
        ),
        ("bigint", ["1", "-1"], []),
    ],
)
def test_audit_detects_lossy_casts(spark, declared, fitting, changed):
    df = spark.sql(
        f"SELECT posexplode(array({', '.join([*fitting, *changed, 'NULL'])})) AS (id, value)"
    )
    report = audit_contract(
        df, create_small_df(spark, [], f"value {declared}, note string").schema, "id"
    )
    counts = len(fitting) + len(changed), len(changed)
    expected = (
        ("lossy", *counts, len(fitting)) if changed else ("convertible", *counts, None)
    )
    assert_same_rows(
        report,
        [
            ("value", *expected),
            ("note", "missing", *[None] * 3),
            ("id", "extra", *[None] * 3),
        ],
    )


def test_coverage_counts_domain_and_lookup_values_and_flags_unused_columns(spark):
    owners = [("a", "x", 1), ("b", None, 2), ("c", "y", None)]
    domains = {
        "things": create_small_df(
            spark, [(1, "a"), (2, "a"), (3, "b"), (4, None)], "id int, owner string"
        ),
        "owners": create_small_df(spark, owners, "owner string, name string, age int"),
    }
    lookup = JoinedLookup(
        Contribution("things", "id", ["owner"]),
        [Contribution("owners", "owner", ["name"])],
    )
    assert_same_rows(
        column_coverage(lookup, domains, EXTRACT_RUN),
        [
            ("things", "id", True, 4, 4),
            ("things", "owner", True, 3, 3),
            ("owners", "owner", True, 3, 3),
            ("owners", "name", True, 2, 2),
            ("owners", "age", False, 2, None),
        ],
    )
