"""Data quality gates that decide whether a table can proceed to the next stage.

Each check has a variant that returns a report DataFrame. The ``require_`` variants raise on failure.
"""

import warnings
from collections.abc import Sequence
from decimal import Decimal
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.errors import DuplicateKeyWarning, QualityError, ReconciliationWarning
from keyfold.operators.reports import aggregate_by_subject, total
from keyfold.operators.rows import union_labelled
from keyfold.session import run_concurrently, materialize

# Gate statuses. Monitoring matches on these exact strings.
PASSED = "PASS"
TOO_FEW_ROWS = "FAIL: driving domain has fewer than min_rows"
REPEATED_KEYS = "FAIL: duplicate {key} detected"

Count = TypeVar("Count", int, Column)


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``row_count`` and the exact number of non-null ``distinct_keys``."""
    return df.selectExpr(
        "count(*) AS row_count", f"count(DISTINCT `{key}`) AS distinct_keys"
    )


def dq_status(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Compute a driving table's status in one pass. Too few rows takes precedence; null keys count as duplicates."""
    has_min_rows = F.col("row_count") >= min_rows
    has_duplicates = F.col("row_count") != F.col("distinct_keys")
    status = (
        F.when(~has_min_rows, TOO_FEW_ROWS)
        .when(has_duplicates, REPEATED_KEYS.format(key=key))
        .otherwise(PASSED)
    )
    return key_counts(df, key).withColumns(
        {"dq_status": status, "passed_allowing_duplicates": has_min_rows}
    )


def require_quality(
    df: DataFrame, key: str, min_rows: int, allow_duplicates: bool = False
) -> int:
    """Return the row count if the table passes the quality gate; otherwise raise QualityError."""
    report = dq_status(df, key, min_rows).first()
    if report.dq_status == PASSED or (
        allow_duplicates and report.passed_allowing_duplicates
    ):
        return report.row_count
    details = f"{report.row_count} rows with {report.distinct_keys} distinct keys; the minimum is {min_rows}"
    gate = "too_few_rows" if report.dq_status == TOO_FEW_ROWS else "duplicate_keys"
    raise QualityError(f"{report.dq_status} ({details})", report.row_count, gate)


def require_min_rows(row_count: int, min_rows: int) -> None:
    """Enforce ``min_rows`` for a table whose row count is known and whose keys are guaranteed unique."""
    if row_count < min_rows:
        raise QualityError(
            f"{TOO_FEW_ROWS} ({row_count} rows; the minimum is {min_rows})",
            row_count,
            "too_few_rows",
        )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count (``copies``) and number of ``distinct_rows``."""
    row_counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    per_key_df = row_counts_df.groupBy(*keys).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("distinct_rows")
    )
    return per_key_df.filter(F.col("copies") > 1)


def report_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize and return the ``duplicate_keys`` report, emitting a DuplicateKeyWarning if it is not empty."""
    report_df = materialize(duplicate_keys(df, keys), "duplicate-keys")
    if not report_df.isEmpty():
        warnings.warn(
            f"values of {', '.join(keys)} repeat; do not export",
            DuplicateKeyWarning,
            stacklevel=2,
        )
    return report_df


def require_unique_keys(
    df: DataFrame, keys: Sequence[str], allow_nulls: bool = False
) -> None:
    """Raise QualityError if the rows would violate a unique index on ``keys``. Reads only the key columns."""
    has_null_key = " OR ".join(f"`{key}` IS NULL" for key in keys)
    is_violation = (
        f"count > 1 AND NOT ({has_null_key})"
        if allow_nulls
        else f"count > 1 OR {has_null_key}"
    )
    violation_count = df.groupBy(*keys).count().filter(is_violation).count()
    if violation_count:
        message = f"{violation_count} values of {', '.join(keys)} repeat or are null; do not export"
        raise QualityError(message, gate="duplicate_keys")


def exceeds_max_drop(previous_rows: Count, current_rows: Count, max_drop: float):
    """Check whether the count fell by at least the fraction ``max_drop``. Decimals keep the boundary exact."""
    return (previous_rows > 0) & (
        previous_rows - current_rows >= previous_rows * Decimal(str(max_drop))
    )


def gate_volume_drop(counts_df: DataFrame, max_drop: float) -> DataFrame:
    """Add ``drop_ratio`` and ``passed`` to a DataFrame with ``previous_rows`` and ``current_rows`` columns."""
    previous = F.col("previous_rows")
    current = F.col("current_rows")
    return counts_df.withColumns(
        {
            "drop_ratio": F.try_divide(previous - current, previous),
            "passed": ~exceeds_max_drop(previous, current, max_drop),
        }
    )


def require_volume(previous_rows: int, current_rows: int, max_drop: float) -> None:
    """Raise QualityError if the row count fell by at least the fraction ``max_drop``."""
    if exceeds_max_drop(previous_rows, current_rows, max_drop):
        message = f"the row count fell from {previous_rows} to {current_rows}, by {max_drop:.0%} or more"
        raise QualityError(message, current_rows, "volume_drop")


def gate_fill_rates(
    previous_df: DataFrame, current_df: DataFrame, max_drop: float
) -> DataFrame:
    """Report each column's fill rate in two builds, and whether its relative drop is below ``max_drop``.

    An enrichment join that stops matching leaves the row count unchanged, so only this gate detects it.
    """

    def compute_fill_rates(df: DataFrame, alias: str) -> DataFrame:
        metrics = {
            column: {alias: F.try_divide(F.count(column), F.count("*"))}
            for column in current_df.columns
        }
        return aggregate_by_subject(df, "column_name", metrics)

    rates_df = compute_fill_rates(previous_df, "previous_share").join(
        compute_fill_rates(current_df, "current_share"), "column_name"
    )
    failed = exceeds_max_drop(F.col("previous_share"), F.col("current_share"), max_drop)
    return rates_df.withColumn("passed", ~F.coalesce(failed, F.lit(False)))


def require_fill_rates(
    previous_df: DataFrame, current_df: DataFrame, max_drop: float
) -> None:
    """Raise QualityError if the fill rate of any shared column fell by at least the fraction ``max_drop``."""
    columns = [name for name in current_df.columns if name in previous_df.columns]
    actions = (
        df.agg(F.count("*"), *map(F.count, columns)).first
        for df in (previous_df, current_df)
    )
    (previous_rows, *previous_counts), (current_rows, *current_counts) = (
        run_concurrently(current_df.sparkSession, *actions)
    )
    failures = {
        name: f"{name} from {previous_non_null} of {previous_rows} rows to {current_non_null} of {current_rows}"
        for name, previous_non_null, current_non_null in zip(
            columns, previous_counts, current_counts
        )
        if exceeds_max_drop(
            previous_non_null * current_rows, current_non_null * previous_rows, max_drop
        )
    }
    if failures:
        raise QualityError(
            f"filled values fell: {'; '.join(failures.values())}",
            current_rows,
            "fill_drop",
            list(failures),
        )


def within_tolerance(expected_rows: Count, served_rows: Count, tolerance: float):
    """Check whether two counts match within a relative ``tolerance``. An expected count of 0 always passes."""
    max_diff = expected_rows * Decimal(str(tolerance))
    diff = served_rows - expected_rows
    return (expected_rows == 0) | ((diff <= max_diff) & (-diff <= max_diff))


def reconcile_counts(
    expected_df: DataFrame, served_df: DataFrame, group_col: str, tolerance: float
) -> DataFrame:
    """Compare two tables' row counts, both overall (``scope`` 'all') and for each value of ``group_col``."""
    union_df = union_labelled(
        "is_served",
        {False: expected_df.select(group_col), True: served_df.select(group_col)},
    )
    per_group_df = union_df.groupBy(group_col).agg(
        F.count_if(~F.col("is_served")).alias("expected_rows"),
        F.count_if("is_served").alias("served_rows"),
    )
    totals_df = per_group_df.agg(
        *(total(name).alias(name) for name in ("expected_rows", "served_rows"))
    )
    counts_df = totals_df.select(F.lit("all").alias("scope"), "*").unionByName(
        per_group_df.select(
            F.col(group_col).cast("string").alias("scope"),
            "expected_rows",
            "served_rows",
        )
    )
    expected_rows = F.col("expected_rows")
    served_rows = F.col("served_rows")
    return counts_df.withColumns(
        {
            "diff_ratio": F.try_divide(
                F.abs(served_rows - expected_rows), expected_rows
            ),
            "passed": within_tolerance(expected_rows, served_rows, tolerance),
        }
    )


def reconcile_values(
    expected_df: DataFrame, served_df: DataFrame, key: str
) -> DataFrame:
    """Report each column's non-null count in both tables, and whether its values match for every key.

    Counts alone cannot detect truncated or swapped values. This compares checksums (sums of key-value hashes),
    which takes one scan of each table and no row-level join.
    """

    def compute_checksums(df: DataFrame, prefix: str) -> DataFrame:
        def build_metrics(name: str) -> dict[str, Column]:
            checksum = total(
                F.xxhash64(key, F.isnull(name), name).cast("decimal(38, 0)")
            )
            return {f"{prefix}_values": F.count(name), f"{prefix}_checksum": checksum}

        return aggregate_by_subject(
            df,
            "column_name",
            {name: build_metrics(name) for name in expected_df.columns},
        )

    joined_df = compute_checksums(expected_df, "expected").join(
        compute_checksums(served_df, "served"), "column_name"
    )
    passed = F.col("expected_checksum") == F.col("served_checksum")
    return joined_df.select(
        "column_name", "expected_values", "served_values", passed.alias("passed")
    )


def warn_on_mismatch(expected_rows: int, served_rows: int, tolerance: float) -> bool:
    """Return whether the counts agree, with a ReconciliationWarning if they do not."""
    counts_match = within_tolerance(expected_rows, served_rows, tolerance)
    if not counts_match:
        message = f"{served_rows} rows are served but {expected_rows} were built; the tolerance is {tolerance:.1%}"
        warnings.warn(message, ReconciliationWarning, stacklevel=2)
    return counts_match
