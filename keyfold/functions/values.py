"""Column expressions for exact comparison, normalization and summation."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_key(key: str) -> Column:
    """Trim spaces and uppercase ASCII letters so that mistyped keys can be matched."""
    normalized = F.translate(
        F.trim(key), string.ascii_lowercase, string.ascii_uppercase
    )
    return F.when(F.rlike(key, F.lit("[a-z ]")), normalized).otherwise(F.col(key))


def normalize_email(email: str) -> Column:
    """Trim spaces and lowercase ASCII letters in an email address. Return null if it has no ``@``."""
    normalized = F.translate(
        F.trim(email), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.when(F.contains(email, F.lit("@")), normalized)


def decimal_sum(column: str) -> Column:
    """Sum integers as DECIMAL(38, 0), so that partial sums can be merged in any order without overflow."""
    return F.expr(f"sum(CAST(`{column}` AS DECIMAL(38, 0)))")


def try_sum_as_long(column: str) -> Column:
    """Return the sum as a BIGINT, or null on overflow, so that a single outlier cannot fail the build."""
    return decimal_sum(column).try_cast("bigint")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in the given order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def with_pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap columns in a single-row generator to block predicate pushdown on them.

    Use for columns derived in several steps, where pushdown would inline every step into the filter once per reference.
    """
    return F.inline(F.array(F.struct(*columns)))
